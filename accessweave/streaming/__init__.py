"""Structured Streaming jobs that apply the batch operators to arriving events."""
