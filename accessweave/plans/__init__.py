"""Whole jobs over the stored tables: each takes a session and a table folder."""
