"""Column expressions used by every job."""
