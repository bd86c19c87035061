"""Table schemas, readers, ingestion and stored snapshots."""
