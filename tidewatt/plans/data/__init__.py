"""Data ingestion, validation and export jobs."""
