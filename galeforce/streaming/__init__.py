"""File-stream ingest of landing CSV files into the raw readings table."""
