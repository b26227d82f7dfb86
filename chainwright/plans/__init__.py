"""Jobs that build and maintain tables, from ingest to archive."""
