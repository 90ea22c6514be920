"""Jobs that ingest data from a database or its SQL dump."""
