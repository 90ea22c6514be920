"""Writers for report files, email outbox records and tables."""
