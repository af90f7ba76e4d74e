"""Zone ingestion and maintenance: the application, backfill, reconciliation and compaction."""
