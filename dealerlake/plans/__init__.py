"""Jobs: clean tables, reports, data-quality checks, ingest and analytics, as DataFrame plans."""
