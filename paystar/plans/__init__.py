"""Jobs: ingest, star build, staging loads, promotion and incremental upserts."""
