"""Multi-step jobs: staging writers, backfill, incremental refresh, loads and table layout."""
