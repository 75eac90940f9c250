"""Full refresh: ingest the sources, then build, validate and export the star schema."""
