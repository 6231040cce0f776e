"""End-to-end jobs that load feeds, run an analysis, publish reports or maintain stored tables."""
