"""Data I/O: source schemas, CSV feeds, stored tables and scratch space."""
