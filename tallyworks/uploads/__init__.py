"""Ingestion of uploaded files: CSV tables, workbooks, join discovery and ad hoc SQL."""
