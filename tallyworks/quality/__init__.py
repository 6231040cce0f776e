"""Data quality checks for the inventory sources and queues, and diagnostic reports to help fix failures."""
