"""Structured Streaming jobs that incrementally update stock positions, alerts, totals and balances."""
