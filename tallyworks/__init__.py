"""Inventory, order-to-cash and data-quality analytics on Apache Spark."""
