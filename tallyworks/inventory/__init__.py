"""Inventory accuracy and stockout risk: replenishment, cycle counting and warehouse KPIs."""
