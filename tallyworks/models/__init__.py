"""Forecasting, risk scoring and regression models trained on the operational tables."""
