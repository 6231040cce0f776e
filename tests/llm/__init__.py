"""Tests for the training-data operators. All texts, addresses and conversations built here are synthetic."""
