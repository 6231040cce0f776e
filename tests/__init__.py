"""Tests for the tallyworks library."""
