"""Shared test helpers: row comparison, synthetic tables and reference implementations."""
