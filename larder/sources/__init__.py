"""Readers and writers for input tables, landed files, feeds, the price store and temp storage."""
