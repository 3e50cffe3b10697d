"""Shared utilities for the corpus operators."""
