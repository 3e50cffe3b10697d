"""Domain-independent utilities: scratch tables and skew-safe operations."""
