"""Column expressions and a few per-document helpers implemented as Arrow UDFs."""
