"""Batch jobs that write persistent tables. Each is idempotent and safe to rerun if interrupted."""
