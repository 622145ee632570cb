"""Retry-safe writers that never overwrite or delete files from an earlier run."""
