"""Batch jobs that read from and write to given paths. Each is safe to rerun after an interruption."""
