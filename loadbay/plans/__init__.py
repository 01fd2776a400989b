"""Batch jobs. Each job updates stored tables, is safe to retry and returns a run report."""
