"""Batch jobs that publish the report and keep stored tables up to date. Each is safe to rerun after an interruption."""
