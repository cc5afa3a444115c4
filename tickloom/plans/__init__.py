"""Batch jobs that read, transform and write tables at the given paths. All jobs are safe to rerun."""
