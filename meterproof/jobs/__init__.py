"""Batch jobs that apply operators and persist the results. Each is safe to rerun."""
