"""Batch jobs that compose operators and write the results to a store. Each job is safe to rerun."""
