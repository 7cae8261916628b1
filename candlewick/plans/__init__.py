"""Batch jobs that apply operators to warehouse tables. Every job is idempotent."""
