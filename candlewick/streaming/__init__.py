"""Structured Streaming jobs. Each runs continuously or processes all available data, and resumes from a checkpoint."""
