"""Structured Streaming versions of the jobs: same answers as the batch jobs, incrementally."""
