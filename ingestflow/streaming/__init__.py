"""Structured Streaming versions of the jobs: sources are folders that files land in."""
