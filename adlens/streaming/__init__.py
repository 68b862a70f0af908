"""Structured Streaming jobs: the restartable running location report."""
