"""Readers of raw and stored inputs, and writers of results."""
