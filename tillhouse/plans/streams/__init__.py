"""Stored tables replayed through the streaming jobs."""
