"""Structured Streaming jobs. Each processes the available data, checkpoints and stops."""
