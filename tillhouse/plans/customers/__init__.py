"""Customer analytics."""
