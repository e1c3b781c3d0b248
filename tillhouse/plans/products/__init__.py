"""Product and category analytics."""
