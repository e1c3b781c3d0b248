"""Sales and revenue reporting."""
