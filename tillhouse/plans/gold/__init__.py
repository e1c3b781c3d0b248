"""Loading and auditing the gold tables."""
