"""Cluster and file sizing."""
