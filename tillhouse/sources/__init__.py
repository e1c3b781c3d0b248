"""Readers: export files, databases, landed objects, manifests, event pages and Parquet tables."""
