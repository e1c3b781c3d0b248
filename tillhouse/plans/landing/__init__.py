"""Ingestion of source data into the lake."""
