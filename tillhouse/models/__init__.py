"""Lightweight ML models for marketing and planning, each stored with its evaluation metrics."""
