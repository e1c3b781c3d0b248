"""Batch states and extraction watermarks."""
