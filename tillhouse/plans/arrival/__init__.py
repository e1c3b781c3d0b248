"""Queries over landed data: validation, manifests, the catalogue and partner feeds."""
