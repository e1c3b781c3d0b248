"""The end-to-end daily pipeline, from source exports to gold."""
