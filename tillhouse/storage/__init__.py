"""Storage for job output: the lake, its tables, the batch registry and scratch space."""
