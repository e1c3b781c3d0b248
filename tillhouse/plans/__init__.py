"""Named queries: each runs one job or report over a directory of input tables.

A query is a function of (spark, data_dir) that returns a DataFrame. Dates are keyword arguments
whose defaults are in `calendar`. A query that writes data creates a new lake in the cluster's
shared directory and reads its result back from there. Most queries have an accompanying SQL file
that defines the same result independently; see the `specifications` module.
"""
