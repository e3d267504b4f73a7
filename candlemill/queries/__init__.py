"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return the
data read back from it, so they never modify the input or interfere with each other.
"""
