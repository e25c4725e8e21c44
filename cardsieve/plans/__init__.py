"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job give it a new directory under ``spark.checkpoint.dir`` and return the output written
there, so the data directory is never modified. Where a result can be specified exactly, a ``*_SQL`` constant
next to the query holds the equivalent DuckDB SQL, which the tests use as the reference.
"""
