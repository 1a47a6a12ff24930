"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to keep the output, call the
job in ``fieldtally.plans`` or ``fieldtally.streaming`` with your own output directory. Each constant ending in
``_SQL`` is the DuckDB SQL equivalent of the query above it, used to verify the result independently.
"""
