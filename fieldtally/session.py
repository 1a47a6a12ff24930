"""Recommended Spark session settings. They affect performance only, not results."""

SPARK_CONF = {
    # The daily job has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
