"""SparkSession configuration for the CLI. Every job also works with a caller-provided session."""

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affects results.
_SPARK_CONF = {
    # Tree training shuffles one histogram per node, which is slow with Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Query plans repeat across folds and passes, so cache the generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders slow down compilation and are unnecessary in a single-user application.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder for the app ``name``. The master and all other settings come from ``spark-submit``."""
    return SparkSession.builder.appName(f"placecast {name}").config(map=_SPARK_CONF)
