"""Read and write Parquet tables.

A data directory contains these tables, each stored as ``<name>.parquet``:

- ``match_stats``: labelled rows, following ``schema.MATCH_SCHEMA``.
- ``scoring_stats``: unlabelled rows to be scored.
- ``match_lines``, ``scoring_lines``: raw training and scoring CSV files, archived line by line.
- ``stats_feed``: a recording of the live feed, following ``schema.FEED_SCHEMA``.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting ``output_dir/name``, and read the result back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as model weights.

    Passing the rows through Arrow embeds them in the query plan, so reading them starts no Python workers.
    """
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], schema.names), schema
    )


def read_parts(spark: SparkSession, paths: Iterable[str], ddl: str) -> DataFrame:
    """Read multiple Parquet directories into one DataFrame, which is empty if ``paths`` is empty."""
    paths = list(paths)
    return (
        spark.read.schema(ddl).parquet(*paths)
        if paths
        else create_local_df(spark, [], ddl)
    )
