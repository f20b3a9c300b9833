"""Streaming ingestion of training CSV files from a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from placecast.functions.numeric import finite_or_null, is_missing
from placecast.schema import LABEL, MATCH_SCHEMA, MODEL_COLUMNS
from placecast.sources import folders
from placecast.sources.csv_files import SOURCE_FILE, read_with_schema
from placecast.sources.tables import read_parts, write_table
from placecast.streaming import runtime

TRAINING = "training"
QUARANTINE = "quarantine"


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    sep: str = ",",
    header: bool = True,
) -> StreamingQuery:
    """Append complete rows from incoming files to ``training`` and incomplete rows to ``quarantine``.

    Each row records its source file. Each micro-batch has its own partition in both tables and overwrites it
    on retry, so a restart neither loses nor duplicates a file.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = is_missing(*MODEL_COLUMNS)
        batch_df.cache()
        try:
            write_table(
                batch_df.filter(~is_rejected),
                f"{output_dir}/{TRAINING}",
                f"batch={batch_id}",
            )
            write_table(
                batch_df.filter(is_rejected),
                f"{output_dir}/{QUARANTINE}",
                f"batch={batch_id}",
            )
        finally:
            batch_df.unpersist()

    df = read_with_schema(
        runtime.create_file_stream_reader(spark),
        landing_dir,
        sep=sep,
        header=header,
        with_file=True,
    )
    return runtime.start(
        spark, df.writeStream.foreachBatch(write_batch), output_dir, every
    )


def read_ingested(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the ``TRAINING`` or ``QUARANTINE`` table written by ``ingest_files``."""
    table_dir = f"{output_dir}/{table}"
    ddl = f"{MATCH_SCHEMA.toDDL()}, {SOURCE_FILE} string, batch bigint"
    return read_parts(
        spark, [table_dir] if folders.exists(spark, table_dir) else [], ddl
    )


def summarise_ingest(
    spark: SparkSession, output_dir: str, by: str | Column = SOURCE_FILE
) -> DataFrame:
    """Count accepted and rejected rows per group, and average the finite labels of the accepted rows."""
    accepted_df = read_ingested(spark, output_dir, TRAINING).withColumn(
        "kept", lit(True)
    )
    rejected_df = read_ingested(spark, output_dir, QUARANTINE).withColumn(
        "kept", lit(False)
    )
    return (
        accepted_df.union(rejected_df)
        .groupBy(by)
        .agg(
            count_if("kept").alias("n_kept"),
            count_if(~col("kept")).alias("n_rejected"),
            avg(when(col("kept"), finite_or_null(LABEL))).alias("mean_label"),
        )
    )
