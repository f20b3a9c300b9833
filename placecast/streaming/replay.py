"""Replay recorded data through a streaming job for backfills or testing.

The data is split across several batches, so it arrives more out of order than it did in the live feed. The job
stops after each batch and restarts from its checkpoint for the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, pmod, rand
from pyspark.sql.streaming import StreamingQuery

from placecast.settings import SEED
from placecast.sources import folders
from placecast.sources.line_archive import restore_files
from placecast.sources.scratch import create_scratch_folder

# Takes the Spark session, the input directory and the output directory.
StreamingJob = Callable[[SparkSession, str, str], StreamingQuery]

NUM_BATCHES = 3


def replay_feed(
    records_df: DataFrame,
    job: StreamingJob,
    output_dir: str,
    deliveries: int = NUM_BATCHES,
) -> None:
    """Replay all feed records in ``records_df`` through ``job``."""
    work_dir = create_scratch_folder(records_df.sparkSession)
    batched_df = records_df.withColumn("delivery", floor(rand(SEED) * deliveries))
    batched_df.write.partitionBy("delivery").parquet(f"{work_dir}/waiting")
    if not _list_pending_batches(records_df.sparkSession, work_dir):
        # Write an empty file for an empty feed so that the job still publishes a result.
        records_df.write.parquet(f"{work_dir}/waiting/delivery=0")
    _replay_batches(records_df.sparkSession, work_dir, job, output_dir)


def replay_files(
    lines_df: DataFrame,
    job: StreamingJob,
    output_dir: str,
    deliveries: int = NUM_BATCHES,
) -> None:
    """Replay all CSV files in a line archive through ``job``."""
    work_dir = create_scratch_folder(lines_df.sparkSession)
    batched_df = lines_df.withColumn("delivery", pmod("file_id", lit(deliveries)))
    restore_files(batched_df, f"{work_dir}/waiting", subfolders=["delivery"])
    _replay_batches(lines_df.sparkSession, work_dir, job, output_dir)


def _list_pending_batches(spark: SparkSession, work_dir: str) -> list[str]:
    return [
        name
        for name in folders.list_dir(spark, f"{work_dir}/waiting")
        if name.startswith("delivery=")
    ]


def _replay_batches(
    spark: SparkSession, work_dir: str, job: StreamingJob, output_dir: str
) -> None:
    input_dir = folders.create_temp_dir(spark, work_dir)
    for batch_name in _list_pending_batches(spark, work_dir):
        folders.move(
            spark, f"{work_dir}/waiting/{batch_name}", f"{input_dir}/{batch_name}"
        )
        job(spark, input_dir, output_dir).awaitTermination()
