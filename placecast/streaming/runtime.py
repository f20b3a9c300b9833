"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

# Cap the micro-batch size so that the cluster processes a backlog at a steady rate.
_MAX_BATCH_BYTES = 256 * 2**30

# RocksDB spills large state to executor disks, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=_MAX_BATCH_BYTES,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output_dir`` and resumes from there on restart.

    If ``every`` is a trigger interval such as '1 minute', the query keeps polling its input directory. Otherwise
    it processes all available data and stops, which suits scheduled runs.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup. Values already set on the session take precedence.
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session config and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
