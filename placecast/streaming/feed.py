"""The live feed: a Parquet file stream of player records, which may arrive late or be duplicated."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placecast.schema import FEED_SCHEMA, RECORD_ID
from placecast.streaming.runtime import create_file_stream_reader


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the feed as a streaming DataFrame with ``FEED_SCHEMA``."""
    return create_file_stream_reader(spark).schema(FEED_SCHEMA).parquet(feed_dir)


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id``. This triggers a shuffle, so select only the required columns first.

    Duplicates can arrive arbitrarily late, so no watermark is used to expire state. The state store holds only IDs.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[RECORD_ID].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    # Streaming dropDuplicates does no map-side aggregation, so a retry storm for one record would skew
    # a single task. Deduplicate each Arrow batch before the shuffle.
    return df.mapInArrow(deduplicate_within_batches, df.schema).dropDuplicates(
        [RECORD_ID]
    )
