"""Score the live feed with a pretrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placecast.models.store import AnyModel
from placecast.schema import (
    MATCH_ID,
    PLAYER_ID,
    PLAYER_MATCH_KEY,
    PREDICTION,
    RECENCY_COLUMNS,
    RECORD_ID,
    TEAM_ID,
)
from placecast.sources.keyed_table import KeyedTable
from placecast.streaming import runtime
from placecast.streaming.feed import deduplicate_records, read_feed

_SCORES_DDL = (
    f"{RECORD_ID} bigint, {PLAYER_ID} string, {MATCH_ID} string, {PREDICTION} double"
)
_CURRENT_DDL = (
    f"{MATCH_ID} string, {PLAYER_ID} string, sent_at timestamp_ntz, {RECORD_ID} bigint, {TEAM_ID} string, "
    f"{PREDICTION} double"
)


def score_feed(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    model: AnyModel,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per record to ``predictions``. Spark's file sink guarantees exactly-once writes."""
    scored_df = model.score(read_feed(spark, feed_dir)).select(
        RECORD_ID, PLAYER_ID, MATCH_ID, PREDICTION
    )
    writer = deduplicate_records(scored_df).writeStream.format("parquet")
    return runtime.start(
        spark, writer.option("path", f"{output_dir}/predictions"), output_dir, every
    )


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions committed by ``score_feed``."""
    return spark.read.schema(_SCORES_DDL).parquet(f"{output_dir}/predictions")


class CurrentPredictions(KeyedTable):
    """Persisted table of predictions from the latest record for each player and match."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(
            spark, output_dir, _CURRENT_DDL, PLAYER_MATCH_KEY, RECENCY_COLUMNS
        )


def upsert_predictions(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    model: AnyModel,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert predictions into ``CurrentPredictions``. A late-arriving record never overwrites a newer one."""
    scored_df = model.score(read_feed(spark, feed_dir)).select(
        *PLAYER_MATCH_KEY, *RECENCY_COLUMNS, TEAM_ID, PREDICTION
    )
    table = CurrentPredictions(spark, output_dir)
    return runtime.start(
        spark, scored_df.writeStream.foreachBatch(table.upsert), output_dir, every
    )
