"""Daily monitoring metrics for the live feed.

Records can arrive days late, so daily aggregates are never finalised. This is cheap because the metrics take
only a few rows per day. Every micro-batch publishes a full snapshot under ``daily``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from placecast.models.store import AnyModel
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.drift import Ranges, count_range_violations
from placecast.operators.evaluation import compute_metrics
from placecast.schema import LABEL, PREDICTION, RECORD_ID
from placecast.sources.snapshots import SnapshotTable
from placecast.streaming import runtime
from placecast.streaming.feed import deduplicate_records, read_feed


def track_accuracy(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    model: AnyModel,
    every: str | None = None,
) -> StreamingQuery:
    """Track a deployed model's RMSE and r2 on labelled records, grouped by match end date."""
    labelled_df = filter_finite_rows(
        read_feed(spark, feed_dir), [*model.features, LABEL]
    ).filter("ended_at IS NOT NULL")
    scored_df = model.score(labelled_df).select(
        RECORD_ID, to_date("ended_at").alias("day"), LABEL, PREDICTION
    )
    return _publish_daily_metrics(
        compute_metrics(deduplicate_records(scored_df), by=["day"]), output_dir, every
    )


def monitor_inputs(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    ranges: Ranges,
    every: str | None = None,
) -> StreamingQuery:
    """Track counts of null or non-finite values and values outside ``ranges``, per send date and feature."""
    feed_df = read_feed(spark, feed_dir).select(
        RECORD_ID, to_date("sent_at").alias("day"), *ranges
    )
    return _publish_daily_metrics(
        count_range_violations(deduplicate_records(feed_df), ranges, by="day"),
        output_dir,
        every,
    )


def get_daily_metrics_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the daily metrics table written by either monitoring job."""
    return SnapshotTable(spark, f"{output_dir}/daily")


def _publish_daily_metrics(
    metrics_df: DataFrame, output_dir: str, every: str | None
) -> StreamingQuery:
    spark = metrics_df.sparkSession
    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(
        get_daily_metrics_table(spark, output_dir).publish
    )
    return runtime.start(spark, writer, output_dir, every)
