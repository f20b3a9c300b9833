"""Incrementally update the linear model as labelled records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placecast.models.linear import LinearModel, solve
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.moments import MOMENTS_DDL, Moments, compute_moments
from placecast.schema import MODEL_COLUMNS, RECORD_ID
from placecast.sources.snapshots import SnapshotTable
from placecast.sources.tables import create_local_df
from placecast.streaming import runtime
from placecast.streaming.feed import deduplicate_records, read_feed


def refresh_ridge(
    spark: SparkSession, feed_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """After each micro-batch, publish a model equivalent to a full refit on all labelled records so far.

    Only new records are read, and their moments are added to the previous batch's snapshot. Retries are
    idempotent because a retried batch starts from the same snapshot.
    """
    moments_table = SnapshotTable(spark, f"{output_dir}/moments")

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        moments = compute_moments(batch_df, MODEL_COLUMNS)
        if batch_id > 0:
            moments = (
                Moments.from_record(
                    MODEL_COLUMNS, moments_table.read(batch_id - 1).first()
                )
                + moments
            )
        moments_table.publish(
            create_local_df(spark, [moments.to_record().values()], MOMENTS_DDL),
            batch_id,
        )
        _get_models_table(spark, output_dir).publish(
            solve(moments).to_table(spark), batch_id
        )

    labelled_df = deduplicate_records(
        filter_finite_rows(read_feed(spark, feed_dir)).select(RECORD_ID, *MODEL_COLUMNS)
    )
    return runtime.start(
        spark, labelled_df.writeStream.foreachBatch(update_model), output_dir, every
    )


def load_latest_model(spark: SparkSession, output_dir: str) -> LinearModel:
    """Load the latest model published by ``refresh_ridge``."""
    return LinearModel.from_table(_get_models_table(spark, output_dir).read())


def _get_models_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_dir}/models")
