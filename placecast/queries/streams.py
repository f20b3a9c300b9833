"""Queries that replay recorded data through the streaming jobs and return each job's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placecast.models.linear import TERMS_DDL, fit_ridge
from placecast.operators.drift import compute_column_ranges
from placecast.queries.inputs import match_stats, read_valid_stats
from placecast.schema import FEATURES
from placecast.sources.csv_files import SOURCE_FILE
from placecast.sources.line_archive import file_id_of
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import read_table, create_local_df
from placecast.streaming import ingest, monitoring, refresh, scoring
from placecast.streaming.replay import StreamingJob, replay_feed, replay_files
from placecast.streaming.runtime import session_settings

_RECORDS_PER_PARTITION = 20_000_000


def _replay(spark: SparkSession, data_dir: str, job: StreamingJob) -> str:
    """Run ``job`` over the recorded feed and return its output directory."""
    feed_df = read_table(spark, data_dir, "stats_feed")
    output_dir = create_scratch_folder(spark)
    # Each shuffle partition opens a state store, and AQE does not coalesce streaming partitions.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, feed_df.count() // _RECORDS_PER_PARTITION
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        replay_feed(feed_df, job, output_dir)
    return output_dir


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest training files as they arrive and count the accepted and rejected rows per file."""
    output_dir = create_scratch_folder(spark)
    replay_files(
        read_table(spark, data_dir, "match_lines"), ingest.ingest_files, output_dir
    )
    return ingest.summarise_ingest(
        spark, output_dir, by=file_id_of(SOURCE_FILE).alias("file_id")
    )


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and score feed records as they arrive."""
    job = partial(
        scoring.score_feed, model=fit_ridge(read_valid_stats(spark, data_dir))
    )
    return scoring.read_scores(spark, _replay(spark, data_dir, job))


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction per player and match as late and corrected records arrive."""
    job = partial(
        scoring.upsert_predictions, model=fit_ridge(read_valid_stats(spark, data_dir))
    )
    return (
        scoring.CurrentPredictions(spark, _replay(spark, data_dir, job))
        .read()
        .drop("sent_at")
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the linear model's RMSE and r2 per match day as labelled records arrive."""
    job = partial(
        monitoring.track_accuracy, model=fit_ridge(read_valid_stats(spark, data_dir))
    )
    return monitoring.get_daily_metrics_table(
        spark, _replay(spark, data_dir, job)
    ).read()


def stream_input_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed for missing values and values outside the training range, per day and feature."""
    job = partial(
        monitoring.monitor_inputs,
        ranges=compute_column_ranges(match_stats(spark, data_dir), FEATURES),
    )
    return monitoring.get_daily_metrics_table(
        spark, _replay(spark, data_dir, job)
    ).read()


def stream_ridge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the linear model from the feed; the final weights match a full refit."""
    model = refresh.load_latest_model(
        spark, _replay(spark, data_dir, refresh.refresh_ridge)
    )
    return create_local_df(
        spark, ((*term, model.n) for term in model.terms()), f"{TERMS_DDL}, n bigint"
    )
