"""Tests for streaming crash recovery and the handling of late or duplicate records."""

import os
import random
import re
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placecast.models.linear import LinearModel, fit_ridge
from placecast.operators.drift import compute_column_ranges
from placecast.queries import streams_sql
from placecast.queries.inputs import match_stats, read_valid_stats
from placecast.schema import FEATURES, PREDICTION
from placecast.sources.csv_files import SOURCE_FILE
from placecast.sources.line_archive import file_id_of
from placecast.sources.snapshots import SnapshotTable
from placecast.sources.tables import read_table
from placecast.streaming import ingest, monitoring, refresh, scoring
from placecast.streaming.replay import replay_feed, replay_files
from tests.helpers import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up_tables import SCHEMAS, make_player_row

KILLS_MODEL = LinearModel(["kills"], [1.0], [0.0], intercept=0.0, n=1)


def with_crash_and_replay(job):
    """Wrap ``job`` to simulate a crash: run it, delete the last checkpoint commit, and restart to replay that batch."""

    def run_and_replay(spark, input_dir, output_dir):
        job(spark, input_dir, output_dir).awaitTermination()
        last_commit = max(Path(output_dir, "checkpoint", "commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return job(spark, input_dir, output_dir)

    return run_and_replay


def write_feed_records(feed_dir, name, *records):
    """Write (record_id, sent_hour, player_id, kills) tuples to a Parquet file as feed records."""
    rows = [
        make_player_row(
            random.Random(0),
            record_id=record_id,
            sent_at=datetime(2024, 3, 1, sent_hour),
            id=player_id,
            kills=kills,
        )
        for record_id, sent_hour, player_id, kills in records
    ]
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS["stats_feed"]), feed_dir / f"{name}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "read", "expected"),
    [
        (scoring.score_feed, scoring.read_scores, streams_sql.STREAM_SCORE_FEED),
        (
            scoring.upsert_predictions,
            lambda *args: scoring.CurrentPredictions(*args).read().drop("sent_at"),
            streams_sql.STREAM_UPSERT_PREDICTIONS,
        ),
        (
            monitoring.track_accuracy,
            lambda *args: monitoring.get_daily_metrics_table(*args).read(),
            streams_sql.STREAM_DAILY_ACCURACY,
        ),
    ],
    ids=["scores", "upserts", "accuracy"],
)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, job, read, expected):
    job_with_model = partial(job, model=fit_ridge(read_valid_stats(spark, odd_dir)))
    replay_feed(
        read_table(spark, odd_dir, "stats_feed"),
        with_crash_and_replay(job_with_model),
        str(tmp_path),
        deliveries=2,
    )
    assert_same_table(read(spark, str(tmp_path)).toArrow(), run_sql(expected, odd_dir))


def test_input_monitor_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    job = partial(
        monitoring.monitor_inputs,
        ranges=compute_column_ranges(match_stats(spark, odd_dir), FEATURES),
    )
    replay_feed(
        read_table(spark, odd_dir, "stats_feed"),
        with_crash_and_replay(job),
        str(tmp_path),
        deliveries=2,
    )
    metrics_df = monitoring.get_daily_metrics_table(spark, str(tmp_path)).read()
    assert_same_table(
        metrics_df.toArrow(), run_sql(streams_sql.STREAM_INPUT_MONITOR, odd_dir)
    )


def test_model_refresh_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "stats_feed")
    replay_feed(
        feed_df,
        with_crash_and_replay(refresh.refresh_ridge),
        str(tmp_path),
        deliveries=2,
    )
    model = refresh.load_latest_model(spark, str(tmp_path))
    expected = run_sql(streams_sql.STREAM_RIDGE_REFRESH, odd_dir)
    assert dict(model.terms()) == pytest.approx(
        {row["term"]: row["weight"] for row in expected.to_pylist()}
    )
    assert model.n == expected["n"][0].as_py()
    assert SnapshotTable(spark, f"{tmp_path}/models").versions() == [1, 0]


def test_file_ingestion_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    replay_files(
        read_table(spark, odd_dir, "match_lines"),
        with_crash_and_replay(ingest.ingest_files),
        str(tmp_path),
        2,
    )
    summary_df = ingest.summarise_ingest(
        spark, str(tmp_path), file_id_of(SOURCE_FILE).alias("file_id")
    )
    assert_same_table(
        summary_df.toArrow(), run_sql(streams_sql.STREAM_INGEST_FILES, odd_dir)
    )


def test_small_batches_upsert_without_rewriting_table(spark, tmp_path, capsys):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    batches = [
        [(record_id, 5, f"p{record_id}", 1.0) for record_id in range(5_000)],
        [
            (9001, 6, "p0", 2.0),
            (9002, 4, "p1", 2.0),
            (9003, 5, "p2", None),
            (9004, 1, "new", 2.0),
        ],
        [(0, 5, "p0", 1.0)],
    ]
    for batch_id, records in enumerate(batches):
        write_feed_records(feed_dir, batch_id, *records)
        scoring.upsert_predictions(
            spark, str(feed_dir), output_dir, KILLS_MODEL
        ).awaitTermination()

    current_df = scoring.CurrentPredictions(spark, output_dir).read()
    assert current_df.count() == 5_001
    upserted_df = current_df.filter("record_id > 9000").select("id", PREDICTION)
    assert collect_sorted_rows(upserted_df) == [("new", 2), ("p0", 2), ("p2", None)]
    assert SnapshotTable(spark, f"{output_dir}/table").versions() == [0]
    unchanged_rows_plan = get_physical_plan(current_df, capsys).split("FileScan")[0]
    assert "LeftAnti" in unchanged_rows_plan and not re.search(
        "Exchange|Aggregate|Sort", unchanged_rows_plan
    )


def test_running_query_processes_old_files_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    write_feed_records(feed_dir, "recent", (1, 9, "a", 1.0))
    write_feed_records(tmp_path, "old", (1, 9, "a", 1.0), (2, 0, "b", 2.0))
    os.utime(tmp_path / "old.parquet", (0, 86_400))

    query = scoring.score_feed(
        spark, str(feed_dir), output_dir, KILLS_MODEL, every="1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "old.parquet").rename(feed_dir / "old.parquet")
        query.processAllAvailable()
        assert any(
            "rocksdb" in name
            for name in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert collect_sorted_rows(
        scoring.read_scores(spark, output_dir).select("id", PREDICTION)
    ) == [("a", 1), ("b", 2)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
