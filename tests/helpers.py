"""Shared test helpers for inspecting results and query plans."""

import hashlib
import math
import uuid

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from placecast.schema import MODEL_COLUMNS

TABLES = ("match_stats", "scoring_stats", "match_lines", "scoring_lines", "stats_feed")


def run_sql(sql, data_dir, tables=TABLES):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in tables:
            # Load the full table first, because Parquet predicate pushdown misses NaN values.
            connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (2, 0)
    if isinstance(value, list):
        return (0, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, round(value, 7))
    return (0, value)


def _values_equal(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and rounding error."""
    assert actual.schema.names == expected.schema.names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def to_pandas(df):
    return df.toArrow().to_pandas()


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def get_physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def count_records_read(spark, job):
    """Run ``job`` and return the total input records across its tasks, as reported by Spark's listener."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def hash_key(prefix, key):
    return int(
        hashlib.md5(f"{prefix}20583761:{key or ''}".encode()).hexdigest()[:8], 16
    )


def load_valid_rows(data_dir, columns=MODEL_COLUMNS):
    """Load the finite rows of ``match_stats`` into pandas, computing ``held_out`` and ``fold`` in Python."""
    pdf = pd.read_parquet(f"{data_dir}/match_stats.parquet")
    pdf = pdf[np.isfinite(pdf[list(columns)]).all(axis=1)]
    return pdf.assign(
        held_out=[hash_key("", key) % 10_000 < 1_500 for key in pdf["id"]],
        fold=[hash_key("fold:", key) % 3 for key in pdf["id"]],
    )


def r2(labels, predictions):
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def predict_with_tree(nodes_pdf, features_pdf):
    """Predict each row of ``features_pdf`` with a decision tree given as a pandas DataFrame of nodes."""
    node_ids = np.ones(len(features_pdf), dtype=np.int64)
    for node in (
        nodes_pdf[nodes_pdf["feature"].notna()].sort_values("node").itertuples()
    ):
        mask = node_ids == node.node
        node_ids[mask] = 2 * node.node + (
            features_pdf[node.feature].to_numpy()[mask] > node.threshold
        )
    return nodes_pdf.set_index("node")["prediction"][node_ids].to_numpy()
