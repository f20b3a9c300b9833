"""Exact top-N rows, running totals and ranks, for tables and groups of any size.

A window function processes each group in a single task. These operators range-partition the rows into slices
instead, so that a skewed group is spread across tasks in proportion to its size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    rank,
    spark_partition_id,
    zeroifnull,
)

from placecast.sources.scratch import materialize

GROUP_SIZE = "group_size"

# Maximum group size to rank with a plain window function.
MAX_WINDOW_ROWS = 50_000

# A task holds one sorted copy of its rows per rank column. The copies total about this many maximum-size windows.
_WINDOWS_PER_TASK = 32

_MAX_LISTED_GROUPS = 1_000
_MAX_TOP_TASKS = 8_192
_SLICE = "slice"


def get_top_rows(rows: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order``.

    A single task merges the top rows of every partition, so a very large scan is coalesced first.
    """
    return rows.coalesce(_MAX_TOP_TASKS).orderBy(*order).limit(size)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Column, sum_columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group's ``total_<name>`` for each of ``sum_columns``.

    ``rows`` must be aggregated to one row per ``keys`` and ``order``, and the keys must not be null.
    """
    # Range boundaries are sampled, so materialize the slices to ensure both branches see the same ones.
    sliced_df = materialize(
        rows.repartitionByRange(*keys, order).withColumn(_SLICE, spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    preceding_slices_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums_df = sliced_df.groupBy(_SLICE, *keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    offsets_df = slice_sums_df.select(
        _SLICE,
        *keys,
        *(
            zeroifnull(F.sum(name).over(preceding_slices_window)).alias(
                f"carried_{name}"
            )
            for name in sum_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"total_{name}")
            for name in sum_columns
        ),
    )

    running_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = sliced_df.withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in sum_columns}
    )
    return local_totals_df.join(offsets_df, [_SLICE, *keys]).select(
        *rows.columns,
        *(
            expr(f"running_{name} + carried_{name} AS running_{name}")
            for name in sum_columns
        ),
        *(f"total_{name}" for name in sum_columns),
    )


def with_ranks(
    rows: DataFrame,
    group: str,
    rank_columns: Mapping[str, str],
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``GROUP_SIZE`` and descending ranks: 1 plus the number of rows in the group with a strictly greater value.

    ``rank_columns`` maps each output column to the column it ranks by; neither those nor ``group`` may be null.
    Ordinary groups need one shuffle into fixed-size tasks. Only groups larger than ``window_rows`` incur the cost
    of range partitioning.
    """
    rows = materialize(rows)
    min_partitions = math.ceil(
        rows.count() * len(rank_columns) / (_WINDOWS_PER_TASK * max(window_rows, 1))
    )
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    skewed_groups = (
        rows.groupBy(group)
        .count()
        .filter(col("count") > window_rows)
        .take(_MAX_LISTED_GROUPS + 1)
    )
    if not skewed_groups:
        return _rank_by_window(rows, group, rank_columns, num_partitions)
    if len(skewed_groups) > _MAX_LISTED_GROUPS:
        return _rank_by_slices(rows, group, rank_columns)

    is_skewed = col(group).isin([row[group] for row in skewed_groups])
    non_skewed_df = _rank_by_window(
        rows.filter(~is_skewed), group, rank_columns, num_partitions
    )
    return non_skewed_df.unionByName(
        _rank_by_slices(rows.filter(is_skewed), group, rank_columns)
    )


def _rank_by_window(
    rows: DataFrame, group: str, rank_columns: Mapping[str, str], num_partitions: int
) -> DataFrame:
    group_window = Window.partitionBy(group)
    rank_exprs = {
        name: rank().over(group_window.orderBy(desc(sort_key))).cast("bigint")
        for name, sort_key in rank_columns.items()
    }
    return rows.repartition(num_partitions, group).withColumns(
        {**rank_exprs, GROUP_SIZE: count("*").over(group_window)}
    )


def _rank_by_slices(
    rows: DataFrame, group: str, rank_columns: Mapping[str, str]
) -> DataFrame:
    ranked_df = rows
    for name, sort_key in rank_columns.items():
        value_counts_df = rows.groupBy(group, sort_key).agg(count("*").alias("n"))
        value_ranks_df = with_running_totals(
            value_counts_df, [group], desc(sort_key), ["n"]
        ).select(
            group,
            sort_key,
            expr("running_n - n + 1").alias(name),
            col("total_n").alias(GROUP_SIZE),
        )
        # A frequent value skews this join; adaptive query execution splits the skewed partition.
        ranked_df = ranked_df.drop(GROUP_SIZE).join(value_ranks_df, [group, sort_key])
    return ranked_df
