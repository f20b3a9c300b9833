"""Reshaping and partitioning helpers shared across reports."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from placecast.functions.numeric import to_double_array, quoted

COLUMN_INDEX = "column_index"
VALUE = "value"
DUPLICATE_INDEX = "copy_number"

_SALT_BUCKETS = 512
_DUPLICATES_PER_CHUNK = 10_000
_CONTENT_BUCKETS = 2**16


def melt(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` to long format: the ``keep`` columns, ``COLUMN_INDEX`` and ``VALUE``.

    This lets a single scan cover every column. An index is cheaper to group and shuffle than a name, so names
    are restored after aggregation.
    """
    return df.select(
        *keep, posexplode(to_double_array(columns)).alias(COLUMN_INDEX, VALUE)
    )


def column_name(columns: Sequence[str]) -> Column:
    """Look up the column name for a melted row's ``COLUMN_INDEX``."""
    return from_json(lit(json.dumps(list(columns))), "array<string>")[col(COLUMN_INDEX)]


def complete_column_summary(
    summary_df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    counts: Sequence[str],
) -> DataFrame:
    """Restore column names in a summary grouped by ``COLUMN_INDEX``, and add rows for columns with no values.

    The added rows have 0 in ``counts`` and null elsewhere. The broadcast side has at most one row per column.
    """
    indexes_df = summary_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr(f"int(id) AS {COLUMN_INDEX}")
    complete_df = indexes_df.join(broadcast(summary_df), COLUMN_INDEX, "left").fillna(
        0, list(counts)
    )
    return complete_df.select(column_name(columns).alias(name_column), "*").drop(
        COLUMN_INDEX
    )


def with_total_group(df: DataFrame, group: str, total_label: str = "all") -> DataFrame:
    """Duplicate every row with ``group`` set to ``total_label``, so one aggregation also yields the grand total.

    A placeholder row of nulls is added to the total group so that, unlike a rollup, it appears for empty input too.
    """
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(total_label).alias(group)
    )
    exploded_df = df.withColumn(group, explode(array(group, lit(total_label))))
    return exploded_df.unionByName(placeholder_df, allowMissingColumns=True)


def aggregation_salt() -> Column:
    """Return a salt key for aggregations with few groups and large buffers, such as sketches.

    Without salting, a single task would merge one partial aggregate from every input partition.
    """
    return (spark_partition_id() % _SALT_BUCKETS).alias("lane")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive per-row work; leave a large one unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Spark divides a small file into one split per core, but a single row group is read by only one of them.
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repartition_with_duplicate_index(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys``, sort partitions by all columns and number duplicates from 0 in ``DUPLICATE_INDEX``.

    Partitioning and row order are independent of the storage layout, so seeded sampling is reproducible, even
    after executor loss. Duplicates are counted first and distributed in chunks to limit skew.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return _repartition_and_explode_chunks(
        _chunk_duplicates(df), df.columns, keys, num_partitions
    )


def count_rows_and_find_skewed_buckets(df: DataFrame) -> tuple[int, list[int]]:
    """Return the row count and the hash buckets, out of a fixed number, that could hold over one chunk of duplicates."""
    bucket_counts_df = df.groupBy(expr(_bucket_sql(df)).alias("bucket")).count()
    skewed_buckets = collect_list(
        when(col("count") > _DUPLICATES_PER_CHUNK, col("bucket"))
    )
    return tuple(
        bucket_counts_df.agg(
            zeroifnull(F.sum("count")), sort_array(skewed_buckets)
        ).first()
    )


def repartition_deterministically(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    skewed_buckets: Sequence[int],
) -> DataFrame:
    """Partition and sort rows exactly like ``repartition_with_duplicate_index``, but without ``DUPLICATE_INDEX``.

    Duplicates are counted only in ``skewed_buckets``, as returned by ``count_rows_and_find_skewed_buckets``. All
    other rows fit in their first chunk, so they need one shuffle and no aggregation.
    """
    is_skewed = expr(
        f"{_bucket_sql(df)} IN ({', '.join(map(str, skewed_buckets))})"
        if skewed_buckets
        else "false"
    )
    non_skewed_df = df.filter(~is_skewed).selectExpr(
        "*", "0L AS last_copy", "0L AS lot"
    )
    return _repartition_and_explode_chunks(
        non_skewed_df.union(_chunk_duplicates(df.filter(is_skewed))),
        df.columns,
        keys,
        num_partitions,
    ).drop(DUPLICATE_INDEX)


def _bucket_sql(df: DataFrame) -> str:
    return f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), {_CONTENT_BUCKETS})"


def _chunk_duplicates(df: DataFrame) -> DataFrame:
    """Collapse duplicates to one row per chunk, with its start index (``lot``) and the overall last (``last_copy``)."""
    counts_df = df.groupBy(*map(quoted, df.columns)).agg(
        (count("*") - 1).alias("last_copy")
    )
    return counts_df.selectExpr(
        "*", f"explode(sequence(0, last_copy, {_DUPLICATES_PER_CHUNK})) AS lot"
    )


def _repartition_and_explode_chunks(
    chunks_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    quoted_columns = list(map(quoted, columns))
    partitioned_df = chunks_df.repartition(
        num_partitions, *map(quoted, keys), "lot"
    ).sortWithinPartitions(*quoted_columns, "lot")
    indexes_sql = f"sequence(lot, least(lot + {_DUPLICATES_PER_CHUNK - 1}, last_copy))"
    return partitioned_df.selectExpr(
        *quoted_columns, f"explode({indexes_sql}) AS {DUPLICATE_INDEX}"
    )
