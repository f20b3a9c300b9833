"""Running totals within arbitrarily large groups, for orderings that can be range-partitioned without sampling.

Each slice of a group is summed independently, and a prefix sum of those totals gives each slice's starting offset.
Rows are shuffled once, and no window partition holds more than one slice of a group's rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class SlicedOrder:
    """A two-level row ordering: by the partition key ``slice``, then by the sort key ``rank`` within each slice."""

    slice: Column
    rank: Column

    def columns(self, group: Column, amount: Column) -> list[Column]:
        """Return the helper columns required by ``slice_totals`` and ``with_offsets``.

        The group key is wrapped in a struct to make joins on it null-safe.
        """
        group_key = struct(group.alias("name"))
        return [
            group_key.alias("group"),
            self.slice.alias("slice"),
            self.rank.alias("rank"),
            amount.alias("amount"),
        ]


def shuffled_order(spark: SparkSession, keys: list[Column], seed: int) -> SlicedOrder:
    """Return a pseudorandom ordering determined only by ``keys`` and ``seed``.

    Slice ids are the leading bits of the hash, so the slice count scales with the cluster without changing the order.
    """
    slice_bits = (
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length() - 1
    key_hash = xxhash64(lit(seed), *keys)
    sort_key = struct(
        *(key.alias(f"key{index}") for index, key in enumerate([key_hash, *keys]))
    )
    return SlicedOrder(shiftright(key_hash, 64 - slice_bits), sort_key)


def stored_order() -> SlicedOrder:
    """Return the on-disk ordering of a sorted table: by file name, then by row position within each file."""
    sort_key = struct(
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("number"),
    )
    return SlicedOrder(input_file_name(), sort_key)


def slice_totals(df: DataFrame) -> DataFrame:
    """Compute ``slice_offset`` (the sum over preceding slices) and ``group_total`` per ``group`` and ``slice``."""
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums_df = df.groupBy("group", "slice").agg(F.sum("amount").alias("amount"))
    return slice_sums_df.select(
        "group",
        "slice",
        zeroifnull(F.sum("amount").over(preceding_window)).alias("slice_offset"),
        F.sum("amount").over(group_window).alias("group_total"),
    )


def with_offsets(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add ``offset`` (the sum of ``amount`` over the group's preceding rows) and the ``slice_totals`` columns."""
    cumulative_window = (
        Window.partitionBy("group", "slice")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets_df = df.withColumn(
        "offset", F.sum("amount").over(cumulative_window) - col("amount")
    )
    return local_offsets_df.join(totals_df, ["group", "slice"]).withColumn(
        "offset", expr("offset + slice_offset")
    )
