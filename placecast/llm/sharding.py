"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from placecast.llm.columns import packed, unpack_rows
from placecast.llm.offsets import (
    SlicedOrder,
    shuffled_order,
    slice_totals,
    with_offsets,
)
from placecast.settings import SEED

# The multiplier of the published algorithm's 64-bit linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key needs about ln(shards) jumps. Even with 2**31 shards, the probability of reaching this limit is below 1e-50.
_MAX_JUMPS = 128


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG by one step, using the state's 32-bit halves to avoid integer overflow in Spark."""
    # Treating the multiplier's low half as negative keeps every product within a signed 64-bit integer.
    factor_high = (_LCG_MULTIPLIER >> 32) + 1
    factor_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - 2**32
    next_low = low * factor_low + 1
    next_high = high * factor_low + low * factor_high + shiftright(next_low, 32)
    return next_high.bitwiseAND(_LOW_32_MASK), next_low.bitwiseAND(_LOW_32_MASK)


def jump_hash(key: Column, shard_count: int) -> Column:
    """Return the zero-based shard for a 64-bit ``key``, matching other implementations of the algorithm."""
    if not 1 <= shard_count < 2**31:
        raise ValueError(f"shards must be from 1 to 2**31 - 1, not {shard_count}")

    def make_state(shard: Column, target: Column, high: Column, low: Column) -> Column:
        fields = {"shard": shard, "target": target, "high": high, "low": low}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        target = floor(
            (state["target"] + 1) * (float(2**31) / (shiftright(high, 1) + 1))
        )
        return when(
            state["target"] < shard_count,
            make_state(state["target"], target, high, low),
        ).otherwise(state)

    initial_state = make_state(
        lit(0), lit(0), shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK)
    )
    jumps = array_repeat(lit(0), min(shard_count, _MAX_JUMPS))
    return aggregate(
        jumps, initial_state, jump, lambda final_state: final_state["shard"].cast("int")
    )


def shard_for_key(key: str, shard_count: int) -> Column:
    """Return the shard for each value in the ``key`` column.

    Values are hashed as strings, so widening the column type does not reassign rows. Null is a valid key.
    """
    return jump_hash(xxhash64(col(key).cast("string")), shard_count)


def assign_shards(
    documents: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    id_column: str = "doc_id",
    order: SlicedOrder | None = None,
) -> DataFrame:
    """Add ``shard``, determined only by ``key`` and ``shard_count``, and ``slot``, a zero-based row number within it.

    Slots follow ``order``, which defaults to a deterministic shuffle of ``id_column``. They are computed per slice,
    so no single task has to process a whole shard or all rows of a hot key.

    All rows are kept, regardless of their text. Rows with equal keys, including null, share a shard, and duplicate
    rows each get their own slot. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    order = order or shuffled_order(documents.sparkSession, [col(id_column)], SEED)
    rows = documents.select(
        packed(), *order.columns(group=shard_for_key(key, shard_count), amount=lit(1))
    )
    indexed = with_offsets(rows, slice_totals(rows))
    return unpack_rows(
        indexed.withColumns({"shard": col("group.name"), "slot": col("offset")}),
        "shard",
        "slot",
    )


def find_moved_rows(
    documents: DataFrame, shard_count: int, new_shard_count: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when the shard count changes, with their ``shard`` and ``new_shard``.

    When shards are added, these are exactly the rows assigned to the new shards. No shuffle is required.
    """
    old_shard = shard_for_key(key, shard_count)
    new_shard = shard_for_key(key, new_shard_count)
    rows = documents.select(
        packed(), old_shard.alias("shard"), new_shard.alias("new_shard")
    )
    return unpack_rows(rows.filter("shard != new_shard"), "shard", "new_shard")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by several tasks; sorting its files by name gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
