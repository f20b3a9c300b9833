"""Source mixing with weights that vary during training, implemented with built-in Spark functions.

Training time runs from 0 to 1. A source's schedule is a piecewise linear weight function with evenly spaced
knots. Its total area determines the source's target token count, and the area up to a given time determines how
many of those tokens are consumed by then. A document's position is the time at which its middle token is scheduled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    ceil,
    col,
    collect_set,
    concat,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from placecast.llm.columns import packed, unpack_rows
from placecast.llm.offsets import shuffled_order, slice_totals, with_offsets
from placecast.settings import SEED
from placecast.sources.scratch import materialize


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    size_column: str = "size",
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Add ``source_size``, the source's token ``target`` and ``positions``, the times the document is sampled at.

    ``schedules`` has one row per ``source``, whose ``schedule`` is an array of one or more weights. The token
    budget, ``budget`` times the total corpus size, is allocated to sources by mean weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight.
    Each source is sampled in a seeded random order, repeated as needed. Documents are never split, so each
    source ends within half a document of its target.

    All input rows are returned, and duplicate rows are counted separately. Null is a valid source and id. Null or
    negative sizes are treated as 0. Zero-size documents and sources without a schedule are never sampled.
    Output columns replace input columns of the same name. Empty input produces empty output.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    size = greatest(col(size_column).cast("bigint"), lit(0))
    order = shuffled_order(documents.sparkSession, [col(id_column), size], seed)
    keyed_df = documents.select(
        packed(), *order.columns(group=col(source_column).cast("string"), amount=size)
    )

    slices_df = materialize(
        slice_totals(keyed_df)
        .join(_integrate_schedules(schedules), "group", "left")
        .fillna(0.0, ["weight"])
    )
    capacity = col("group_total") * float(max_epochs)
    rate = _tokens_per_weight(
        slices_df.select("group", "group_total", "weight").distinct(), capacity, budget
    )
    target = when(col("weight") > 0, least(col("weight") * rate, capacity)).otherwise(
        0.0
    )

    offsets_df = with_offsets(
        keyed_df, slices_df.withColumn("target", target)
    ).withColumnRenamed("group_total", "source_size")
    positions = transform(
        _epoch_token_offsets(),
        lambda token_offset: _schedule_inverse_cdf(token_offset / col("target")),
    )
    return unpack_rows(
        offsets_df.withColumn("positions", positions),
        "source_size",
        "target",
        "positions",
    )


def training_order(plan_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Explode the plan into one row per document occurrence, with ``epoch`` and ``position``, sorted by position.

    Ties are broken by ascending id. The result is range-partitioned, so output files are also in training order.
    """
    exploded_df = plan_df.select(
        packed(), posexplode("positions").alias("epoch", "position")
    )
    return (
        unpack_rows(exploded_df, "epoch", "position")
        .drop("positions")
        .orderBy("position", id_column)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each source's schedule and compute its ``knots``, their cumulative ``areas`` and the mean ``weight``."""
    grouped_df = schedules.groupBy(
        struct(col("source").cast("string").alias("name")).alias("group")
    ).agg(collect_set(col("schedule").cast("array<double>")).alias("given"))
    schedule = get("given", 0)
    is_valid = (
        (F.size("given") == 1)
        & (F.size(schedule) > 0)
        & forall(schedule, lambda w: (w >= 0) & (w < float("inf")))
    )
    error_message = concat(
        lit("Not one schedule of finite weights from 0 up: "),
        col("group").cast("string"),
    )
    knots = when(
        is_valid,
        when(F.size(schedule) == 1, concat(schedule, schedule)).otherwise(schedule),
    )
    validated_df = grouped_df.select(
        "group", knots.otherwise(raise_error(error_message)).alias("knots")
    )

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return array_append(
            acc, acc[i - 1] + (col("knots")[i - 1] + col("knots")[i]) / 2
        )

    num_segments = F.size("knots") - 1
    areas = aggregate(sequence(lit(1), num_segments), array(lit(0.0)), add_trapezoid)
    return validated_df.withColumn("areas", areas).withColumn(
        "weight", array_max("areas") / num_segments
    )


def _tokens_per_weight(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Compute the tokens per unit weight at which sources below capacity consume the remaining budget.

    Uses water-filling: each iteration finds the sources capped at the current rate and raises the rate for the
    rest. Returns infinity if the budget exceeds the combined capacity of all sources.
    """
    rate = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * rate >= capacity)
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("group_total") * float(budget)
            - zeroifnull(F.sum(when(is_capped, capacity))),
            # Sum as decimals so that row order can't cause rounding differences between runs.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 20)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight:
            return float("inf")
        if remaining_budget / uncapped_weight <= rate:
            return rate
        rate = remaining_budget / uncapped_weight


def _epoch_token_offsets() -> Column:
    """Return the source's cumulative token count at the document's midpoint, for each epoch that samples it."""
    midpoint = col("offset") + col("amount") / 2
    last_epoch = ceil((col("target") - midpoint) / col("source_size")) - 1
    token_offsets = transform(
        sequence(lit(0), last_epoch),
        lambda epoch: midpoint + epoch * col("source_size"),
    )
    return when(
        (col("amount") > 0) & (midpoint < col("target")), token_offsets
    ).otherwise(array())


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the training time at which the schedule's cumulative area reaches ``fraction`` (0 to 1) of its total."""
    target_area = fraction * array_max("areas")
    segment = F.size(F.filter("areas", lambda area: area < target_area)) - 1
    remaining_area = target_area - col("areas")[segment]
    w0 = col("knots")[segment]
    w1 = col("knots")[segment + 1]
    # Solve w0 * t + (w1 - w0) * t^2 / 2 = remaining_area for t, in a form that is also valid when w0 == w1.
    segment_offset = (
        2
        * remaining_area
        / (w0 + sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, lit(0.0))))
    )
    return (segment + segment_offset) / (F.size("knots") - 1)
