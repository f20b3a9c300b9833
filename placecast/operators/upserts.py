"""Deduplication and upsert operators for applying corrections by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordered by ``recency_cols``. Rows with a null key column are dropped.

    Partial aggregation reduces a skewed key to one record per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(max_by(struct(*value_cols), struct(*recency_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key: each update replaces all matching target rows, or is inserted if none match.

    Pass a materialized ``updates_df`` so that Spark knows its size. A small key set is then broadcast, which
    avoids shuffling the target; otherwise adaptive query execution splits any skewed partitions.
    """
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df.select(*target_df.columns)).select(
        *target_df.columns
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest change for each key, unless the target row is more recent.

    Only the changes are aggregated. If they are a small materialized table, the target is not shuffled. It is
    scanned twice: once in full, and once for only the key and recency columns of the matching rows.
    """

    def select_versions(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *(col(key).alias(prefix + key) for key in keys),
            struct(*recency_cols).alias(prefix),
        )

    def is_superseded(prefix: str, operator: str) -> Column:
        key_condition = " AND ".join(f"{key} = {prefix}{key}" for key in keys)
        return expr(
            f"{key_condition} AND struct({', '.join(recency_cols)}) {operator} {prefix}"
        )

    unchanged_df = target_df.join(
        select_versions(changes_df, "change_"),
        is_superseded("change_", "<="),
        "left_anti",
    )
    target_versions_df = select_versions(
        target_df.join(changes_df.select(*keys), list(keys), "left_semi"), "stored_"
    )
    upserts_df = get_latest_per_key(changes_df, keys, recency_cols).join(
        target_versions_df, is_superseded("stored_", "<"), "left_anti"
    )
    return unchanged_df.unionByName(upserts_df)
