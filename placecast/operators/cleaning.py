"""Clean and validate raw match data for use in models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat_ws,
    inline,
    size,
    struct,
    when,
)

from placecast.functions.game import rule_violations
from placecast.functions.numeric import is_finite, is_missing
from placecast.schema import (
    IDENTIFIERS,
    LABEL,
    MODEL_COLUMNS,
    SCREENED_OUT,
    UNUSED_COLUMNS,
)


def select_candidate_columns(df: DataFrame) -> DataFrame:
    """Select the label and all candidate feature columns."""
    return df.drop(*UNUSED_COLUMNS)


def select_model_columns(df: DataFrame) -> DataFrame:
    """Select the label and the features that passed screening."""
    return df.drop(*UNUSED_COLUMNS, *SCREENED_OUT)


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in ``columns``; missing values in other columns are ignored."""
    return df.dropna(subset=list(columns))


def filter_finite_rows(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Like ``drop_incomplete_rows``, but also drop rows with infinite values, as even one would corrupt a fit."""
    return df.filter(is_finite(*columns))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that Spark does not recompute expensive columns for rows that pass a filter on them.

    The rows are unchanged. Select the required columns first, as every column in ``df`` may be evaluated.
    """
    return df.select(inline(array(struct("*"))))


def missing_column_names(columns: Sequence[str] = MODEL_COLUMNS) -> Column:
    """Return an array column listing which of ``columns`` are null or NaN in each row."""
    return array_compact(array(*(when(is_missing(name), name) for name in columns)))


def find_incomplete_rows(
    df: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    keep: Sequence[str] = IDENTIFIERS,
) -> DataFrame:
    """Return the ``keep`` columns and missing column names and count for rows that ``drop_incomplete_rows`` drops."""
    incomplete_df = df.filter(is_missing(*columns)).select(
        *keep, missing_column_names(columns).alias("missing")
    )
    return incomplete_df.select(
        *keep,
        array_join("missing", ",").alias("missing_columns"),
        size("missing").alias("n_missing"),
    )


def find_implausible_rows(
    df: DataFrame, keep: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Return rows that violate game rules, listing the violations in ``reasons``. Cleaning does not check these."""
    reasons = concat_ws(
        ",",
        *(when(is_violated, name) for name, is_violated in rule_violations().items()),
    )
    return df.select(*keep, reasons.alias("reasons")).filter("reasons != ''")


def require_labels(df: DataFrame, label: str = LABEL) -> None:
    """Raise ``ValueError`` if any row still has a null label after cleaning."""
    n_unlabelled = df.filter(col(label).isNull()).count()
    if n_unlabelled:
        raise ValueError(f"{n_unlabelled} training rows have no {label}")
