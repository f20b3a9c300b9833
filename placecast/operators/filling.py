"""Missing value imputation, so that every row can be scored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, concat_ws, count, when

from placecast.functions.numeric import is_finite, quoted
from placecast.operators.layout import COLUMN_INDEX, VALUE, melt
from placecast.operators.ordering import with_running_totals

IMPUTED_FEATURES = "filled_features"


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact lower median of each of ``columns``, or None if there are no rows. Values must be finite.

    Value counts are aggregated before the shuffle and accumulated per range partition, so no single task sorts
    a whole column.
    """
    counts_df = (
        melt(df, columns).groupBy(COLUMN_INDEX, VALUE).agg(count("*").alias("n"))
    )
    totals_df = with_running_totals(counts_df, [COLUMN_INDEX], asc(VALUE), ["n"])
    medians_df = totals_df.filter(
        "2 * running_n >= total_n AND 2 * (running_n - n) < total_n"
    )
    medians = dict(medians_df.select(COLUMN_INDEX, VALUE).collect())
    return {name: medians.get(index) for index, name in enumerate(columns)}


def impute_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values with ``fill_values``, listing affected columns in ``IMPUTED_FEATURES``."""
    imputed_names = concat_ws(
        ",", *(when(~is_finite(name), name) for name in fill_values)
    )
    imputed_columns = {
        name: when(is_finite(name), col(quoted(name))).otherwise(fill_values[name])
        for name in fill_values
    }
    return df.withColumns({IMPUTED_FEATURES: imputed_names, **imputed_columns})
