"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

_ROW_COLUMN = "row"


def packed() -> Column:
    """Pack all columns into one struct so they cannot collide with intermediate columns."""
    return F.struct("*").alias(_ROW_COLUMN)


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the row struct and append ``result_columns``, which replace packed columns of the same name."""
    passthrough_columns = [
        name
        for name in df.schema[_ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col(_ROW_COLUMN)[name].alias(name) for name in passthrough_columns),
        *result_columns
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes texts sharing an id, which also reduces skew from frequent ids."""
    return F.struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    expanded_df = df.select(packed(), struct.alias("fields")).select(
        _ROW_COLUMN, "fields.*"
    )
    return unpack_rows(expanded_df, *expanded_df.columns[1:])
