"""Validate raw CSV lines from a line archive before loading them."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, lit, trim, when
from pyspark.sql.types import StructType

from placecast.functions.csv_text import (
    field_count,
    matches_schema,
    normalize_separator,
)
from placecast.schema import MATCH_SCHEMA
from placecast.sources.line_archive import HEADER_LINE, normalise_line_numbers

MALFORMED_LINE_CLASSES = ("short", "long", "unreadable")


def find_flagged_lines(
    lines_df: DataFrame,
    schema: StructType = MATCH_SCHEMA,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Return all lines other than valid data lines, classified in a ``line_class`` column.

    The class is 'header', 'wrong_header', 'blank' or one of ``MALFORMED_LINE_CLASSES``.

    A header must list the schema's columns in order (case-insensitive). Fields are mapped by position, so a file
    with a wrong header may load without errors yet put values in the wrong columns. If ``header`` is false, the
    first line is treated like any other.
    """
    header_regex = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, schema.names)
    )
    header_class = when(
        col("comma_line").rlike(rf"(?i)\A{header_regex}\z"), "header"
    ).otherwise("wrong_header")
    n_fields = field_count("comma_line")
    line_class = (
        when(lit(header) & (col("line_no") == HEADER_LINE), header_class)
        .when(trim("line") == "", "blank")
        .when(matches_schema("comma_line", schema), "good")
        .when(n_fields < len(schema), "short")
        .when(n_fields > len(schema), "long")
        .otherwise("unreadable")
    )
    numbered_df = normalise_line_numbers(lines_df).withColumn(
        "comma_line", normalize_separator("line", sep)
    )
    return (
        numbered_df.withColumn("line_class", line_class)
        .drop("comma_line")
        .filter("line_class != 'good'")
    )


def summarise_files(
    lines_df: DataFrame, flagged_df: DataFrame, file_column: str = "file_id"
) -> DataFrame:
    """Report, per file, whether the header (if any) is valid and the number of lines in each class.

    ``flagged_df`` is the result of ``find_flagged_lines`` on ``lines_df``. All other lines are valid, so their text
    is not read again.
    """
    line_class = col("line_class")
    n_good = count_if(line_class.isNull()) - count(line_class)
    return (
        lines_df.select(file_column)
        .unionByName(
            flagged_df.select(file_column, line_class), allowMissingColumns=True
        )
        .groupBy(file_column)
        .agg(
            bool_and(~line_class.eqNullSafe("wrong_header")).alias("header_ok"),
            count_if(line_class == "blank").alias("n_blank"),
            (count_if(line_class.isin(*MALFORMED_LINE_CLASSES)) + n_good).alias(
                "n_rows"
            ),
            *(
                count_if(line_class == class_name).alias(f"n_{class_name}")
                for class_name in MALFORMED_LINE_CLASSES
            ),
            n_good.alias("n_good"),
        )
    )
