"""Raw CSV files archived as a table of ``(file_id, line_no, line)``; a file's first line is its header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    when,
    zeroifnull,
)

from placecast.sources.csv_files import SOURCE_FILE, Paths, read_lines
from placecast.sources.scratch import materialize

HEADER_LINE = 1


def archive_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Number the lines of the files under ``paths``. ``file_id`` is a hash of the added ``SOURCE_FILE`` column.

    Lines are numbered within each file block by the task that reads it, then offset by the line count of
    the preceding blocks.
    """
    lines_df = materialize(
        read_lines(spark.read, paths).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    cumulative_window = Window.partitionBy(SOURCE_FILE).orderBy("block")
    offsets_df = (
        lines_df.groupBy(SOURCE_FILE, "block")
        .agg(count("*").alias("n"), F.max("position").alias("last"))
        .select(
            SOURCE_FILE,
            "block",
            (F.sum("n").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return lines_df.join(offsets_df, [SOURCE_FILE, "block"]).selectExpr(
        f"xxhash64({SOURCE_FILE}) AS file_id",
        "position + shift AS line_no",
        "line",
        SOURCE_FILE,
    )


def normalise_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Offset line numbers so that every file starts at ``HEADER_LINE``.

    Headers can then be selected with a filter. Files rarely need an offset, so the join and its shuffle
    are usually skipped.
    """
    offsets_df = (
        lines_df.groupBy("file_id")
        .agg((HEADER_LINE - F.min("line_no")).alias("shift"))
        .filter("shift != 0")
    )
    if offsets_df.isEmpty():
        return lines_df
    new_line_no = col("line_no") + zeroifnull("shift")
    return (
        lines_df.join(offsets_df, "file_id", "left")
        .withColumn("line_no", new_line_no)
        .select(*lines_df.columns)
    )


def restore_files(
    lines_df: DataFrame,
    path: str,
    subfolders: Sequence[str] = (),
    lines_per_part: int = 250_000,
    header: bool = True,
) -> None:
    """Write the archived files to the new directory ``path``, each under ``file_id=<id>``.

    Large files are split into parts so that no single task writes all of one. If ``header`` is true, each part
    starts with the header. ``subfolders`` lists additional partition columns, which must be constant within a file.
    """
    # Terminate a line that ends in a carriage return with CRLF, so that readers preserve the original character.
    line = when(col("line").endswith("\r"), concat("line", lit("\r"))).otherwise(
        col("line")
    )
    part = floor((col("line_no") - HEADER_LINE) / lines_per_part)
    parts_df = lines_df.select(
        *subfolders, "file_id", part.alias("part"), "line_no", line.alias("line")
    )
    if header:
        headers_df = parts_df.groupBy(*subfolders, "file_id").agg(
            F.min("line_no").alias("line_no"),
            min_by("line", "line_no").alias("line"),
            array_remove(collect_set("part"), F.min("part")).alias("part"),
        )
        parts_df = parts_df.unionByName(headers_df.withColumn("part", explode("part")))

    partition_columns = [*subfolders, "file_id", "part"]
    sorted_df = parts_df.repartition("file_id", "part").sortWithinPartitions(
        *partition_columns, "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy(*partition_columns).text(path)


def file_id_of(path_column: str) -> Column:
    """Extract the archive ``file_id`` from the restored file path in ``path_column``."""
    return regexp_extract(path_column, r"/file_id=(-?\d+)/part=[^/]+/[^/]+$", 1).cast(
        "bigint"
    )
