"""Read and write CSV directories. Every line is one row, except headers and empty or space-only lines.

Spark's CSV reader skips tab-only lines, splits lines at stray carriage returns and fails on lines with too many
fields. Files are therefore read as text and parsed with ``functions.csv_text``. Malformed lines do not fail the
job: empty, missing or unparseable fields become null, and extra fields are ignored.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from placecast.functions.csv_text import (
    WIDENING_TYPES,
    infer_type_index,
    parse_number,
    split_fields,
)
from placecast.functions.numeric import quoted
from placecast.schema import MATCH_SCHEMA
from placecast.sources.scratch import materialize

Paths = str | list[str]
Reader = DataFrameReader | DataStreamReader

# The column holding each row's source file URI, and the SQL expression that adds it to a scan.
SOURCE_FILE = "source_file"
SOURCE_FILE_SQL = f"_metadata.file_path AS {SOURCE_FILE}"

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(reader: Reader, paths: Paths) -> DataFrame:
    """Read each ``line``, stripped of LF or CRLF, with its ``SOURCE_FILE`` and the start offset of its ``block``."""
    line_sql = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    text_df = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        SOURCE_FILE_SQL, "_metadata.file_block_start AS block", line_sql
    )


def read_with_schema(
    reader: Reader,
    paths: Paths,
    schema: StructType = MATCH_SCHEMA,
    sep: str = ",",
    header: bool = True,
    with_file: bool = False,
) -> DataFrame:
    """Read CSV files with a schema of string and double columns, mapping fields by position.

    Pass ``spark.read`` for batch or ``spark.readStream`` for streaming. Header contents are ignored;
    use ``operators.csv_audit`` to validate them beforehand.
    """
    columns = [
        (
            quoted(field.name)
            if field.dataType == StringType()
            else parse_number(field.name).alias(field.name)
        )
        for field in schema
    ]
    fields_df = _select_by_position(
        _split_lines(reader, paths, sep, header, len(schema)), schema.names
    )
    return fields_df.select(*columns, *[SOURCE_FILE] * with_file)


def read_with_inferred_schema(
    spark: SparkSession, paths: Paths, sep: str = ",", header: bool = True
) -> DataFrame:
    """Read CSV files that share a layout, taking column names from the first file's header and inferring types.

    If ``header`` is false, that file's first line only sets the column count, and columns are named ``_c0``,
    ``_c1``, etc. Each column gets the first of ``WIDENING_TYPES`` that fits all its values. Spark's
    ``inferSchema`` would also infer booleans, dates and decimals, and parses numbers more leniently.
    """
    first_file = to_glob_escaped_paths(take_first_files(list_files(spark, paths), 1))
    first_line = (
        read_lines(spark.read, first_file).select(split_fields("line", sep)).first()
    )
    names = first_line[0] if first_line else []
    default_names = [f"_c{position}" for position in range(len(names))]

    lines_df = _split_lines(spark.read, paths, sep, header, len(names))
    cells_df = lines_df.filter("NOT is_header").select(
        posexplode("fields").alias("position", "text")
    )
    type_indices = dict(
        cells_df.groupBy("position").agg(F.max(infer_type_index("text"))).collect()
    )
    casts = (
        _cast_sql(name, type_indices.get(position))
        for position, name in enumerate(default_names)
    )
    return (
        _select_by_position(lines_df, default_names)
        .selectExpr(*casts)
        .toDF(*(names if header else default_names))
    )


def read_by_name(
    spark: SparkSession,
    paths: Paths,
    names: Sequence[str],
    as_text: Collection[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Read the columns ``names``, resolved against each file's header, and append ``SOURCE_FILE``.

    Matching is case-insensitive, and columns missing from a file are null. Types are inferred except for the
    ``as_text`` columns, since inference would turn the identifier ``00123`` into 123. Headers are resolved in
    the type inference pass, so the files are scanned twice regardless of the number of layouts.
    """
    lines_df = _split_lines(spark.read, paths, sep, header=True).withColumn(
        "file_key", xxhash64(SOURCE_FILE)
    )
    schemas_df = materialize(_infer_file_schemas(lines_df, names))
    type_aggs = [
        F.max(f"type_{index}").alias(f"type_{index}") for index in range(len(names))
    ]
    layouts_df = schemas_df.groupBy("positions").agg(
        F.count("*").alias("n"), *type_aggs
    )
    n_layouts, main_layout, *type_indices = layouts_df.agg(
        F.count("*"), max_by("positions", "n"), *type_aggs
    ).first()

    positions = lit(main_layout).cast("array<int>")
    if n_layouts > 1:
        # Join only the files that differ from the most common layout; there are usually few enough to broadcast.
        overrides_df = materialize(
            schemas_df.filter(col("positions") != positions).select(
                "file_key", "positions"
            )
        )
        lines_df = lines_df.join(overrides_df, "file_key", "left")
        positions = coalesce("positions", positions)
    exprs = (
        f"nullif(get(fields, positions[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(names)
    )
    fields_df = (
        lines_df.filter("NOT is_header")
        .withColumn("positions", positions)
        .selectExpr(*exprs, SOURCE_FILE)
    )
    casts = (
        _cast_sql(name, None if name in as_text else idx)
        for name, idx in zip(names, type_indices, strict=True)
    )
    return fields_df.selectExpr(*casts, SOURCE_FILE)


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write string and double columns as CSV, overwriting ``output_dir/name``, and read the result back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_with_schema(df.sparkSession.read, path, df.schema)


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the non-empty files under ``paths`` in a ``SOURCE_FILE`` column, without opening them."""
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).selectExpr(
        SOURCE_FILE_SQL
    )


def take_first_files(files_df: DataFrame, count: int) -> list[str]:
    """Return the first ``count`` file URIs in natural sort order, where ``day=9`` comes before ``day=10``."""
    tokens = regexp_extract_all(SOURCE_FILE, lit(r"(?<==)-\d+|\d+|[^\d=]+|="), 0)
    sort_key = transform(
        tokens, lambda token: struct(token.try_cast("decimal(38, 0)"), token)
    )
    return [
        uri for (uri,) in files_df.select(SOURCE_FILE).orderBy(sort_key).take(count)
    ]


def to_glob_escaped_paths(uris: Sequence[str]) -> list[str]:
    """Decode file URIs and escape glob characters so that Spark readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _split_lines(
    reader: Reader, paths: Paths, sep: str, header: bool, limit: int | None = None
) -> DataFrame:
    """Return ``SOURCE_FILE``, ``is_header`` and the leading ``fields`` of each header and data line."""
    lines_df = read_lines(reader, paths).withColumn(
        "is_header", _is_first_line() if header else lit(False)
    )
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the split for each downstream filter.
    fields = explode(array(split_fields("line", sep, limit))).alias("fields")
    return lines_df.filter("is_header OR trim(line) != ''").select(
        SOURCE_FILE, "is_header", fields
    )


def _is_first_line() -> Column:
    """Return a predicate that matches the first line of each file in the output of ``read_lines``.

    No built-in function can access the previous row without a shuffle, so this uses an Arrow UDF that
    receives only one hash per line.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = 0
        for batch in batches:
            keys = batch.to_numpy()
            yield pa.array(np.diff(keys, prepend=previous_key) != 0)
            previous_key = keys[-1]

    return differs_from_previous.asNondeterministic()(
        xxhash64(SOURCE_FILE, "block")
    ) & (col("block") == 0)


def _select_by_position(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    exprs = (
        f"nullif(get(fields, {position}), '') AS {quoted(name)}"
        for position, name in enumerate(names)
    )
    return lines_df.filter("NOT is_header").selectExpr(*exprs, SOURCE_FILE)


def _infer_file_schemas(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the header ``positions`` of ``names`` and their widest types (``type_<n>``) for each ``file_key``."""
    cells_df = lines_df.select(
        "file_key", "is_header", posexplode("fields").alias("position", "text")
    )
    name_index = (
        array_position(lit([name.lower() for name in names]), lower("text")) - 1
    )
    columns_df = cells_df.groupBy("file_key", "position").agg(
        F.max(when(col("is_header"), name_index)).alias("name_index"),
        F.max(when(~col("is_header"), infer_type_index("text"))).alias("type"),
    )
    position_exprs = [
        f"if(name_index = {index}, position, NULL)" for index in range(len(names))
    ]
    return columns_df.groupBy("file_key").agg(
        F.expr(
            f"array({', '.join(f'min({expr})' for expr in position_exprs)}) AS positions"
        ),
        *(
            F.expr(f"min_by(type, {expr}) AS type_{index}")
            for index, expr in enumerate(position_exprs)
        ),
    )


def _cast_sql(name: str, type_index: int | None) -> str:
    return f"CAST({quoted(name)} AS {'string' if type_index is None else WIDENING_TYPES[type_index]}) AS {quoted(name)}"
