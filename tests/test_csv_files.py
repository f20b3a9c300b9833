"""Tests for reading CSV files. All file contents, including malformed lines, are synthetic."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, size
from pyspark.sql.types import StructType

from placecast.functions.csv_text import field_count, parse_number, split_fields
from placecast.operators.profiling import profile_schema
from placecast.plans.training_files import audit_files
from placecast.sources.csv_files import (
    SOURCE_FILE,
    to_glob_escaped_paths,
    take_first_files,
    list_files,
    read_by_name,
    read_with_schema,
    read_with_inferred_schema,
    write_csv,
)
from placecast.sources.line_archive import (
    archive_files,
    file_id_of,
    normalise_line_numbers,
    restore_files,
)
from placecast.sources.tables import read_table, create_local_df
from tests.helpers import get_physical_plan, count_records_read, collect_sorted_rows

LINES_DDL = "file_id bigint, line_no bigint, line string"


def write_files(csv_dir, **files):
    for name, lines in files.items():
        (csv_dir / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(csv_dir)


def test_parse_number_accepts_only_decimals_and_special_float_literals(spark):
    numbers = {
        "7": 7,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "2.": 2,
        "1E+3": 1000,
        "-Infinity": -math.inf,
    }
    invalid = [
        "",
        " ",
        "x",
        ".",
        "-",
        "n/a",
        "12..5",
        "1 204",
        "3,5",
        "5d",
        "5f",
        "0x1p3",
        "inf",
        "nan",
        "٣",
    ]
    df = create_local_df(spark, zip([*numbers, *invalid]), "text string")
    assert dict(
        df.select("text", parse_number("text")).collect()
    ) == numbers | dict.fromkeys(invalid)


def test_quoted_commas_are_not_delimiters(spark):
    counts = {
        "a": 1,
        "a,": 2,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        'a"b,c"d': 2,
        'a,"b,c': 2,
        ",,": 3,
    }
    lines_df = create_local_df(spark, zip(counts), "line string")
    assert dict(lines_df.select("line", field_count("line")).collect()) == counts
    assert dict(lines_df.select("line", size(split_fields("line"))).collect()) == counts


@pytest.mark.parametrize("sep", [",", ";", "\t", "|", "^", " ", "\\"])
def test_split_fields_strips_enclosing_quotes_for_any_delimiter(spark, sep):
    expected = {
        '"a,b",,c': ["a,b", "", "c"],
        '"a""b",': ['a"b', ""],
        '"a"b,c"': ['"a"b', 'c"'],
        ',"a,b': ["", "a,b"],
    }
    expected = {
        line.replace(",", sep): [text.replace(",", sep) for text in fields]
        for line, fields in expected.items()
    }
    lines_df = create_local_df(spark, zip(expected), "line string")
    assert (
        dict(lines_df.select("line", split_fields("line", sep)).collect()) == expected
    )


def test_reads_one_row_per_non_blank_line(spark, tmp_path):
    extra_fields = ",0" * 300_000
    lines = [
        "id,a\r",
        "\t",
        "lone\rreturn,1",
        "crlf,2\r",
        " \r",
        f"wide,3{extra_fields}",
        f'"quoted",4{extra_fields}',
    ]
    df = read_with_schema(
        spark.read,
        write_files(tmp_path, one=lines),
        StructType.fromDDL("id string, a double"),
    )
    assert collect_sorted_rows(df) == [
        ("\t", None),
        ("crlf", 2),
        ("lone\rreturn", 1),
        ("quoted", 4),
        ("wide", 3),
    ]
    assert (
        audit_files(archive_files(spark, f"{tmp_path}/one.csv"), f"{tmp_path}/audit")
        .first()
        .n_rows
        == 5
    )


@pytest.mark.parametrize("block_bytes", [16, 2**27])
@pytest.mark.parametrize("header", [True, False])
def test_only_first_line_of_each_file_is_treated_as_header(
    spark, tmp_path, configure, header, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", str(block_bytes))
    configure("spark.sql.files.minPartitionNum", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    csv_dir = write_files(tmp_path, one=["7"] * 40, two=["7"] * 3, three=["", "7"])
    assert (
        read_with_schema(
            spark.read, csv_dir, StructType.fromDDL("n double"), header=header
        ).count()
        == 44 - 2 * header
    )


def test_explicit_schema_binds_by_position_and_tolerates_malformed_lines(
    spark, tmp_path
):
    lines = [
        "b,id,a",
        "007,x,3",
        "",
        "short,1",
        "  ",
        " long ,1,2,3",
        '"a,b",,"2"',
        "b,id,a",
    ]
    schema = StructType.fromDDL("id string, a double, b double")
    assert collect_sorted_rows(
        read_with_schema(spark.read, write_files(tmp_path, one=lines), schema)
    ) == [
        (" long ", 1, 2),
        ("007", None, 3),
        ("a,b", None, 2),
        ("b", None, None),
        ("short", 1, None),
    ]


def test_splits_each_line_once_and_parses_only_referenced_columns(
    spark, tmp_path, capsys
):
    df = read_with_schema(spark.read, write_files(tmp_path, one=["header"]))
    assert get_physical_plan(df.select("kills"), capsys).count("try_cast") == 1
    assert (
        get_physical_plan(
            df.filter("kills > 1 AND heals > 1").select("kills"), capsys
        ).count(" split(")
        == 1
    )


def test_headerless_files_get_default_column_names(spark, tmp_path):
    df = read_with_inferred_schema(
        spark, write_files(tmp_path, one=["1|x", "2"]), sep="|", header=False
    )
    assert df.dtypes == [("_c0", "int"), ("_c1", "string")]
    assert collect_sorted_rows(df) == [(1, "x"), (2, None)]


def test_schema_inference_picks_narrowest_type_across_files(spark, tmp_path):
    csv_dir = write_files(
        tmp_path,
        part9=["Small;Big;Huge;Real;Word;None;Day", "+1;1;1;1;1;;2024-03-01"],
        part10=["a;b;c;d;e;f;g", "-2147483648;2147483648;9223372036854775808;NaN;true"],
    )
    df = read_with_inferred_schema(spark, csv_dir, sep=";")
    assert df.columns == ["Small", "Big", "Huge", "Real", "Word", "None", "Day"]
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "double",
        *["string"] * 3,
    ]
    assert collect_sorted_rows(df.select("Small", "Big")) == [(-(2**31), 2**31), (1, 1)]


def test_preserves_empty_duplicate_and_special_character_column_names(spark, tmp_path):
    csv_dir = write_files(tmp_path, one=['a.b,,"c, `d`",A.B,a.b', "1,x,2.5,4,5"])
    df = read_with_inferred_schema(spark, csv_dir)
    assert df.columns == ["a.b", "", "c, `d`", "A.B", "a.b"]
    assert [tuple(row) for row in df.collect()] == [(1, "x", 2.5, 4, 5)]
    assert [row.column_name for row in profile_schema(df).collect()] == df.columns
    assert collect_sorted_rows(
        read_by_name(spark, csv_dir, ["A.b"]).drop(SOURCE_FILE)
    ) == [(1,)]


def test_read_by_name_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "one": ["Id,Kills,x", "00123,1,9"],
        "odd [name] 100%": ["KILLS,id", "2,12e45"],
        "few": ["id", "7"],
    }
    df = read_by_name(
        spark, write_files(tmp_path, **files), ["id", "kills"], as_text=["id"]
    ).drop(SOURCE_FILE)
    assert df.dtypes == [("id", "string"), ("kills", "int")]
    assert collect_sorted_rows(df) == [("00123", 1), ("12e45", 2), ("7", None)]


def test_listed_files_can_be_read_individually(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, **{"day=10": ["c"], "day=9": ["b"], "day=-3": ["a"], "z{1} *": ["d"]}
    )
    paths = to_glob_escaped_paths(take_first_files(list_files(spark, csv_dir), 9))
    assert [collect_sorted_rows(spark.read.text(path)) for path in paths] == [
        [(text,)] for text in "abcd"
    ]


def test_write_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    rows = [
        (' a, "b" ', 0.1 + 0.2),
        ("00123", None),
        ("back\\slash", 1e-300),
        (None, None),
    ]
    df = create_local_df(spark, rows, "id string, value double")
    write_csv(df, str(tmp_path), "out")
    assert collect_sorted_rows(write_csv(df, str(tmp_path), "out")) == rows


@pytest.mark.parametrize("header", ["n", ""])
def test_large_file_is_restored_in_parts_without_losing_lines(spark, tmp_path, header):
    lines = [
        (5, 1, header),
        *((5, n, str(n)) for n in range(50, 1, -1)),
        (6, 1, "n"),
        (6, 2, "0"),
    ]
    csv_dir = str(tmp_path / "files")
    restore_files(create_local_df(spark, lines, LINES_DDL), csv_dir, lines_per_part=8)

    assert list_files(spark, csv_dir).count() == 8
    df = read_with_schema(
        spark.read, csv_dir, StructType.fromDDL("n double"), with_file=True
    )
    assert collect_sorted_rows(df.select(file_id_of(SOURCE_FILE), "n")) == [
        *((5, n) for n in range(2, 51)),
        (6, 0),
    ]


def test_restore_files_scans_archive_twice(spark, sample_dir, tmp_path):
    lines_df = read_table(spark, sample_dir, "match_lines")
    assert (
        count_records_read(spark, lambda: restore_files(lines_df, f"{tmp_path}/files"))
        == 2 * lines_df.count()
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "100")
    files = {
        "long": ["header", "", *(f"line {n}" for n in range(120))],
        "short": ["header", "x"],
    }
    archive_df = archive_files(spark, write_files(tmp_path, **files))
    lines_df = archive_df.select(
        regexp_extract(SOURCE_FILE, r"(\w+)\.csv", 1), "line_no", "line"
    )
    assert collect_sorted_rows(lines_df) == [
        (name, *line) for name in files for line in enumerate(files[name], 1)
    ]
    assert archive_df.select("file_id").distinct().count() == 2


def test_malformed_lines_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "match_lines")
    summary_df = audit_files(lines_df, str(tmp_path)).agg(
        *map(F.sum, ("n_long", "n_short", "n_unreadable"))
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))

    counts = collect_sorted_rows(quarantine_df.groupBy("line_class").count())
    assert counts == list(
        zip(("long", "short", "unreadable"), summary_df.first(), strict=True)
    )
    assert (
        quarantine_df.drop("line_class")
        .exceptAll(normalise_line_numbers(lines_df))
        .isEmpty()
    )
    assert (
        quarantine_df.select("file_id", "line")
        .exceptAll(lines_df.select("file_id", "line"))
        .isEmpty()
    )
