"""Builders for small test datasets. All players, matches and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from placecast.schema import (
    LABEL,
    MATCH_COLUMNS,
    NUMERIC_COLUMNS,
    STANDARD_MODES,
    TEXT_COLUMNS,
)

MATCH_FIELDS = [
    (name, pa.string() if name in TEXT_COLUMNS else pa.float64())
    for name in MATCH_COLUMNS
]
LINE_FIELDS = [("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]
TIME_FIELDS = [("sent_at", pa.timestamp("us")), ("ended_at", pa.timestamp("us"))]
SCHEMAS = {
    "match_stats": pa.schema(MATCH_FIELDS),
    "scoring_stats": pa.schema(MATCH_FIELDS[:-1]),
    "match_lines": pa.schema(LINE_FIELDS),
    "scoring_lines": pa.schema(LINE_FIELDS),
    "stats_feed": pa.schema([("record_id", pa.int64()), *TIME_FIELDS, *MATCH_FIELDS]),
}

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0, -1.0, 0.0, 250.0)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "00123",
    "12e45",
    "P1",
    "p1 ",
    "Solo",
    'a, "b"',
    "back\\slash",
    "#1",
    "霧🦊",
    "ｚ",
)
EDGE_CASE_CSV_FIELDS = (
    "",
    '""',
    " ",
    " 7 ",
    "+3",
    ".5",
    "1e2",
    "n/a",
    '"3,5"',
    "5d",
    "0x1p3",
    "inf",
    "nan",
    "-Infinity",
)


def make_player_row(rng, **overrides):
    """Generate a realistic player row. A third of rows share one match, and roadkills is a constant inexact float."""
    match_id = "lobby" if rng.random() < 1 / 3 else f"m{rng.randrange(12)}"
    team = rng.randrange(11)
    row = {name: float(rng.randrange(2 + team)) for name in NUMERIC_COLUMNS}
    return row | {
        "id": f"p{rng.randrange(500)}",
        "groupid": f"g{team}",
        "matchid": match_id,
        "matchtype": STANDARD_MODES[len(match_id) % 6],
        "killpoints": rng.choice(["0", "1200", " 1187.0", "n/a"]),
        "walkdistance": round(rng.uniform(0, 300) * team, 1),
        "killplace": float(rng.randrange(100 - 8 * team)),
        "roadkills": 0.1,
        "matchduration": 1400.0 + len(match_id),
        "maxplace": 11.0,
        "numgroups": 11.0,
        LABEL: team / 10,
        **overrides,
    }


def _corrupt_row(rng, row):
    if rng.random() < 0.4:
        for name in rng.sample(
            [name for name in MATCH_COLUMNS if name != "roadkills"], 2
        ):
            row[name] = rng.choice(
                EDGE_CASE_STRINGS if name in TEXT_COLUMNS else EDGE_CASE_NUMBERS
            )
    return row


def _make_player_rows(rng, count):
    rows = [_corrupt_row(rng, make_player_row(rng)) for _ in range(count)]
    return [*rows, *rng.choices(rows, k=count // 10), dict.fromkeys(MATCH_COLUMNS)]


def to_csv_line(row, columns=MATCH_COLUMNS):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"' if "," in value else value
        return (
            ""
            if value is None
            else repr(value).replace("nan", "NaN").replace("inf", "Infinity")
        )

    return ",".join(format_field(row[name]).removesuffix(".0") for name in columns)


def _make_csv_file(rng, file_id, columns, count):
    header = ",".join(name.upper() if file_id % 2 else name for name in columns)
    lines = (
        [to_csv_line(row, columns) for row in _make_player_rows(rng, count)]
        if count
        else []
    )
    if count:
        lines += [
            to_csv_line(make_player_row(rng, kills="?"), columns).replace("?", field)
            for field in EDGE_CASE_CSV_FIELDS
        ]
        valid_line = to_csv_line(make_player_row(rng), columns)
        lines += [
            "",
            "   ",
            header,
            "export stopped",
            valid_line + ",",
            valid_line + ",0" * 25_000,
            valid_line[:30],
        ]
        lines.append(",".join(f'"{field}"' for field in valid_line.split(",")))
        rng.shuffle(lines)
        lines += [
            "\t",
            "\r",
            to_csv_line(
                make_player_row(random.Random(file_id), id="p\r1", matchtype="so\rlo"),
                columns,
            ),
        ]
        lines += [valid_line + ",0" * 300_000] if file_id == 10 else []
    step = 10 if file_id == 10 else 1
    return [
        {"file_id": file_id, "line_no": n * step, "line": line}
        for n, line in enumerate([header, *lines], 1)
    ]


def _make_csv_files(rng, columns):
    swapped_columns = [
        {"kills": "heals", "heals": "kills"}.get(name, name) for name in columns
    ]
    file_specs = [
        (-11, columns, 90),
        (-2, swapped_columns, 60),
        (9, columns, 0),
        (10, columns, 30),
        (2**40, columns, 20),
    ]
    lines = [line for spec in file_specs for line in _make_csv_file(rng, *spec)]
    return rng.sample(lines, len(lines))


def _make_feed_records(rng, existing_rows):
    start = datetime(2024, 3, 1)
    corrections = [
        make_player_row(rng, id=row["id"], matchid=row["matchid"])
        for row in rng.choices(existing_rows[:40], k=90)
    ]
    records = [
        {
            "record_id": 2**33 - 7 * i,
            "sent_at": start
            + timedelta(hours=rng.randrange(0, 96, 12), seconds=-rng.randrange(2)),
            "ended_at": (
                None if i % 17 == 0 else start + timedelta(hours=rng.randrange(72))
            ),
            **row,
        }
        for i, row in enumerate(_make_player_rows(rng, 150) + corrections)
    ]
    records_with_duplicates = records + rng.choices(records, k=40) + [records[0]] * 120
    return rng.sample(records_with_duplicates, len(records_with_duplicates))


def make_edge_case_tables():
    """Build tables with nulls, NaN, infinities, duplicate rows and keys, ambiguous strings and malformed CSV lines."""
    rng = random.Random(7)
    matches = _make_player_rows(rng, 600)
    return {
        "match_stats": matches,
        "scoring_stats": _make_player_rows(rng, 150),
        "match_lines": _make_csv_files(rng, MATCH_COLUMNS),
        "scoring_lines": _make_csv_files(rng, MATCH_COLUMNS[:-1]),
        "stats_feed": _make_feed_records(rng, matches),
    }


def write_data_dir(data_dir, tables):
    """Write each table to the data directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
