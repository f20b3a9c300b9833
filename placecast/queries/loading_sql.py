"""DuckDB SQL equivalents of the queries in ``loading``."""

from placecast.queries.inputs_sql import (
    IS_COMPLETE,
    IS_DATA_LINE,
    LATEST_RECORDS,
    NUMBER_PATTERN,
    TRAINING_FILES,
    csv_fields,
    render_each,
)
from placecast.schema import FEATURES, MATCH_COLUMNS, MODEL_COLUMNS, NUMERIC_COLUMNS

CSV_SCAN_TYPED = f"SELECT * EXCLUDE (file_id) FROM {TRAINING_FILES}"

CSV_SCAN_INFERRED = f"""
WITH lines AS {csv_fields("scoring_lines")},
header AS (
    SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1)::INTEGER AS position
    FROM (SELECT fields FROM lines ORDER BY file_id, line_no LIMIT 1)
),
cells AS (
    SELECT position, column_name, line_no, fields[position] AS text,
           regexp_full_match(text, '[+-]?[0-9]+') AS is_whole
    FROM header LEFT JOIN lines ON {IS_DATA_LINE}
)
SELECT position, column_name,
       CASE WHEN bool_and(is_whole AND try_cast(text AS INTEGER) IS NOT NULL) FILTER (text NOTNULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(text AS BIGINT) NOTNULL) FILTER (text NOTNULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '{NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(line_no) AS n_rows,
       count(line_no) - count(text) AS n_null
FROM cells GROUP BY ALL
"""

_ANY_UNPARSEABLE = " OR ".join(
    f"NOT regexp_full_match(fields[{MATCH_COLUMNS.index(name) + 1}], '{NUMBER_PATTERN}')"
    for name in NUMERIC_COLUMNS
)
CSV_FILE_AUDIT = f"""
SELECT file_id,
       bool_or(line_no = 1 AND list_transform(fields, lambda f: lower(f)) = {list(MATCH_COLUMNS)}) AS header_ok,
       count(*) FILTER (line_no > 1 AND class IS NULL) AS n_blank,
       count(class) AS n_rows,
       {render_each("count(*) FILTER (class = '{name}') AS n_{name}", ("short", "long", "unreadable", "good"))}
FROM (
    SELECT *, CASE WHEN NOT ({IS_DATA_LINE}) THEN NULL
                   WHEN len(fields) < 29 THEN 'short'
                   WHEN len(fields) > 29 THEN 'long'
                   WHEN {_ANY_UNPARSEABLE} THEN 'unreadable'
                   ELSE 'good' END AS class
    FROM {csv_fields("match_lines")}
)
GROUP BY file_id
"""

PREPARE_TRAINING_TABLE = (
    f"SELECT {', '.join(MODEL_COLUMNS)} FROM {TRAINING_FILES} WHERE {IS_COMPLETE}"
)

SCHEMA_PROFILE = render_each(
    """
SELECT {position} AS position, '{name}' AS column_name,
       CASE WHEN typeof(any_value({name})) = 'DOUBLE' THEN 'double' ELSE 'string' END AS data_type,
       count(*) AS n_rows,
       count(*) - count({name}) AS n_null,
       count(*) FILTER (typeof({name}) = 'DOUBLE' AND isnan(try_cast({name} AS DOUBLE))) AS n_nan,
       count(*) FILTER (typeof({name}) = 'DOUBLE' AND isinf(try_cast({name} AS DOUBLE))) AS n_infinite
FROM match_stats
""",
    MATCH_COLUMNS,
    "UNION ALL",
)

_LABEL_COUNTS = """count(*) AS n_rows,
       count(*) - count(winplaceperc) AS n_null_label,
       count(*) FILTER (isnan(winplaceperc)) AS n_nan_label"""
NULL_LABEL_AUDIT = f"""
SELECT 'pruned' AS stage, 21 AS n_columns, {_LABEL_COUNTS} FROM match_stats
UNION ALL
SELECT 'cleaned', 17, {_LABEL_COUNTS} FROM match_stats WHERE {IS_COMPLETE}
"""

INCOMPLETE_ROWS_REPORT = f"""
SELECT id, groupid, matchid,
       concat_ws(',', {render_each("CASE WHEN {name} IS NULL OR isnan({name}) THEN '{name}' END", MODEL_COLUMNS)})
           AS missing_columns,
       len(string_split(missing_columns, ','))::INTEGER AS n_missing
FROM match_stats WHERE NOT {IS_COMPLETE}
"""

IMPLAUSIBLE_ROWS_REPORT = f"""
SELECT id, groupid, matchid, concat_ws(
    ',',
    CASE WHEN {render_each("isinf({name})", FEATURES, " OR ")} THEN 'infinite_value' END,
    CASE WHEN {render_each("{name} < 0 AND '{name}' <> 'damagedealt'", FEATURES, " OR ")} THEN 'negative_value' END,
    CASE WHEN headshotkills > kills AND NOT isnan(headshotkills) THEN 'more_headshots_than_kills' END,
    CASE WHEN roadkills > kills AND NOT isnan(roadkills) THEN 'more_roadkills_than_kills' END,
    CASE WHEN killstreaks > kills AND NOT isnan(killstreaks) THEN 'streak_above_kills' END,
    CASE WHEN kills > 0 AND NOT isnan(kills) AND walkdistance + ridedistance + swimdistance = 0
         THEN 'kills_without_moving' END
) AS reasons
FROM match_stats WHERE reasons <> ''
"""

PREVIEW_ROWS = "SELECT * FROM match_stats ORDER BY ALL NULLS LAST LIMIT 1000"

MERGE_STAT_CORRECTIONS = f"""
WITH latest AS {LATEST_RECORDS}
SELECT *, NULL::BIGINT AS record_id FROM match_stats ANTI JOIN latest USING (matchid, id)
UNION ALL
SELECT {", ".join(MATCH_COLUMNS)}, record_id FROM latest
"""
