"""Shared DuckDB SQL fragments for the ``_sql`` modules: inputs, hash-based splits and ridge regression."""

from collections.abc import Iterable

from placecast.schema import (
    FEATURES,
    MATCH_COLUMNS,
    MODEL_COLUMNS,
    STANDARD_MODES,
    TEXT_COLUMNS,
)

NUMBER_PATTERN = (
    r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *"
)


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` with each ``{name}`` and its 1-based ``{position}``, and join the results."""
    return separator.join(
        template.format(name=name, position=index)
        for index, name in enumerate(names, 1)
    )


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that is true when none of the columns is null, NaN or infinite."""
    return (
        f"coalesce({render_each('isfinite({name}::DOUBLE)', columns, ' AND ')}, false)"
    )


def try_cast_double(expr: str) -> str:
    """Cast a string expression to double, yielding null if it is not numeric."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN trim({expr})::DOUBLE END"


def held_out(key: str = "id") -> str:
    """Build a predicate that selects the test set by hashing ``key``."""
    return f"(('0x' || left(md5('20583761:' || coalesce({key}, '')), 8))::BIGINT % 10000 < 1500)"


def melt_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``feature``, ``position`` and ``value``, keeping all input columns."""
    structs = render_each(
        "{{'feature': '{name}', 'position': {position}, 'value': {name}::DOUBLE}}",
        columns,
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {table})"


def csv_fields(archive_table: str) -> str:
    """Build a subquery that numbers each file's lines from 1 and parses them into a list of unquoted ``fields``."""
    return f"""(
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM {archive_table}
)"""


def ridge_fit_sql(
    source: str,
    model: str = "0",
    penalty: str = "0.15",
    x: str = "",
    label: str = "winplaceperc",
) -> str:
    """Build a subquery that fits one ridge model per value of ``model`` using Gauss-Jordan elimination.

    ``source`` is the body of the FROM clause. ``x`` is a list of doubles and defaults to the feature vector.
    The output columns are ``model``, ``n``, the lists ``weights`` and ``means``, and ``intercept``.
    """
    return f"""(
WITH RECURSIVE
cells AS (
    SELECT *, len(x) AS k, unnest(range(1, len(x) + 1)) AS i
    FROM (SELECT {model} AS model, {penalty} AS penalty, list_append({x or FEATURE_VECTOR}, {label}) AS x FROM {source})
),
spreads AS (
    SELECT model, penalty, k, i, count(*) AS n, avg(x[i]) AS mean,
           CASE WHEN min(x[i]) < max(x[i]) THEN stddev_pop(x[i]) ELSE 0 END AS sd
    FROM cells GROUP BY ALL
),
covariances AS (
    SELECT model, i, j, covar_pop(x[i], x[j]) AS v
    FROM (SELECT *, unnest(range(1, k + 1)) AS j FROM cells WHERE i < k) GROUP BY ALL
),
elimination AS (
    SELECT c.model, a.k, 1 AS step, c.i, c.j,
           CASE WHEN least(a.sd, b.sd, y.sd) = 0 THEN (c.i = c.j)::DOUBLE
                WHEN c.i = c.j THEN c.v * (1 + a.penalty / y.sd)
                ELSE c.v END AS v
    FROM covariances c
    JOIN spreads a ON a.model = c.model AND a.i = c.i
    JOIN spreads b ON b.model = c.model AND b.i = c.j
    JOIN spreads y ON y.model = c.model AND y.i = y.k
    UNION ALL
    SELECT model, k, step + 1, i, j, CASE WHEN i = step THEN v / corner ELSE v - beside * above / corner END
    FROM (
        SELECT *,
               max(v) FILTER (i = step AND j = step) OVER (PARTITION BY model) AS corner,
               max(v) FILTER (j = step) OVER (PARTITION BY model, i) AS beside,
               max(v) FILTER (i = step) OVER (PARTITION BY model, j) AS above
        FROM elimination WHERE step < k
    )
)
SELECT s.model, any_value(n) AS n,
       list(v ORDER BY s.i) FILTER (s.i < s.k) AS weights,
       list(mean ORDER BY s.i) FILTER (s.i < s.k) AS means,
       sum(CASE WHEN s.i = s.k THEN mean ELSE -v * mean END) AS intercept
FROM spreads s
LEFT JOIN (SELECT * FROM elimination WHERE step = k AND j = k) e ON e.model = s.model AND e.i = s.i
GROUP BY s.model
)"""


def score_sql(source: str, fitted_model: str) -> str:
    """Build a subquery that adds ``prediction_wp`` to ``source`` using the single model in ``fitted_model``."""
    return f"""(
    SELECT r.*, CASE WHEN {all_finite(FEATURES)} THEN intercept + {WEIGHTED_SUM} END AS prediction_wp
    FROM {source} r LEFT JOIN {fitted_model} ON true
)"""


FEATURE_VECTOR = f"[{render_each('{name}::DOUBLE', FEATURES)}]"
WEIGHTED_SUM = render_each("weights[{position}] * {name}", FEATURES, " + ")
TERMS = f"unnest({['intercept', *FEATURES]}) AS term, unnest(list_prepend(intercept, weights)) AS weight"

FOLD = "(('0x' || left(md5('fold:20583761:' || coalesce(id, '')), 8))::BIGINT % 3)::INTEGER"
MODE = f"CASE WHEN matchtype IN {STANDARD_MODES} THEN matchtype ELSE 'other' END"
IS_COMPLETE = (
    f"coalesce({render_each('NOT isnan({name})', MODEL_COLUMNS, ' AND ')}, false)"
)
IS_DATA_LINE = "line_no > 1 AND trim(line, ' ') <> ''"

VALID_ROWS = f"(SELECT * FROM match_stats WHERE {all_finite(MODEL_COLUMNS)})"
TRAINING = f"(SELECT * FROM {VALID_ROWS} WHERE NOT {held_out()})"
HOLDOUT = f"(SELECT * FROM {VALID_ROWS} WHERE {held_out()})"
FULL_FIT = ridge_fit_sql(VALID_ROWS)

_TYPED_FIELDS = ", ".join(
    f"{f'fields[{position}]' if name in TEXT_COLUMNS else try_cast_double(f'fields[{position}]')} AS {name}"
    for position, name in enumerate(MATCH_COLUMNS, 1)
)
TRAINING_FILES = f"(SELECT file_id, {_TYPED_FIELDS} FROM {csv_fields('match_lines')} WHERE {IS_DATA_LINE})"

_NAMED_FIELD = "fields[list_position(header, '{name}')]"
SCORING_FILES = f"""(
    SELECT file_id, {_NAMED_FIELD.format(name="id")} AS id, {render_each(try_cast_double(_NAMED_FIELD) + " AS {name}", FEATURES)}
    FROM {csv_fields("scoring_lines")}
    JOIN (
        SELECT file_id, list_transform(fields, lambda f: lower(f)) AS header
        FROM {csv_fields("scoring_lines")} WHERE line_no = 1
    ) USING (file_id)
    WHERE {IS_DATA_LINE}
)"""

FEED_RECORDS = "(SELECT DISTINCT ON (record_id) * FROM stats_feed)"
LATEST_RECORDS = """(
    SELECT * FROM stats_feed WHERE matchid IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY matchid, id ORDER BY sent_at DESC, record_id DESC) = 1
)"""

METRIC_AGGREGATES = """count(*) AS n,
       sqrt(avg((winplaceperc - prediction_wp) ** 2)) AS rmse,
       CASE WHEN min(winplaceperc) < max(winplaceperc) THEN 1 - rmse ** 2 / var_pop(winplaceperc) END AS r2"""
