"""DuckDB reference SQL for the exact (non-approximate) queries in ``exploration``."""

from placecast.queries.inputs_sql import (
    TRAINING_FILES,
    VALID_ROWS,
    melt_sql,
    try_cast_double,
)
from placecast.schema import (
    CANDIDATE_FEATURES,
    FEATURES,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    RATINGS,
    SCREENED,
)

_IS_FINITE_PAIR = "isfinite(value) AND isfinite(winplaceperc)"


def _corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _feature_names_subquery(names: tuple[str, ...]) -> str:
    return f"(SELECT unnest({list(names)}) AS feature)"


def _value_bin(n_bins: int) -> str:
    min_expr = "min(value) OVER (PARTITION BY feature)"
    max_expr = "max(value) OVER (PARTITION BY feature)"
    bin_expr = f"floor(({n_bins} * (value - {min_expr})) / ({max_expr} - {min_expr}))"
    return f"CASE WHEN {max_expr} = {min_expr} THEN 0 ELSE least({bin_expr}, {n_bins - 1}) END::INTEGER"


COLUMN_STATISTICS = f"""
SELECT feature AS column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, max(value) AS maximum
FROM {_feature_names_subquery(NUMERIC_COLUMNS)}
LEFT JOIN (SELECT * FROM {melt_sql("match_stats", NUMERIC_COLUMNS)} WHERE isfinite(value)) USING (feature)
GROUP BY feature
"""

FEATURE_LABEL_PAIRS = (
    f"SELECT feature, value, winplaceperc FROM {melt_sql('match_stats', SCREENED)}"
)

SCREEN_TRAINING_FILES = f"""
SELECT feature, count(value) AS n, {_corr("value", "winplaceperc")} AS corr,
       coalesce(abs(corr) >= 0.05, false) AS keep
FROM {_feature_names_subquery(SCREENED)}
LEFT JOIN (SELECT * FROM {melt_sql(TRAINING_FILES, SCREENED)} WHERE {_IS_FINITE_PAIR}) USING (feature)
GROUP BY feature
"""

FEATURE_RESPONSE = f"""
SELECT feature, bin, count(*) AS n, avg(value) AS mean_value, avg(winplaceperc) AS mean_label
FROM (SELECT *, {_value_bin(20)} AS bin FROM {melt_sql("match_stats", SCREENED)} WHERE {_IS_FINITE_PAIR})
GROUP BY ALL
"""

FEATURE_LABEL_DENSITY = f"""
SELECT feature, value_bin, label_bin, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, value_bin) AS share
FROM (
    SELECT feature, {_value_bin(50)} AS value_bin, least(floor(20 * winplaceperc), 19)::INTEGER AS label_bin
    FROM {melt_sql("match_stats", SCREENED)}
    WHERE isfinite(value) AND winplaceperc BETWEEN 0 AND 1
)
GROUP BY feature, value_bin, label_bin
"""

CORRELATION_MATRIX = f"""
WITH names AS (SELECT unnest({list(MODEL_COLUMNS)}) AS name, unnest(range(1, 18)) AS i),
vectors AS (SELECT [{", ".join(MODEL_COLUMNS)}] AS x FROM {VALID_ROWS})
SELECT a.name AS column_a, b.name AS column_b, count(x) AS n, {_corr("x[a.i]", "x[b.i]")} AS corr
FROM names a JOIN names b ON a.i < b.i LEFT JOIN vectors ON true
GROUP BY ALL
"""

RANK_CORRELATION_SCREEN = f"""
SELECT feature, count(x) AS n, {_corr("x", "y")} AS rank_corr
FROM {_feature_names_subquery(CANDIDATE_FEATURES)}
LEFT JOIN (
    SELECT feature,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY feature ORDER BY winplaceperc)
               + (count(*) OVER (PARTITION BY feature, winplaceperc) - 1) / 2 AS y
    FROM {melt_sql("match_stats", CANDIDATE_FEATURES)} WHERE {_IS_FINITE_PAIR}
) USING (feature)
GROUP BY feature
"""

RATING_SCREEN = f"""
WITH parsed AS (
    SELECT winplaceperc, rankpoints, winpoints, {try_cast_double("killpoints")} AS kill_rating,
           coalesce(isfinite(rankpoints) AND rankpoints <> -1, false) AS is_ranked
    FROM match_stats
),
ratings AS (
    SELECT CASE WHEN isfinite(winplaceperc) THEN winplaceperc END AS y,
           CASE WHEN is_ranked THEN rankpoints END AS rankpoints,
           CASE WHEN is_ranked THEN nullif(kill_rating, 0) ELSE kill_rating END AS killpoints,
           CASE WHEN is_ranked THEN nullif(winpoints, 0) ELSE winpoints END AS winpoints
    FROM parsed
)
SELECT feature AS rating, count(value) AS n_rated, avg(value) AS mean_rating, count(y) AS n_pairs,
       {_corr("x", "y")} AS corr
FROM {_feature_names_subquery(RATINGS)}
LEFT JOIN (
    SELECT *, CASE WHEN y IS NOT NULL THEN value END AS x FROM {melt_sql("ratings", RATINGS)} WHERE isfinite(value)
) USING (feature)
GROUP BY feature
"""

WINNER_PROFILE = f"""
SELECT feature,
       count(*) FILTER (winplaceperc = 1) AS n_winners,
       count(*) FILTER (winplaceperc <> 1) AS n_others,
       avg(value) FILTER (winplaceperc = 1) AS mean_winners,
       avg(value) FILTER (winplaceperc <> 1) AS mean_others,
       CASE WHEN min(value) < max(value) THEN (mean_winners - mean_others) / stddev_pop(value) END AS effect
FROM {_feature_names_subquery(FEATURES)} LEFT JOIN {melt_sql(VALID_ROWS, FEATURES)} USING (feature)
GROUP BY feature
"""

FEATURE_DRIFT = f"""
WITH both_tables AS (
    SELECT feature, value, value AS old, NULL AS new FROM {melt_sql("match_stats", FEATURES)}
    UNION ALL
    SELECT feature, value, NULL, value FROM {melt_sql("scoring_stats", FEATURES)}
),
gaps AS (
    SELECT *, abs(count(old) OVER up_to / nullif(count(old) OVER whole, 0)
                  - count(new) OVER up_to / nullif(count(new) OVER whole, 0)) AS gap
    FROM both_tables WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(old) AS n_training, count(new) AS n_scoring,
       avg(old) AS mean_training, avg(new) AS mean_scoring, max(gap) AS max_gap
FROM {_feature_names_subquery(FEATURES)} LEFT JOIN gaps USING (feature)
GROUP BY feature
"""
