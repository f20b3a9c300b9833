"""DuckDB SQL equivalents of the closed-form queries in ``linear``."""

from placecast.queries import inputs_sql as sql
from placecast.queries.inputs_sql import (
    MODE,
    TERMS,
    all_finite,
    render_each,
    held_out,
    melt_sql,
    ridge_fit_sql,
    score_sql,
)
from placecast.queries.linear import ERROR_BY_KILLS
from placecast.schema import (
    CANDIDATE_FEATURES,
    FEATURES,
    LABEL,
    MODEL_COLUMNS,
    SCREENED_OUT,
)

_BASELINE = ridge_fit_sql(sql.TRAINING)
_ERRORS = f"(SELECT *, winplaceperc - prediction_wp AS residual FROM {score_sql(sql.HOLDOUT, _BASELINE)})"
_RESIDUALS = f"""(
    SELECT *, CASE WHEN rmse = 0 THEN 0 ELSE residual / rmse END AS rmse_multiple
    FROM (SELECT *, sqrt(avg(residual ** 2) OVER ()) AS rmse FROM {_ERRORS})
)"""

LINEAR_BASELINE_REPORT = f"""
WITH usable AS (SELECT * FROM {sql.TRAINING_FILES} WHERE {all_finite(MODEL_COLUMNS)}),
test AS (SELECT * FROM usable WHERE {held_out()}),
predictions AS {score_sql("test", ridge_fit_sql(f"usable WHERE NOT {held_out()}"))},
overall AS (SELECT {sql.METRIC_AGGREGATES} FROM predictions)
SELECT CASE WHEN abs(winplaceperc - prediction_wp) <= rmse THEN 1
            WHEN abs(winplaceperc - prediction_wp) <= 2 * rmse THEN 2
            ELSE 3 END AS band,
       count(*) AS n, count(*) / any_value(overall.n) AS share, rmse, r2
FROM predictions JOIN overall ON true
GROUP BY ALL
"""

RIDGE_COEFFICIENTS = f"""
SELECT term, feature_index, weight,
       CASE WHEN term <> 'intercept' THEN
           row_number() OVER (ORDER BY term = 'intercept', abs(weight) DESC, feature_index)
       END::INTEGER AS rank
FROM (SELECT {TERMS}, nullif(unnest(range(-1, 16)), -1)::INTEGER AS feature_index FROM {_BASELINE})
"""

RIDGE_FEATURE_EFFECTS = f"""
SELECT feature, weights[position] AS weight, stddev, weight * stddev AS effect,
       row_number() OVER (ORDER BY abs(effect) DESC, position)::INTEGER AS rank
FROM (SELECT feature, position, stddev_pop(value) AS stddev FROM {melt_sql(sql.TRAINING, FEATURES)} GROUP BY ALL)
JOIN {_BASELINE} ON true
"""

LINEAR_EQUATION = f"""
SELECT string_agg(
    CASE WHEN term = 'intercept' THEN printf('y = %.6f', weight)
         ELSE printf(' %s (%.6f * %s)', CASE WHEN weight > 0 THEN '+' ELSE '-' END, abs(weight), term) END,
    '' ORDER BY rank NULLS FIRST
) AS equation
FROM ({RIDGE_COEFFICIENTS})
"""

RIDGE_PENALTY_SEARCH = f"""
WITH penalties AS (SELECT unnest([0.0015, 0.015, 0.05, 0.15, 0.5, 1.5])::DOUBLE AS penalty),
folded AS (SELECT *, {sql.FOLD} AS fold FROM {sql.TRAINING} JOIN penalties ON true),
fits AS {ridge_fit_sql("folded JOIN range(3) t(left_out) ON fold <> left_out", "[penalty, left_out]", "penalty")},
errors AS (
    SELECT penalty, sqrt(avg((winplaceperc - intercept - ({sql.WEIGHTED_SUM})) ** 2)) AS rmse
    FROM folded JOIN fits ON model = [penalty, fold] GROUP BY penalty, fold
)
SELECT *, mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY mean_rmse, penalty) = 1 AS is_best
FROM (
    SELECT penalty, CASE WHEN count(rmse) = 3 THEN avg(rmse) END AS mean_rmse
    FROM penalties LEFT JOIN errors USING (penalty) GROUP BY penalty
)
"""

RIDGE_PER_MODE = (
    f"SELECT model AS mode, {TERMS}, n FROM {ridge_fit_sql(sql.VALID_ROWS, model=MODE)}"
)

# Each variant excludes a column by setting it to a constant, which forces its coefficient to 0.
_VARIANTS = [
    "base",
    *(f"drop_{name}" for name in FEATURES),
    *(f"add_{name}" for name in SCREENED_OUT),
]
FEATURE_ABLATION = f"""
WITH variants AS (SELECT unnest({_VARIANTS}) AS variant),
masked AS (
    SELECT variant, winplaceperc, {held_out()} AS is_test,
           [{render_each("CASE WHEN variant = 'drop_{name}' THEN 0 ELSE {name} END", FEATURES)},
            {render_each("CASE WHEN variant = 'add_{name}' THEN {name} ELSE 0 END", SCREENED_OUT)}] AS inputs
    FROM match_stats JOIN variants ON true
    WHERE {all_finite([*CANDIDATE_FEATURES, LABEL])}
),
errors AS (
    SELECT variant, sqrt(avg((winplaceperc - intercept - list_dot_product(weights, inputs)) ** 2)) AS rmse
    FROM masked JOIN {ridge_fit_sql("masked WHERE NOT is_test", model="variant", x="inputs")} ON model = variant
    WHERE is_test GROUP BY variant
)
SELECT variant, CASE variant[1:3] WHEN 'dro' THEN 15 WHEN 'add' THEN 17 ELSE 16 END AS n_features, rmse
FROM variants LEFT JOIN errors USING (variant)
"""

LINEAR_HOLDOUT_SCORES = (
    f"SELECT id, {', '.join(MODEL_COLUMNS)}, prediction_wp FROM {_ERRORS}"
)

HOLDOUT_RESIDUALS = (
    f"SELECT id, winplaceperc, prediction_wp, residual, rmse_multiple FROM {_RESIDUALS}"
)

HOLDOUT_METRICS_BY_MODE = f"""
SELECT coalesce(game_mode, 'all') AS mode, {sql.METRIC_AGGREGATES}
FROM (SELECT *, {MODE} AS game_mode FROM {_ERRORS})
GROUP BY ROLLUP (game_mode)
"""

CALIBRATION_BINS = f"""
SELECT CASE WHEN prediction_wp < 0 THEN -1 WHEN prediction_wp >= 1 THEN 10
            ELSE floor(10 * prediction_wp) END::INTEGER AS bin,
       count(*) AS n, avg(prediction_wp) AS mean_prediction, avg(winplaceperc) AS mean_label,
       sqrt(avg(residual ** 2)) AS rmse
FROM {_ERRORS} GROUP BY bin
"""

WORST_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY abs(residual) DESC, id, matchid, winplaceperc, prediction_wp)::INT AS rank,
       id, matchid, winplaceperc, prediction_wp, residual
FROM {_ERRORS} QUALIFY rank <= 100
"""

PREDICTION_CONTRIBUTIONS = f"""
WITH fit AS {sql.FULL_FIT},
predictions AS (SELECT * FROM {score_sql("scoring_stats", "fit")} WHERE prediction_wp IS NOT NULL),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM predictions)
SELECT id, matchid, prediction_wp,
       row_number() OVER (PARTITION BY row_no ORDER BY abs(contribution) DESC, position)::INTEGER AS rank,
       feature, contribution
FROM (
    SELECT *, weights[position] * (value - means[position]) AS contribution
    FROM {melt_sql("numbered", FEATURES)} JOIN fit ON true
)
QUALIFY rank <= 3
"""

ERROR_BY_KILLS_ON_VIEWS = f"""
WITH training_rows AS (SELECT * FROM match_stats WHERE {sql.IS_COMPLETE}), holdout_residuals AS {_RESIDUALS}
{ERROR_BY_KILLS}
"""
