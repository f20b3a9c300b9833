"""DuckDB SQL equivalents of the linear-model queries in ``jobs``."""

from placecast.queries import inputs_sql as sql
from placecast.queries.inputs_sql import (
    FULL_FIT,
    SCORING_FILES,
    render_each,
    ridge_fit_sql,
    score_sql,
)
from placecast.queries.loading_sql import MERGE_STAT_CORRECTIONS
from placecast.schema import FEATURES, MODEL_COLUMNS

SCORE_FILES_WITH_SAVED_MODEL = (
    f"SELECT id, prediction_wp FROM {score_sql(SCORING_FILES, FULL_FIT)}"
)

RESUME_FILE_SCORING = f"""
SELECT file_id, count(*) AS n_rows, count(prediction_wp) AS n_scored, avg(prediction_wp) AS mean_prediction
FROM {score_sql(SCORING_FILES, FULL_FIT)} GROUP BY file_id
"""

_IMPUTED_VALUE = "CASE WHEN isfinite(s.{name}::DOUBLE) THEN s.{name} ELSE medians.{name} END AS {name}"
_IMPUTED_NAME = "CASE WHEN isfinite(s.{name}::DOUBLE) THEN NULL ELSE '{name}' END"

SCORE_WITH_FILLED_FEATURES = f"""
WITH medians AS (SELECT {render_each("list_sort(list({name}))[(count(*) + 1) // 2] AS {name}", FEATURES)} FROM {sql.VALID_ROWS}),
filled AS (
    SELECT id, matchid, {render_each(_IMPUTED_VALUE, FEATURES)},
           concat_ws(',', {render_each(_IMPUTED_NAME, FEATURES)}) AS filled_features
    FROM scoring_stats s, medians
)
SELECT id, matchid, prediction_wp, filled_features FROM {score_sql("filled", FULL_FIT)}
"""

RETRAIN_AND_PROMOTE = f"""
WITH corrected AS (SELECT * FROM ({MERGE_STAT_CORRECTIONS}) WHERE {sql.all_finite(MODEL_COLUMNS)}),
fits AS (
    FROM {ridge_fit_sql(sql.TRAINING, model="1")}
    UNION ALL
    FROM {ridge_fit_sql(f"corrected WHERE NOT {sql.held_out()}", model="2")}
),
versions AS (
    SELECT version, coalesce(any_value(n), 0) AS n_train, count(winplaceperc) AS n_test,
           sqrt(avg((winplaceperc - intercept - ({sql.WEIGHTED_SUM})) ** 2)) AS rmse
    FROM (VALUES (1), (2)) AS listed(version)
    LEFT JOIN fits ON model = version
    LEFT JOIN (FROM corrected WHERE {sql.held_out()}) ON true
    GROUP BY version
)
SELECT *, (version = 2) = coalesce(
    (SELECT rmse FROM versions WHERE version = 1) - (SELECT rmse FROM versions WHERE version = 2) > 1e-9, false
) AS in_service
FROM versions
"""
