"""Batch equivalents of the queries in ``streams``, written in DuckDB SQL."""

from placecast.queries import inputs_sql as sql
from placecast.queries.inputs_sql import (
    FEED_RECORDS,
    FULL_FIT,
    IS_COMPLETE,
    melt_sql,
    score_sql,
)
from placecast.schema import FEATURES, MODEL_COLUMNS

_LABELLED_RECORDS = (
    f"(SELECT * FROM {FEED_RECORDS} WHERE {sql.all_finite(MODEL_COLUMNS)})"
)

STREAM_INGEST_FILES = f"""
SELECT file_id,
       count(*) FILTER ({IS_COMPLETE}) AS n_kept,
       count(*) FILTER (NOT {IS_COMPLETE}) AS n_rejected,
       avg(winplaceperc) FILTER ({IS_COMPLETE} AND isfinite(winplaceperc)) AS mean_label
FROM {sql.TRAINING_FILES} GROUP BY file_id
"""

STREAM_SCORE_FEED = f"SELECT record_id, id, matchid, prediction_wp FROM {score_sql(FEED_RECORDS, FULL_FIT)}"

STREAM_UPSERT_PREDICTIONS = f"""
SELECT matchid, id, record_id, groupid, prediction_wp FROM {score_sql(sql.LATEST_RECORDS, FULL_FIT)}
"""

STREAM_DAILY_ACCURACY = f"""
SELECT ended_at::DATE AS day, {sql.METRIC_AGGREGATES}
FROM {score_sql(_LABELLED_RECORDS, FULL_FIT)} WHERE ended_at IS NOT NULL GROUP BY day
"""

STREAM_INPUT_MONITOR = f"""
WITH ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high
    FROM {melt_sql("match_stats", FEATURES)} WHERE isfinite(value) GROUP BY feature
)
SELECT sent_at::DATE AS day, feature, count(*) AS n,
       count(*) - count(*) FILTER (isfinite(value)) AS n_unusable,
       count(*) FILTER (isfinite(value) AND (value < low OR value > high)) AS n_outside,
       avg(value) FILTER (isfinite(value)) AS mean
FROM {melt_sql(FEED_RECORDS, FEATURES)} LEFT JOIN ranges USING (feature)
GROUP BY day, feature
"""

STREAM_RIDGE_REFRESH = (
    f"SELECT {sql.TERMS}, n FROM {sql.ridge_fit_sql(_LABELLED_RECORDS)}"
)
