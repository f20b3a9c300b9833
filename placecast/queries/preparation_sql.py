"""DuckDB SQL equivalents of the deterministic queries in ``preparation``."""

from placecast.queries.inputs_sql import (
    FOLD,
    IS_COMPLETE,
    VALID_ROWS,
    FEATURE_VECTOR,
    held_out,
    ridge_fit_sql,
    score_sql,
)

ASSEMBLE_FEATURES = f"SELECT id, {FEATURE_VECTOR} AS features, winplaceperc FROM match_stats WHERE {IS_COMPLETE}"

KEYED_SPLIT_FOLDS = f"""
SELECT id, matchid,
       CASE WHEN {held_out()} THEN 'test' ELSE 'train' END AS split,
       CASE WHEN NOT {held_out()} THEN {FOLD} END AS fold
FROM {VALID_ROWS}
"""

MATCH_SPLIT_COMPARISON = " UNION ALL ".join(f"""(
WITH train AS (SELECT * FROM {VALID_ROWS} WHERE NOT {held_out(key)}),
test AS (SELECT * FROM {VALID_ROWS} WHERE {held_out(key)})
SELECT '{key}' AS split_key,
       (SELECT count(*) FROM train) AS n_train,
       count(*) AS n_test,
       (SELECT count(*) FROM test SEMI JOIN train USING (matchid, groupid)) AS n_leaked,
       sqrt(avg((winplaceperc - prediction_wp) ** 2)) AS rmse
FROM {score_sql("test", ridge_fit_sql("train"))}
)""" for key in ("id", "matchid"))
