"""DuckDB SQL equivalents of the queries in ``matches``."""

from placecast.queries.inputs_sql import (
    FULL_FIT,
    VALID_ROWS,
    render_each,
    held_out,
    ridge_fit_sql,
    score_sql,
)
from placecast.schema import FEATURES

_HAS_TEAM = "matchid IS NOT NULL AND groupid IS NOT NULL"

TEAM_PLACEMENTS = f"""
SELECT *, floor(maxplace - winplaceperc * (maxplace - 1) + 0.5)::BIGINT AS place
FROM (
    SELECT matchid, groupid, count(*) AS n_rows, count(DISTINCT id) AS n_players,
           sum(kills) FILTER (isfinite(kills)) AS kills,
           max(winplaceperc) FILTER (winplaceperc BETWEEN 0 AND 1) AS winplaceperc,
           max(maxplace) FILTER (isfinite(maxplace)) AS maxplace
    FROM match_stats WHERE {_HAS_TEAM} GROUP BY matchid, groupid
)
"""

MATCH_CONSISTENCY_AUDIT = f"""
WITH teams AS (
    SELECT matchid, groupid, count(*) AS size,
           count(DISTINCT winplaceperc) FILTER (isfinite(winplaceperc)) AS n_labels
    FROM match_stats WHERE {_HAS_TEAM} GROUP BY ALL
)
SELECT matchid, count(*) AS n_rows, count(DISTINCT id) AS n_players, count(DISTINCT groupid) AS n_teams,
       coalesce(max(size), 0) AS largest_team,
       max(numgroups) FILTER (isfinite(numgroups)) AS stated_teams,
       count(DISTINCT groupid) FILTER (n_labels > 1) AS n_split_teams,
       count(*) - count(*) FILTER (winplaceperc BETWEEN 0 AND 1) AS n_bad_labels,
       greatest(count(DISTINCT matchduration), count(DISTINCT matchtype),
                count(DISTINCT maxplace), count(DISTINCT numgroups)) <= 1 AS settings_agree
FROM match_stats LEFT JOIN teams USING (matchid, groupid)
WHERE matchid IS NOT NULL
GROUP BY matchid
"""

MATCH_OVERLAP_CHECK = """
SELECT matchid, count(*) FILTER (in_training) AS n_training_rows, count(*) FILTER (NOT in_training) AS n_scoring_rows
FROM (SELECT matchid, true AS in_training FROM match_stats UNION ALL SELECT matchid, false FROM scoring_stats)
WHERE matchid IS NOT NULL
GROUP BY matchid
HAVING count(DISTINCT in_training) = 2
"""

MATCH_RANKING_ACCURACY = f"""
SELECT matchid, count(*) AS n_teams, avg(abs(by_score - by_result)) AS rank_gap,
       bool_or(by_score = 1 AND by_result = 1) AS winner_found
FROM (
    SELECT matchid,
           rank() OVER (PARTITION BY matchid ORDER BY round(avg(prediction_wp), 9) DESC) AS by_score,
           rank() OVER (PARTITION BY matchid ORDER BY max(winplaceperc) DESC) AS by_result
    FROM {score_sql(VALID_ROWS, FULL_FIT)} WHERE {_HAS_TEAM} GROUP BY matchid, groupid
)
GROUP BY matchid
"""

PREDICTED_TEAM_STANDINGS = f"""
SELECT * EXCLUDE (teams), CASE WHEN teams = 1 THEN 1 ELSE (teams - place) / (teams - 1) END AS percentile
FROM (
    SELECT matchid, groupid, count(*) AS n_rows, avg(prediction_wp) AS mean_prediction,
           rank() OVER (PARTITION BY matchid ORDER BY round(avg(prediction_wp), 9) DESC) AS place,
           count(*) OVER (PARTITION BY matchid) AS teams
    FROM {score_sql("scoring_stats", FULL_FIT)}
    WHERE {_HAS_TEAM} AND prediction_wp IS NOT NULL
    GROUP BY matchid, groupid
)
"""

TEAM_STANDINGS_ACCURACY = f"""
WITH players AS (
    SELECT *, avg(prediction_wp) OVER (PARTITION BY matchid, groupid) AS team_mean
    FROM {score_sql(VALID_ROWS, ridge_fit_sql(f"{VALID_ROWS} WHERE NOT {held_out('matchid')}"))}
    WHERE {held_out("matchid")} AND {_HAS_TEAM}
),
teams AS (
    SELECT matchid, groupid,
           1 - percent_rank() OVER (PARTITION BY matchid ORDER BY round(max(team_mean), 9) DESC) AS percentile
    FROM players GROUP BY matchid, groupid
)
SELECT unnest(['player', 'team_mean', 'team_percentile']) AS estimate, count(*) AS n,
       unnest([sqrt(avg((winplaceperc - prediction_wp) ** 2)),
               sqrt(avg((winplaceperc - team_mean) ** 2)),
               sqrt(avg((winplaceperc - percentile) ** 2))]) AS rmse
FROM players JOIN teams USING (matchid, groupid)
"""

_TEAM_MEAN = "CASE WHEN min({name}) = max({name}) THEN min({name}) ELSE avg({name}) END"
_TEAM_STANDING = "percent_rank() OVER (PARTITION BY matchid ORDER BY max({name}))"

TEAM_CONTEXT_MODEL = f"""
WITH teams AS (
    SELECT matchid, groupid, CASE WHEN {held_out("matchid")} THEN 'test' ELSE 'train' END AS split, count(*) AS n_rows,
           [{render_each(_TEAM_MEAN, FEATURES)}, {render_each(_TEAM_STANDING, FEATURES)}] AS inputs,
           max(winplaceperc) AS winplaceperc
    FROM {VALID_ROWS} WHERE {_HAS_TEAM} GROUP BY matchid, groupid
)
SELECT teams.*, intercept + list_dot_product(weights, inputs) AS prediction_wp
FROM teams LEFT JOIN {ridge_fit_sql("teams WHERE split = 'train'", x="inputs")} ON true
"""
