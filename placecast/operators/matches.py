"""Team- and match-level aggregations.

Match ids can be heavily skewed, as a persistent lobby can log a large share of all rows under one id. Every
report here therefore aggregates to teams or players first, and ranks with ``ordering.with_ranks``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    var_pop,
    when,
)

from placecast.functions.game import finishing_place, has_valid_label
from placecast.functions.numeric import finite_or_null, is_non_constant
from placecast.operators.ordering import GROUP_SIZE, with_ranks
from placecast.schema import LABEL, MATCH_ID, PLAYER_ID, PREDICTION, TEAM_ID

_NUMERIC_SETTINGS = ("matchduration", "maxplace", "numgroups")

# Round scores so that floating-point differences caused by summation order do not break ties between teams.
_SCORE_DECIMALS = 9


def _group_by_team(df: DataFrame) -> GroupedData:
    return df.filter(col(MATCH_ID).isNotNull() & col(TEAM_ID).isNotNull()).groupBy(
        MATCH_ID, TEAM_ID
    )


def compute_team_placements(df: DataFrame) -> DataFrame:
    """Return one row per team, with its finishing place derived from its placement percentile."""
    teams_df = _group_by_team(df).agg(
        count("*").alias("n_rows"),
        count_distinct(PLAYER_ID).alias("n_players"),
        F.sum(finite_or_null("kills")).alias("kills"),
        F.max(when(has_valid_label(), col(LABEL))).alias(LABEL),
        F.max(finite_or_null("maxplace")).alias("maxplace"),
    )
    return teams_df.withColumn("place", finishing_place(col(LABEL), col("maxplace")))


def audit_match_consistency(df: DataFrame) -> DataFrame:
    """Check that each match has one valid label per team and consistent match settings."""
    df = df.filter(col(MATCH_ID).isNotNull()).withColumn(
        "finite_label", finite_or_null(LABEL)
    )
    teams_df = df.groupBy(MATCH_ID, TEAM_ID).agg(
        count("*").alias("n_rows"),
        count_if(~has_valid_label()).alias("n_bad_labels"),
        is_non_constant("finite_label").alias("is_split"),
        F.max(finite_or_null("numgroups")).alias("stated_teams"),
        *(
            expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in _NUMERIC_SETTINGS
            for agg_func in ("min", "max")
        ),
    )
    has_team_id = col(TEAM_ID).isNotNull()
    settings_agree_sql = " AND ".join(
        f"min(min_{name}) <=> max(max_{name})" for name in _NUMERIC_SETTINGS
    )
    match_stats_df = teams_df.groupBy(MATCH_ID).agg(
        F.sum("n_rows").alias("n_rows"),
        count(TEAM_ID).alias("n_teams"),
        F.max(when(has_team_id, col("n_rows")).otherwise(0)).alias("largest_team"),
        F.max("stated_teams").alias("stated_teams"),
        count_if(has_team_id & col("is_split")).alias("n_split_teams"),
        F.sum("n_bad_labels").alias("n_bad_labels"),
        expr(settings_agree_sql).alias("numbers_agree"),
    )
    # This branch reads different columns from the one above, so with column pruning the two scans cost about one.
    distinct_counts_df = df.groupBy(MATCH_ID).agg(
        count_distinct(PLAYER_ID).alias("n_players"),
        count_distinct("matchtype").alias("n_modes"),
    )
    return match_stats_df.join(distinct_counts_df, MATCH_ID).selectExpr(
        MATCH_ID,
        "n_rows",
        "n_players",
        "n_teams",
        "largest_team",
        "stated_teams",
        "n_split_teams",
        "n_bad_labels",
        "numbers_agree AND n_modes <= 1 AS settings_agree",
    )


def find_overlapping_matches(
    training_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Return the matches present in both DataFrames, with their row counts. The result should be empty."""
    training_counts_df = training_df.groupBy(MATCH_ID).agg(
        count("*").alias("n_training_rows")
    )
    scoring_counts_df = scoring_df.groupBy(MATCH_ID).agg(
        count("*").alias("n_scoring_rows")
    )
    return training_counts_df.join(scoring_counts_df, MATCH_ID)


def count_leaked_rows(
    df: DataFrame, holdout_conditions: Mapping[str, Column]
) -> dict[str, int]:
    """For each named holdout condition, count the holdout rows with a teammate in the training set.

    Teammates share a label, so the labels of these rows leak into training.
    """
    flagged_df = df.select(
        MATCH_ID,
        TEAM_ID,
        *(
            condition.alias(f"out_{name}")
            for name, condition in holdout_conditions.items()
        ),
    )
    teams_df = _group_by_team(flagged_df).agg(
        count("*").alias("n_rows"),
        *(count_if(f"out_{name}").alias(f"n_{name}") for name in holdout_conditions),
    )
    leak_count_exprs = (
        f"coalesce(sum(n_{name}) FILTER (WHERE n_{name} < n_rows), 0) AS {name}"
        for name in holdout_conditions
    )
    return teams_df.selectExpr(*leak_count_exprs).first().asDict()


def compute_team_standings(predictions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate player predictions into a place and a placement percentile for each team in a match.

    ``extra_aggs`` are additional aggregate expressions to compute per team.
    """
    teams_df = _group_by_team(predictions_df).agg(
        count("*").alias("n_rows"),
        avg(PREDICTION).alias("mean_prediction"),
        *extra_aggs,
    )
    score = F.round("mean_prediction", _SCORE_DECIMALS)
    n_teams = col(GROUP_SIZE)
    percentile = when(n_teams > 1, (n_teams - col("place")) / (n_teams - 1)).otherwise(
        1.0
    )
    ranked_df = with_ranks(
        teams_df.withColumn("score", score), MATCH_ID, {"place": "score"}
    )
    return ranked_df.select(*teams_df.columns, "place", percentile.alias("percentile"))


def evaluate_standings(predictions_df: DataFrame) -> DataFrame:
    """Compute the player-level RMSE of three estimates: the player's prediction, team mean and team percentile.

    ``predictions_df`` must contain complete matches. The error of a team-level estimate is derived from the mean
    and variance of the team's labels, which avoids joining the standings back to the players.
    """
    standings_df = compute_team_standings(
        predictions_df,
        expr(f"avg(pow({LABEL} - {PREDICTION}, 2))").alias("player"),
        avg(LABEL).alias("mean_label"),
        var_pop(LABEL).alias("label_variance"),
    )
    team_mse_exprs = {
        "player": "player",
        "team_mean": "label_variance + pow(mean_label - mean_prediction, 2)",
        "team_percentile": "label_variance + pow(mean_label - percentile, 2)",
    }
    rmse_exprs = (
        f"sqrt(sum(n_rows * ({mse})) / sum(n_rows)) AS {name}"
        for name, mse in team_mse_exprs.items()
    )
    overall_df = standings_df.selectExpr("zeroifnull(sum(n_rows)) AS n", *rmse_exprs)
    return overall_df.unpivot("n", list(team_mse_exprs), "estimate", "rmse").select(
        "estimate", "n", "rmse"
    )


def evaluate_rankings(predictions_df: DataFrame) -> DataFrame:
    """Compute each match's mean absolute team rank error and whether the winner was predicted correctly."""
    teams_df = _group_by_team(predictions_df).agg(
        F.round(avg(PREDICTION), _SCORE_DECIMALS).alias("score"),
        F.max(LABEL).alias("result"),
    )
    return (
        with_ranks(
            teams_df.drop(TEAM_ID), MATCH_ID, {"predicted": "score", "actual": "result"}
        )
        .groupBy(MATCH_ID)
        .agg(
            count("*").alias("n_teams"),
            expr("avg(abs(predicted - actual))").alias("rank_gap"),
            expr("bool_or(predicted = 1 AND actual = 1)").alias("winner_found"),
        )
    )
