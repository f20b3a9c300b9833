"""Team-level features: aggregated player statistics and their relative rank within each match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placecast.operators.ordering import GROUP_SIZE, MAX_WINDOW_ROWS, with_ranks
from placecast.schema import FEATURES, LABEL, MATCH_ID, TEAM_ID


def get_team_feature_names(features: Sequence[str] = FEATURES) -> list[str]:
    """Return the feature columns produced by ``build_team_features``: all means, then all standings."""
    return [f"{prefix}_{name}" for prefix in ("mean", "standing") for name in features]


def build_team_features(
    players_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Aggregate players to one row per team, with ``n_rows``, the maximum label and the team features.

    A standing is the fraction of the match's other teams whose maximum is strictly below this team's maximum,
    or 0 if there are no other teams. Input values must be finite. Rows with a null match or team ID are
    dropped. A match may have any number of teams.
    """
    # Clamp the mean to [min, max] so that floating-point error cannot make a constant feature appear to vary.
    mean_exprs = (
        f"greatest(min({name}), least(avg({name}), max({name}))) AS mean_{name}"
        for name in features
    )
    # with_ranks ranks in descending order, so negate the maximums to rank them in ascending order.
    negated_max_exprs = (f"0 - max({name}) AS negated_{name}" for name in features)
    agg_exprs = [
        "count(*) AS n_rows",
        f"max({label}) AS {label}",
        *mean_exprs,
        *negated_max_exprs,
    ]
    teams_df = (
        players_df.dropna(subset=[MATCH_ID, TEAM_ID])
        .groupBy(MATCH_ID, TEAM_ID)
        .agg(*map(expr, agg_exprs))
    )

    ranked_df = with_ranks(
        teams_df,
        MATCH_ID,
        {f"rank_{name}": f"negated_{name}" for name in features},
        window_rows,
    )
    standing_exprs = (
        f"(rank_{name} - 1) / greatest({GROUP_SIZE} - 1, 1) AS standing_{name}"
        for name in features
    )
    return ranked_df.selectExpr(
        MATCH_ID,
        TEAM_ID,
        "n_rows",
        label,
        *(f"mean_{name}" for name in features),
        *standing_exprs,
    )
