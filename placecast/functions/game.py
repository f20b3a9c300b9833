"""Game-specific column expressions: modes, rating sentinel values, validation rules and finishing places."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, lit, when

from placecast.functions.csv_text import parse_number
from placecast.functions.numeric import is_finite
from placecast.schema import FEATURES, LABEL, STANDARD_MODES


def game_mode() -> Column:
    """Return matchtype if it exactly matches a standard mode, otherwise 'other'."""
    return when(col("matchtype").isin(*STANDARD_MODES), col("matchtype")).otherwise(
        "other"
    )


def has_valid_label() -> Column:
    """Check that the label is a percentile in [0, 1]. The result is never null."""
    return coalesce(col(LABEL).between(0, 1), lit(False))


def clean_ratings() -> dict[str, Column]:
    """Return the three ratings as numeric columns, replacing 'no rating' sentinel values with null.

    The sentinel for rankpoints is -1. The other two use 0, but only for players who have rankpoints.
    """
    is_ranked = is_finite("rankpoints") & (col("rankpoints") != -1)

    def nullify_sentinel(points: Column) -> Column:
        return when(~is_ranked | (points != 0), points)

    return {
        "killpoints": nullify_sentinel(parse_number("killpoints")),
        "rankpoints": when(is_ranked, col("rankpoints")),
        "winpoints": nullify_sentinel(col("winpoints")),
    }


def rule_violations() -> dict[str, Column]:
    """Return named predicates that flag cheating or incorrectly recorded data."""
    non_negative_features = [name for name in FEATURES if name != "damagedealt"]
    conditions = {
        "infinite_value": " OR ".join(
            f"abs(double({name})) = double('Infinity')" for name in FEATURES
        ),
        # Damage is net of self-damage, so it is the only statistic that may be negative.
        "negative_value": f"least({', '.join(non_negative_features)}) < 0",
        "more_headshots_than_kills": "nanvl(headshotkills, NULL) > kills",
        "more_roadkills_than_kills": "nanvl(roadkills, NULL) > kills",
        "streak_above_kills": "nanvl(killstreaks, NULL) > kills",
        "kills_without_moving": "nanvl(kills, 0) > 0 AND walkdistance + ridedistance + swimdistance = 0",
    }
    return {name: expr(condition) for name, condition in conditions.items()}


def finishing_place(percentile: Column, worst_place: Column) -> Column:
    """Convert a percentile to the nearest integer place: 1 maps to first place and 0 to ``worst_place``."""
    return floor(worst_place - percentile * (worst_place - 1) + 0.5)
