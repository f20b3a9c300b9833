"""Column definitions and schemas. Each row describes one player in one match."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLAYER_ID = "id"
TEAM_ID = "groupid"
MATCH_ID = "matchid"

# The team's finishing percentile, from 0 (last) to 1 (first), and its predicted value.
LABEL = "winplaceperc"
PREDICTION = "prediction_wp"

# The columns of a training file, in file order.
MATCH_COLUMNS = (
    "id",
    "groupid",
    "matchid",
    "assists",
    "boosts",
    "damagedealt",
    "dbnos",
    "headshotkills",
    "heals",
    "killplace",
    "killpoints",
    "kills",
    "killstreaks",
    "longestkill",
    "matchduration",
    "matchtype",
    "maxplace",
    "numgroups",
    "rankpoints",
    "revives",
    "ridedistance",
    "roadkills",
    "swimdistance",
    "teamkills",
    "vehicledestroys",
    "walkdistance",
    "weaponsacquired",
    "winpoints",
    "winplaceperc",
)
IDENTIFIERS = (PLAYER_ID, TEAM_ID, MATCH_ID)
TEXT_COLUMNS = (*IDENTIFIERS, "killpoints", "matchtype")
NUMERIC_COLUMNS = tuple(name for name in MATCH_COLUMNS if name not in TEXT_COLUMNS)

# Excluded from all models: identifiers, ratings earned outside the match, and two columns whose
# meaning depends too heavily on match context.
RATINGS = ("killpoints", "rankpoints", "winpoints")
UNUSED_COLUMNS = (*IDENTIFIERS, *RATINGS, "longestkill", "matchtype")

# Feature selection: columns screened against the label, and the subset dropped as uninformative.
SCREENED_OUT = ("matchduration", "maxplace", "numgroups", "teamkills")
SCREENED = ("walkdistance", "killplace", *SCREENED_OUT)

CANDIDATE_FEATURES = tuple(
    name for name in MATCH_COLUMNS if name not in (*UNUSED_COLUMNS, LABEL)
)
FEATURES = tuple(name for name in CANDIDATE_FEATURES if name not in SCREENED_OUT)
MODEL_COLUMNS = (*FEATURES, LABEL)

# Standard matchtype values; any other value is an event or a custom match.
STANDARD_MODES = ("solo", "duo", "squad", "solo-fpp", "duo-fpp", "squad-fpp")

MATCH_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in TEXT_COLUMNS else DoubleType())
        for name in MATCH_COLUMNS
    ]
)

# The live feed can send multiple records per player and match; the latest takes precedence.
RECORD_ID = "record_id"
PLAYER_MATCH_KEY = (MATCH_ID, PLAYER_ID)
RECENCY_COLUMNS = ("sent_at", RECORD_ID)

# Feed timestamps are UTC and stored as TIMESTAMP_NTZ, so dates do not depend on the session time zone.
FEED_SCHEMA = StructType(
    [
        StructField(RECORD_ID, LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("ended_at", TimestampNTZType()),
        *MATCH_SCHEMA.fields,
    ]
)
