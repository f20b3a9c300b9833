"""Upserts of the feed's new rows, late-arriving labels and corrected statistics into the training table."""

from pyspark.sql import DataFrame, SparkSession

from placecast.operators.layout import repartition_if_small
from placecast.schema import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    PLAYER_MATCH_KEY,
    RECENCY_COLUMNS,
    RECORD_ID,
)
from placecast.sources.keyed_table import KeyedTable


def get_corrected_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the keyed table of match rows, each with the ``sent_at`` and ``record_id`` of its source record."""
    ddl = f"{MATCH_SCHEMA.toDDL()}, sent_at timestamp_ntz, {RECORD_ID} bigint"
    return KeyedTable(spark, table_dir, ddl, PLAYER_MATCH_KEY, RECENCY_COLUMNS)


def initialise_table(matches_df: DataFrame, table_dir: str) -> None:
    """Initialise the merge target from match rows, with null ``sent_at`` and ``record_id``."""
    initial_df = repartition_if_small(matches_df).selectExpr(
        *MATCH_COLUMNS, "NULL::timestamp_ntz AS sent_at", f"bigint(NULL) AS {RECORD_ID}"
    )
    get_corrected_table(matches_df.sparkSession, table_dir).replace(initial_df)


def merge_corrections(corrections_df: DataFrame, table_dir: str) -> DataFrame:
    """Upsert the latest record for each player and match, and return the updated table.

    A record never overwrites a newer one from an earlier merge, so merges are idempotent and can run in any
    order. If the job fails midway, readers still see the previous version of the table.
    """
    table = get_corrected_table(corrections_df.sparkSession, table_dir)
    if not table.exists():
        raise FileNotFoundError(f"No table has been started in {table_dir}")
    table.upsert(corrections_df.select(*MATCH_COLUMNS, *RECENCY_COLUMNS))
    return table.read().drop("sent_at")
