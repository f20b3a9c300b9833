"""Batch scoring of new data with a saved model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from placecast.functions.csv_text import parse_number
from placecast.models.store import AnyModel, load_model
from placecast.operators.filling import IMPUTED_FEATURES, impute_missing
from placecast.schema import IDENTIFIERS, MATCH_ID, PLAYER_ID, PREDICTION
from placecast.sources.csv_files import (
    SOURCE_FILE,
    Paths,
    read_by_name,
    read_with_schema,
    write_csv,
)
from placecast.sources.tables import write_table


def read_for_scoring(
    spark: SparkSession,
    paths: Paths,
    features: Sequence[str],
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read one row per CSV data line, with ``SOURCE_FILE``, the raw player ID and numeric ``features``.

    Columns are resolved by name if ``header`` is set, and otherwise by position in the training schema.
    """
    if header:
        df = read_by_name(
            spark, paths, [PLAYER_ID, *features], as_text=[PLAYER_ID], sep=sep
        )
    else:
        df = read_with_schema(spark.read, paths, sep=sep, header=False, with_file=True)
    # One non-numeric value makes the whole column a string. Parse it so that only that row is affected.
    string_cols = [
        name for name in features if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: parse_number(name) for name in string_cols})


def predict_files(
    spark: SparkSession,
    model: AnyModel,
    paths: Paths,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Return each CSV row's ``SOURCE_FILE``, player ID and prediction (null unless all features are finite)."""
    return model.score(
        read_for_scoring(spark, paths, model.features, sep, header)
    ).select(SOURCE_FILE, PLAYER_ID, PREDICTION)


def score_files(
    spark: SparkSession,
    model_dir: str,
    scoring_dir: str,
    output_dir: str,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Score CSV files with a saved model and write the predictions as both Parquet and CSV.

    Overwrites ``predictions`` and ``predictions_csv`` under ``output_dir``.
    """
    predictions_df = predict_files(
        spark, load_model(spark, model_dir), scoring_dir, sep, header
    ).drop(SOURCE_FILE)
    return write_csv(
        write_table(predictions_df, output_dir, "predictions"),
        output_dir,
        "predictions_csv",
    )


def score_table(df: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score a table with a saved model and write the identifier and prediction columns to ``predictions``."""
    scored_df = load_model(df.sparkSession, model_dir).score(df)
    return write_table(
        scored_df.select(*IDENTIFIERS, PREDICTION), output_dir, "predictions"
    )


def score_with_imputation(
    df: DataFrame,
    model: AnyModel,
    fill_values: Mapping[str, float | None],
    output_dir: str,
) -> DataFrame:
    """Impute missing features, score every row and write ``predictions``, recording which features were imputed."""
    scored_df = model.score(impute_missing(df, fill_values))
    return write_table(
        scored_df.select(PLAYER_ID, MATCH_ID, PREDICTION, IMPUTED_FEATURES),
        output_dir,
        "predictions",
    )
