"""Queries for loading raw files, cleaning rows and applying corrections to the training table."""

from pyspark.sql import DataFrame, SparkSession

from placecast.operators import cleaning, profiling
from placecast.plans import corrections, training_files, views
from placecast.queries.inputs import restore_csv_folder, match_stats
from placecast.sources.csv_files import read_with_schema, read_with_inferred_schema
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import read_table


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training files with the declared schema; malformed lines become rows with nulls."""
    return read_with_schema(
        spark.read, restore_csv_folder(spark, data_dir, "match_lines")
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring files with schema inference and report the inferred column names and types."""
    scoring_df = read_with_inferred_schema(
        spark, restore_csv_folder(spark, data_dir, "scoring_lines")
    )
    return profiling.profile_schema(scoring_df).drop("n_nan", "n_infinite")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each training file's header and lines, and quarantine malformed lines."""
    return training_files.audit_files(
        read_table(spark, data_dir, "match_lines"), create_scratch_folder(spark)
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete rows of the training files as a named table of the features and the label."""
    training_dir = restore_csv_folder(spark, data_dir, "match_lines")
    return training_files.publish_training_table(
        spark, training_dir, create_scratch_folder(spark)
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type and its null, NaN and infinite value counts, to verify a load."""
    return profiling.profile_schema(match_stats(spark, data_dir))


def null_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing labels in SQL, before and after replacing the view with the cleaned rows."""
    return views.audit_labels(match_stats(spark, data_dir))


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows dropped during cleaning, with the names of their null or NaN columns."""
    return cleaning.find_incomplete_rows(match_stats(spark, data_dir))


def implausible_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose statistics violate the game's rules, which suggests cheating or bad records."""
    return cleaning.find_implausible_rows(match_stats(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows under a total ordering, so the preview is deterministic."""
    return profiling.preview(match_stats(spark, data_dir), size=1_000)


def merge_stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new rows, late-arriving labels and corrections into a stored copy of the training table."""
    table_dir = create_scratch_folder(spark)
    corrections.initialise_table(match_stats(spark, data_dir), table_dir)
    return corrections.merge_corrections(
        read_table(spark, data_dir, "stats_feed"), table_dir
    )
