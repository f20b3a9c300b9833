"""Input readers and directory helpers shared by the queries."""

import zlib

from pyspark.sql import DataFrame, SparkSession

from placecast.operators.cleaning import filter_finite_rows
from placecast.sources.line_archive import restore_files
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import read_table


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labelled rows, without cleaning."""
    return read_table(spark, data_dir, "match_stats")


def read_valid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled rows whose features and label are all finite."""
    return filter_finite_rows(match_stats(spark, data_dir))


def scoring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows to be scored, without cleaning."""
    return read_table(spark, data_dir, "scoring_stats")


def restore_csv_folder(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Restore the files of a line archive into a scratch directory and return its path."""
    csv_dir = f"{create_scratch_folder(spark)}/{archive_table}"
    restore_files(read_table(spark, data_dir, archive_table), csv_dir)
    return csv_dir


def get_persistent_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a path in the Spark warehouse for a query's persistent output, namespaced by ``data_dir``."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/placecast/{name}-{zlib.crc32(data_dir.encode()):08x}"
