"""Jobs over raw training files: auditing, feature screening, table publishing and baseline fitting."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placecast.models.linear import LinearModel, fit_ridge
from placecast.models.linear_reports import format_equation, equation_table
from placecast.operators.cleaning import (
    select_candidate_columns,
    drop_incomplete_rows,
    filter_finite_rows,
    select_model_columns,
    require_labels,
)
from placecast.operators.csv_audit import (
    MALFORMED_LINE_CLASSES,
    summarise_files,
    find_flagged_lines,
)
from placecast.operators.evaluation import (
    compute_metrics,
    format_metrics,
    compute_error_bands,
    with_residuals,
)
from placecast.operators.screening import screen_by_correlation
from placecast.operators.splitting import split_by_key
from placecast.plans.views import RESIDUALS_VIEW, TRAINING_VIEW
from placecast.schema import MODEL_COLUMNS, PLAYER_ID, SCREENED
from placecast.sources import folders
from placecast.sources.csv_files import read_with_schema
from placecast.sources.scratch import materialize
from placecast.sources.tables import write_table

TRAINING_TABLE = "training_table"

log = logging.getLogger(__name__)


def audit_files(
    lines_df: DataFrame,
    output_dir: str,
    file_col: str = "file_id",
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Validate archived training files line by line and summarise the results by ``file_col``.

    Writes the ``summary`` table and a ``quarantine`` table of the raw malformed lines, with their file, line
    number and class.
    """
    flagged_df = materialize(find_flagged_lines(lines_df, sep=sep, header=header))
    write_table(
        flagged_df.filter(flagged_df["line_class"].isin(*MALFORMED_LINE_CLASSES)),
        output_dir,
        "quarantine",
    )
    return write_table(
        summarise_files(lines_df, flagged_df, file_col), output_dir, "summary"
    )


def screen_files(
    spark: SparkSession,
    training_dir: str,
    view: str = TRAINING_VIEW,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Report which of the ``SCREENED`` columns correlate with placement.

    Also registers all candidate columns, unfiltered, as the temp view ``view`` for further analysis in SQL.
    """
    select_candidate_columns(
        read_with_schema(spark.read, training_dir, sep=sep, header=header)
    ).createOrReplaceTempView(view)
    return screen_by_correlation(spark.table(view), SCREENED)


def publish_training_table(
    spark: SparkSession,
    training_dir: str,
    output_dir: str,
    table: str = TRAINING_TABLE,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Publish the features and label of all complete rows as a catalog table, overwriting any existing one.

    The table is stored as Parquet under ``output_dir``, so that later jobs need not parse CSV again.
    """
    cleaned_df = drop_incomplete_rows(
        select_model_columns(
            read_with_schema(spark.read, training_dir, sep=sep, header=header)
        )
    )
    # The catalog resolves relative paths against the warehouse, and a same-named temp view would shadow the table.
    path = folders.qualify_path(spark, f"{output_dir}/training_table")
    spark.catalog.dropTempView(table)
    cleaned_df.write.saveAsTable(table, format="parquet", mode="overwrite", path=path)
    published_df = spark.table(table)
    require_labels(published_df)
    return published_df


def report_baseline(
    spark: SparkSession,
    training_dir: str,
    output_dir: str,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Fit the linear baseline on training files, and return the error bands of the held-out players.

    Writes the equation and error bands under ``output_dir`` and registers the residuals as a temp view.
    """
    df = materialize(
        read_with_schema(spark.read, training_dir, sep=sep, header=header).select(
            PLAYER_ID, *MODEL_COLUMNS
        )
    )
    train_df, test_df = split_by_key(filter_finite_rows(df))
    return write_baseline_report(fit_ridge(train_df), test_df, output_dir)


def write_baseline_report(
    model: LinearModel, test_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``linear_equation`` and ``linear_error_bands``, register the residuals view and return the bands."""
    log.info("Linear baseline: %s", format_equation(model))
    write_table(
        equation_table(test_df.sparkSession, model), output_dir, "linear_equation"
    )
    scored_df = model.score(test_df)
    metrics = compute_metrics(scored_df).first()
    log.info("Linear baseline: %s", format_metrics(*metrics))
    with_residuals(scored_df, metrics.rmse).createOrReplaceTempView(RESIDUALS_VIEW)
    return write_table(
        compute_error_bands(scored_df, metrics), output_dir, "linear_error_bands"
    )
