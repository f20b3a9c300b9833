"""Predict players' finishing places from end-of-match statistics.

Directories may be on any file system that Spark can read. Results written to storage are previewed on the
console; all other results are printed in full.
"""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placecast.models.store import load_model
from placecast.models.tuning import FOREST_SEARCH, TREE_SEARCH
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.drift import compute_column_ranges
from placecast.operators.splitting import split_by_key
from placecast.plans import (
    batch_scoring,
    corrections,
    holdout_study,
    promotion,
    training_files,
)
from placecast.plans.resumable_scoring import ResumableScoring
from placecast.plans.resumable_search import resume_searches
from placecast.plans.train_and_score import fit_baseline_and_score, train_and_score
from placecast.queries import (
    exploration,
    jobs,
    linear,
    loading,
    matches,
    preparation,
    streams,
    trees,
)
from placecast.schema import FEATURES
from placecast.session import session_builder
from placecast.sources.csv_files import SOURCE_FILE
from placecast.sources.line_archive import archive_files
from placecast.sources.tables import write_table
from placecast.streaming import ingest, monitoring, refresh, scoring

_PREVIEW_ROWS = 50

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in (
        loading,
        exploration,
        matches,
        preparation,
        linear,
        trees,
        jobs,
        streams,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}


def _write_or_print(
    df: DataFrame, output_dir: str | None, name: str
) -> DataFrame | None:
    if output_dir:
        return write_table(df, output_dir, name)
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
    return None


def _query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame | None:
    """Run a built-in analysis on a directory of Parquet tables.

    The full result is written to the output directory under the analysis name, or printed as CSV if none is given.
    """
    return _write_or_print(ANALYSES[name](spark, data_dir), output_dir, name)


def _sql(
    spark: SparkSession, data_dir: str, statement: str, output_dir: str | None = None
) -> DataFrame | None:
    """Run a SQL statement on the training_rows and holdout_residuals views over a directory of Parquet tables.

    The full result is written to the output directory as 'result', or printed as CSV if none is given.
    """
    return _write_or_print(
        linear.ad_hoc_sql(spark, data_dir, statement), output_dir, "result"
    )


def _tune_model(
    spark: SparkSession, kind: str, table_path: str, report_dir: str
) -> DataFrame:
    """Tune a 'tree', 'forest' or 'boosted' model on a Parquet table, and save it with a report.

    The report directory contains the model, its rules, holdout predictions and accuracy, and per-fold errors.
    """
    holdout_study.report_tuned_model(kind, spark.read.parquet(table_path), report_dir)
    return spark.read.parquet(f"{report_dir}/cross_validation")


def _retrain(
    spark: SparkSession, table_path: str, feed_dir: str, registry_dir: str
) -> DataFrame:
    """Retrain the linear model with the feed's corrections, and promote it if it outperforms the current model."""
    return promotion.retrain_and_promote(
        spark.read.parquet(table_path), spark.read.parquet(feed_dir), registry_dir
    )


def _audit_files(
    spark: SparkSession,
    training_dir: str,
    output_dir: str,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Validate the headers and lines of training files; write a per-file summary and the invalid lines."""
    return training_files.audit_files(
        archive_files(spark, training_dir), output_dir, SOURCE_FILE, sep, header
    )


def _score_table(
    spark: SparkSession, model_dir: str, table_path: str, output_dir: str
) -> DataFrame:
    """Score a Parquet table with a saved model."""
    return batch_scoring.score_table(
        spark.read.parquet(table_path), model_dir, output_dir
    )


def _resume_scoring(
    spark: SparkSession,
    model_dir: str,
    scoring_dir: str,
    output_dir: str,
    max_files: int | None = None,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Score CSV files, skipping those completed by earlier runs with the same output directory."""
    job = ResumableScoring(spark, model_dir, scoring_dir, output_dir, sep, header)
    job.run(max_files=max_files)
    return job.predictions()


def _resume_search(
    spark: SparkSession,
    table_path: str,
    state_dir: str,
    max_fits: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Cross-validate the tree and forest models on a Parquet table, skipping fits completed by earlier runs."""
    train_df = split_by_key(filter_finite_rows(spark.read.parquet(table_path))).train
    return resume_searches(
        [TREE_SEARCH, FOREST_SEARCH], train_df, state_dir, max_fits, partitions
    )


def _merge(
    spark: SparkSession, feed_dir: str, table_dir: str, start_from: str | None = None
) -> DataFrame:
    """Merge feed records into a versioned training table; the first run initialises it from a Parquet table."""
    if start_from:
        corrections.initialise_table(spark.read.parquet(start_from), table_dir)
    return corrections.merge_corrections(spark.read.parquet(feed_dir), table_dir)


def _monitor_inputs(
    spark: SparkSession,
    table_path: str,
    feed_dir: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count, per day and feature, feed values that are missing or outside the range of a training table."""
    ranges = compute_column_ranges(spark.read.parquet(table_path), FEATURES)
    return monitoring.monitor_inputs(spark, feed_dir, output_dir, ranges, every)


def _with_saved_model(
    job: Callable[..., StreamingQuery],
) -> Callable[..., StreamingQuery]:
    def wrapper(
        spark: SparkSession,
        model_dir: str,
        feed_dir: str,
        output_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        return job(spark, feed_dir, output_dir, load_model(spark, model_dir), every)

    wrapper.__doc__ = job.__doc__
    return wrapper


# A command's arguments and help text come from its function's signature and docstring.
COMMANDS: dict[str, Callable[..., DataFrame | StreamingQuery | None]] = {
    "train-and-score": train_and_score,
    "baseline-and-score": fit_baseline_and_score,
    "tune-model": _tune_model,
    "retrain-and-promote": _retrain,
    "audit-files": _audit_files,
    "screen-files": training_files.screen_files,
    "publish-table": training_files.publish_training_table,
    "report-baseline": training_files.report_baseline,
    "score-files": batch_scoring.score_files,
    "score-table": _score_table,
    "resume-scoring": _resume_scoring,
    "resume-search": _resume_search,
    "merge-corrections": _merge,
    "stream-ingest": ingest.ingest_files,
    "stream-score": _with_saved_model(scoring.score_feed),
    "stream-upsert": _with_saved_model(scoring.upsert_predictions),
    "stream-accuracy": _with_saved_model(monitoring.track_accuracy),
    "stream-inputs": _monitor_inputs,
    "stream-refresh": refresh.refresh_ridge,
    "sql": _sql,
    "query": _query,
}


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for an option. A flag such as ``header`` is disabled with ``--no-header``."""
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": int if parameter.annotation == int | None else str}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(func),
            description=inspect.getdoc(func),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(func).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                choices = ANALYSES if parameter.name == "name" else None
                subparser.add_argument(
                    parameter.name, metavar=parameter.name.upper(), choices=choices
                )
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)r",
                    **_argparse_kwargs(parameter),
                )
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}: {_docstring_summary(ANALYSES[name])}" for name in ANALYSES
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the cluster configured by ``spark-submit`` or the Spark defaults."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("placecast").setLevel(logging.INFO)

    spark = session_builder(command).getOrCreate()
    result = COMMANDS[command](spark, **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=False)
