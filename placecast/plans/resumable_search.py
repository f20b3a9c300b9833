"""Resumable cross-validation that skips completed fits after a restart."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placecast.models.training import TrainingSet, default_partitions, training_set
from placecast.models.tuning import GridSearch, Trial, format_param_values
from placecast.operators.splitting import FOLD
from placecast.schema import MODEL_COLUMNS
from placecast.sources import folders
from placecast.sources.snapshots import SnapshotTable
from placecast.sources.tables import read_parts, create_local_df, write_table

_RESULTS_DDL = "model string, setting string, fold int, n_validation bigint, metric string, score double, run int"


def resume_searches(
    searches: Sequence[GridSearch],
    train_df: DataFrame,
    state_dir: str,
    max_fits: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run the fits that have no result in ``state_dir``, up to ``max_fits``, and return all results.

    The first run snapshots ``train_df`` with its folds and its number of ``partitions`` (see ``training_set``).
    Later runs reuse those, so the results match an uninterrupted run, even on another cluster or after the source
    has changed. The ``run`` column numbers the runs that completed a fit, starting at 1.
    """
    spark = train_df.sparkSession
    previous_results = _read_results(spark, state_dir).collect()
    pending_trials = list(
        _iter_pending_trials(
            searches, {(row.model, row.setting, row.fold) for row in previous_results}
        )
    )
    if pending_trials:
        train_table = SnapshotTable(spark, f"{state_dir}/rows")
        layout_table = SnapshotTable(spark, f"{state_dir}/layout")
        if train_table.latest() is None:
            train_table.publish(train_df.select(*MODEL_COLUMNS, FOLD))
        if layout_table.latest() is None:
            n_partitions = partitions or default_partitions(train_table.read().count())
            layout_table.publish(
                create_local_df(spark, [[n_partitions]], "partitions int")
            )
        run = max((row.run for row in previous_results), default=0) + 1
        with training_set(
            train_table.read(), partitions=layout_table.read().first().partitions
        ) as training:
            training.share(
                [
                    partial(_run_and_save_trial, trial, run, state_dir)
                    for trial in pending_trials[:max_fits]
                ]
            )
    return _read_results(spark, state_dir)


def _iter_pending_trials(
    searches: Sequence[GridSearch], completed_keys: Collection[tuple[str, int, int]]
) -> Iterator[Trial]:
    for search in searches:
        for trial in search.trials():
            pending_params = [
                params
                for params in trial.settings
                if (search.model, format_param_values(params), trial.fold)
                not in completed_keys
            ]
            if pending_params:
                yield replace(trial, settings=tuple(pending_params))


def _run_and_save_trial(
    trial: Trial, run: int, state_dir: str, training: TrainingSet
) -> None:
    rows = [
        (
            trial.search.model,
            format_param_values(params),
            fold,
            n_validation,
            metric,
            score,
            run,
        )
        for params, fold, n_validation, scores in trial.run(training)
        for metric, score in scores.items()
    ]
    table_name = f"{trial.search.model}-{'_'.join(map(str, max(trial.settings)))}-fold{trial.fold}"
    # Writing a single file is atomic, so an interrupted job cannot leave partial results.
    write_table(
        create_local_df(training.spark, rows, _RESULTS_DDL).coalesce(1),
        f"{state_dir}/results",
        table_name,
    )


def _read_results(spark: SparkSession, state_dir: str) -> DataFrame:
    results_dir = f"{state_dir}/results"
    return read_parts(
        spark,
        (f"{results_dir}/{name}" for name in folders.list_dir(spark, results_dir)),
        _RESULTS_DDL,
    )
