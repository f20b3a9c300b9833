"""Hyperparameter tuning for regressors by cross-validated grid search.

Unlike ``pyspark.ml.tuning.CrossValidator``, this reports per-fold scores, fits the folds concurrently from one
cached copy of the data, trains one tree per fold for all depths, and solves all linear parameter combinations
for a fold from a single scan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placecast.models import regressors
from placecast.models.comparison import predictions_by_model
from placecast.models.linear import LinearRegressor
from placecast.models.regressors import TARGET_COLUMN
from placecast.models.store import AnyModel
from placecast.models.training import Regressor, TrainingSet, training_set
from placecast.models.tree_depths import errors_by_depth, predictions_by_depth
from placecast.operators.evaluation import METRICS, compute_metrics
from placecast.schema import FEATURES, LABEL
from placecast.settings import BOOSTED_DEPTHS, NUM_FOLDS, FOREST_BINS, TREE_DEPTHS
from placecast.sources.tables import create_local_df

# A parameter combination: one value per grid parameter, in grid order.
ParamValues = tuple[int | float, ...]


def format_param_values(params: ParamValues) -> str:
    """Format parameter values as a comma-separated string."""
    return ",".join(map(str, params))


@dataclass(frozen=True, eq=False)
class GridSearch:
    """A search over every parameter combination in ``grid``, for the linear regressor or any MLlib regressor.

    ``regressor`` builds the estimator and takes the grid parameters as keyword arguments. The first of ``metrics``
    selects the best combination, with ties broken by grid order; the other metrics are only reported.
    """

    model: str
    regressor: Callable[..., Regressor]
    grid: Mapping[str, Sequence[int | float]]
    metrics: Sequence[str] = ("rmse",)
    folds: int = NUM_FOLDS

    def __post_init__(self) -> None:
        if not self.metrics or not set(self.metrics) <= set(METRICS):
            raise ValueError(f"metrics must be some of {METRICS}, not {self.metrics!r}")

    @property
    def settings(self) -> list[ParamValues]:
        """All parameter combinations in the grid; the last parameter varies fastest."""
        return list(product(*self.grid.values()))

    def named(self, params: ParamValues) -> dict[str, int | float]:
        """Map each parameter name to its value in ``params``."""
        return dict(zip(self.grid, params, strict=True))

    def estimator(self, params: ParamValues) -> Regressor:
        """Build the regressor for one parameter combination."""
        return self.regressor(**self.named(params))

    def trials(self) -> list["Trial"]:
        """Return the cross-validation trials, each of which can be run and stored independently."""
        is_depth_search = self.regressor is regressors.tree and list(self.grid) == [
            "max_depth"
        ]
        can_share_fit = is_depth_search and list(self.metrics) == ["rmse"]
        param_groups = (
            [tuple(self.settings)]
            if can_share_fit
            else [(params,) for params in self.settings]
        )
        return [
            Trial(self, group, fold)
            for group in param_groups
            for fold in range(self.folds)
        ]


TREE_SEARCH = GridSearch("tree", regressors.tree, {"max_depth": TREE_DEPTHS})
FOREST_SEARCH = GridSearch("forest", regressors.forest, {"max_bins": FOREST_BINS})
BOOSTED_SEARCH = GridSearch(
    "boosted", regressors.boosted_trees, {"max_depth": BOOSTED_DEPTHS}
)


class FoldScores(NamedTuple):
    """Scores by metric for one parameter combination on a held-out fold. Undefined scores are None."""

    setting: ParamValues
    fold: int
    n_validation: int
    scores: Mapping[str, float | None]


@dataclass(frozen=True)
class Trial:
    """A single fit with one fold held out. Multiple ``settings`` are either depths of one tree or all linear."""

    search: GridSearch
    settings: tuple[ParamValues, ...]
    fold: int

    def run(self, training: TrainingSet) -> list[FoldScores]:
        """Fit on the other folds and evaluate each parameter combination on the held-out fold."""
        n_validation = training.fold_sizes[self.fold]
        scores = (
            self._scores(training)
            if 0 < n_validation < training.fold_sizes.total()
            else {}
        )
        null_scores = dict.fromkeys(self.search.metrics)
        return [
            FoldScores(params, self.fold, n_validation, scores.get(params, null_scores))
            for params in self.settings
        ]

    def _scores(
        self, training: TrainingSet
    ) -> dict[ParamValues, dict[str, float | None]]:
        if _can_validate_packed(self.search, self.settings, training):
            errors = training.packed.validate(
                list(map(self.search.estimator, self.settings)), self.fold
            )
            return {
                params: {"rmse": rmse}
                for params, rmse in zip(self.settings, errors, strict=True)
            }
        if len(self.settings) > 1:
            is_linear = self.search.regressor is LinearRegressor
            return (
                self._linear_scores(training)
                if is_linear
                else self._depth_scores(training)
            )
        (params,) = self.settings
        model = training.fit(self.search.estimator(params), without_fold=self.fold)
        metrics_df = compute_metrics(
            training.predict_fold(model, self.fold),
            label=TARGET_COLUMN,
            metrics=self.search.metrics,
        )
        return {params: metrics_df.drop("n").first().asDict()}

    def _depth_scores(
        self, training: TrainingSet
    ) -> dict[ParamValues, dict[str, float | None]]:
        params_by_depth = {
            self.search.named(params)["max_depth"]: params for params in self.settings
        }
        # Squared errors can be derived from per-leaf sums, which avoids a scan of the validation fold.
        if list(self.search.grid) == ["max_depth"] and list(self.search.metrics) == [
            "rmse"
        ]:
            errors = errors_by_depth(training, list(params_by_depth), self.fold)
            return {(error.max_depth,): {"rmse": error.test_rmse} for error in errors}
        deepest_tree = training.fit(
            self.search.estimator(params_by_depth[max(params_by_depth)]),
            without_fold=self.fold,
        ).regressor
        return self._measure(
            predictions_by_depth(
                training, deepest_tree, list(params_by_depth), self.fold
            ),
            "max_depth",
            params_by_depth,
        )

    def _linear_scores(
        self, training: TrainingSet
    ) -> dict[ParamValues, dict[str, float | None]]:
        params_by_name = {
            f"setting_{index}": params for index, params in enumerate(self.settings)
        }
        models = training.fit_linear(
            [self.search.estimator(params) for params in self.settings], self.fold
        )
        predictions_df = predictions_by_model(
            dict(zip(params_by_name, models, strict=True)),
            training.fold_rows(self.fold),
            [TARGET_COLUMN],
        )
        return self._measure(predictions_df, "model", params_by_name)

    def _measure(
        self,
        predictions_df: DataFrame,
        key: str,
        params_by_key: Mapping[int | str, ParamValues],
    ) -> dict[ParamValues, dict[str, float | None]]:
        metric_rows = compute_metrics(
            predictions_df, [key], TARGET_COLUMN, self.search.metrics
        ).collect()
        return {
            params_by_key[row[key]]: {name: row[name] for name in self.search.metrics}
            for row in metric_rows
        }


def _can_validate_packed(
    search: GridSearch, param_group: Sequence[ParamValues], training: TrainingSet
) -> bool:
    """Return whether ``param_group`` can be evaluated on the packed rows without building MLlib models."""
    if training.packed is None or list(search.metrics) != ["rmse"]:
        return False
    return all(training.packs(search.estimator(params)) for params in param_group)


def _merge_trials_by_fold(search: GridSearch) -> list[Trial]:
    """Return the search's trials, merging those within a fold that can share a single fit."""
    is_linear = search.regressor is LinearRegressor
    if not is_linear and not (
        search.regressor is regressors.tree and "max_depth" in search.grid
    ):
        return search.trials()
    param_groups = {}
    for trial in search.trials():
        other_params = tuple(
            value
            for name, value in search.named(trial.settings[0]).items()
            if name != "max_depth"
        )
        param_groups.setdefault(
            (() if is_linear else other_params, trial.fold), []
        ).extend(trial.settings)
    return [
        Trial(search, tuple(group), fold) for (_, fold), group in param_groups.items()
    ]


@dataclass(frozen=True)
class SearchResult:
    """The per-fold scores of every parameter combination in a grid search."""

    search: GridSearch
    folds: Sequence[FoldScores]

    def mean(self, params: ParamValues, metric: str = "rmse") -> float | None:
        """Return the unweighted mean score across folds, or None if any fold has no score."""
        scores = [fold.scores[metric] for fold in self.folds if fold.setting == params]
        return None if None in scores else fmean(scores)

    def best_by(self, metric: str) -> ParamValues | None:
        """Return the parameters with the lowest mean score (highest for r2), or None if no mean is defined."""
        candidates = [
            params
            for params in self.search.settings
            if self.mean(params, metric) is not None
        ]
        select_best = max if metric == "r2" else min
        return select_best(
            candidates, key=lambda params: self.mean(params, metric), default=None
        )

    @property
    def best(self) -> ParamValues:
        """The best parameters by the first metric, or the first combination if there were too few rows to compare."""
        return self.best_by(self.search.metrics[0]) or self.search.settings[0]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per combination and fold, with a column for each parameter, metric and metric mean."""
        metrics, best = self.search.metrics, self.best
        rows = (
            (
                *params,
                fold,
                n,
                *scores.values(),
                *(self.mean(params, name) for name in metrics),
                params == best,
            )
            for params, fold, n, scores in self.folds
        )
        param_fields = (
            f"{name} {'int' if all(isinstance(value, int) for value in values) else 'double'}"
            for name, values in self.search.grid.items()
        )
        metric_fields = (
            f"{prefix}{name} double" for prefix in ("", "mean_") for name in metrics
        )
        schema_fields = [
            *param_fields,
            "fold int",
            "n_validation bigint",
            *metric_fields,
            "is_best boolean",
        ]
        return create_local_df(spark, rows, ", ".join(schema_fields))


def build_cv_score_table(
    spark: SparkSession, results: Sequence[SearchResult]
) -> DataFrame:
    """Return the mean ``score`` per model, parameter combination and metric, flagging the best for each metric."""
    rows = (
        (
            result.search.model,
            format_param_values(params),
            name,
            result.mean(params, name),
            params == result.best_by(name),
        )
        for result in results
        for params, name in product(result.search.settings, result.search.metrics)
    )
    return create_local_df(
        spark,
        rows,
        "model string, setting string, metric string, score double, is_best boolean",
    )


def cross_validate(
    searches: Sequence[GridSearch], training: TrainingSet
) -> list[SearchResult]:
    """Evaluate every parameter combination of each search on every fold."""
    trials = [trial for search in searches for trial in _merge_trials_by_fold(search)]
    scores_by_search = {search: [] for search in searches}
    for trial, fold_scores in zip(
        trials, training.share([trial.run for trial in trials]), strict=True
    ):
        scores_by_search[trial.search] += fold_scores
    return [
        SearchResult(
            search, sorted(scores_by_search[search], key=lambda fold: fold[:2])
        )
        for search in searches
    ]


def tune(
    searches: Sequence[GridSearch],
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    partitions: int | None = None,
) -> tuple[dict[str, AnyModel], list[SearchResult]]:
    """Cross-validate each search over the ``FOLD`` column, then refit with its best parameters on all of ``train_df``.

    Returns the fitted models by name and the cross-validation results. See ``training_set`` for ``partitions``.
    """
    with training_set(train_df, features, label, partitions) as training:
        results = cross_validate(searches, training)
        best_estimators = {
            result.search.model: result.search.estimator(result.best)
            for result in results
        }
        return training.fit_each(best_estimators), results
