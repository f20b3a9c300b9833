"""Model blending with weights learned from out-of-fold predictions."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, zeroifnull

from placecast.functions.numeric import quoted
from placecast.models.training import Regressor, TrainingSet, training_set
from placecast.operators.evaluation import compute_metrics
from placecast.operators.splitting import FOLD, Split
from placecast.schema import FEATURES, LABEL, PREDICTION
from placecast.settings import NUM_FOLDS
from placecast.sources.scratch import materialize


class Blend(NamedTuple):
    """Base model ``weights``, and ``predictions`` from each base model and the blend; test rows have a null fold."""

    weights: dict[str, float]
    predictions: DataFrame

    def holdout_accuracy(self, label: str = LABEL) -> DataFrame:
        """Compute test set metrics per ``model``: each base model, and the blend under the name ``PREDICTION``."""
        test_df = self.predictions.filter(col(FOLD).isNull())
        return compute_metrics(
            test_df.unpivot(label, [*self.weights, PREDICTION], "model", PREDICTION),
            ["model"],
            label,
        )


def blend(
    regressors: Mapping[str, Regressor],
    split: Split,
    keep: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    folds: int = NUM_FOLDS,
) -> Blend:
    """Score every row with each regressor, in a column named after it, and add their optimal weighted mean.

    Training rows get out-of-fold predictions, so the weights do not reward overfitting. Test rows are scored by
    models fitted on the full training set.
    """
    # Fitting and per-fold scoring each scan the rows, so materialize them to clean and split only once.
    required_columns = list(map(quoted, dict.fromkeys([*keep, *features, label])))
    train_df = materialize(split.train.select(*required_columns, FOLD))
    fit_keys = list(product([*range(folds), None], regressors))
    with training_set(train_df, features, label) as training:
        jobs = [
            partial(TrainingSet.fit, regressor=regressors[name], without_fold=fold)
            for fold, name in fit_keys
        ]
        models = dict(zip(fit_keys, training.share(jobs), strict=True))

    fold_dfs = {fold: train_df.filter(col(FOLD) == fold) for fold in range(folds)}
    fold_dfs[None] = split.test.select(*required_columns).withColumn(
        FOLD, lit(None).cast("int")
    )
    for (fold, name), model in models.items():
        fold_dfs[fold] = model.score(fold_dfs[fold], output=name)
    scored_df = materialize(
        reduce(DataFrame.unionByName, fold_dfs.values()).select(
            *keep, FOLD, label, *regressors
        )
    )

    errors = [col(name) - col(label) for name in regressors]
    products = [
        zeroifnull(avg(left * right)) for left, right in product(errors, repeat=2)
    ]
    error_products = np.reshape(
        scored_df.filter(col(FOLD).isNotNull()).agg(*products).first(),
        (len(regressors), -1),
    )
    weights = dict(
        zip(regressors, simplex_weights(error_products).tolist(), strict=True)
    )
    return Blend(
        weights,
        scored_df.withColumn(
            PREDICTION, sum(col(name) * weights[name] for name in regressors)
        ),
    )


def simplex_weights(error_products: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimise ``weights @ error_products @ weights``.

    The non-negativity constraints are inactive for the models that the optimum uses, and there are few models, so
    every subset is solved without those constraints. Ties favour fewer models, then earlier ones.
    """
    n_models = len(error_products)
    candidates = []
    for active in (
        list(subset)
        for size in range(n_models)
        for subset in combinations(range(n_models), size + 1)
    ):
        system = np.ones((len(active) + 1, len(active) + 1))
        system[:-1, :-1], system[-1, -1] = (
            error_products[np.ix_(active, active)] / (error_products.max() or 1),
            0,
        )
        weights = np.zeros(n_models)
        weights[active] = np.linalg.lstsq(system, np.eye(len(system))[-1])[0][:-1]
        if weights.min() >= 0:
            candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ error_products @ weights)
