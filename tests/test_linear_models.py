import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression

from placecast.models import linear_studies
from placecast.models.linear import LinearModel, fit_ridge
from placecast.models.linear_reports import coefficient_table, format_equation
from placecast.models.regressors import assemble_features
from placecast.models.store import load_model, save_model
from placecast.operators.evaluation import compute_metrics
from placecast.operators.moments import compute_moments
from placecast.queries import linear
from placecast.queries.inputs import read_valid_stats
from placecast.schema import (
    CANDIDATE_FEATURES,
    FEATURES,
    LABEL,
    MODEL_COLUMNS,
    PREDICTION,
)
from tests.helpers import to_spark, collect_sorted_rows, load_valid_rows


def test_ridge_coefficients_and_metrics_match_mllib(spark, sample_dir):
    df = read_valid_stats(spark, sample_dir)
    model = fit_ridge(df)
    mllib_model = LinearRegression(labelCol=LABEL, regParam=0.15, maxIter=100).fit(
        assemble_features(df)
    )
    np.testing.assert_allclose(
        [model.intercept, *model.weights],
        [mllib_model.intercept, *mllib_model.coefficients],
    )

    scored_df = model.score(df)
    metrics = compute_metrics(scored_df).first()
    for metric in ("rmse", "r2"):
        evaluator = RegressionEvaluator(
            labelCol=LABEL, predictionCol=PREDICTION, metricName=metric
        )
        assert metrics[metric] == pytest.approx(evaluator.evaluate(scored_df))
    assert model.rmse(compute_moments(df, MODEL_COLUMNS)) == pytest.approx(metrics.rmse)


def test_zero_penalty_recovers_linear_relationship_with_duplicate_feature(spark):
    x = np.arange(6.0)
    df = to_spark(spark, pd.DataFrame({"x": x, "x again": x, "y": 1 + 2 * x}))
    model = fit_ridge(df, ["x", "x again"], "y", penalty=0)
    assert [model.intercept, *model.weights] == pytest.approx([1, 1, 1])


def test_constant_label_is_predicted_exactly(spark):
    df = to_spark(
        spark, pd.DataFrame({"id": map(str, range(90)), "x": range(90), "y": 0.3})
    )
    assert fit_ridge(df, ["x"], "y").terms() == [("intercept", 0.3), ("x", 0)]
    residuals_df = linear_studies.holdout_residuals(df, ["x"], "y")
    assert collect_sorted_rows(
        residuals_df.select(PREDICTION, "residual", "rmse_multiple").distinct()
    ) == [(0.3, 0, 0)]


def test_tied_weights_keep_order_and_zero_is_formatted_with_minus_sign(spark):
    model = LinearModel(
        list("abcd"), [0.1, -0.3, 0.0, 0.3], [0.0] * 4, intercept=-0.5, n=9
    )
    assert (
        format_equation(model)
        == "y = -0.500000 - (0.300000 * b) + (0.300000 * d) + (0.100000 * a) - (0.000000 * c)"
    )
    ranks = dict(coefficient_table(spark, model).select("term", "rank").collect())
    assert ranks == {"intercept": None, "b": 1, "d": 2, "a": 3, "c": 4}


def test_model_save_load_round_trip(spark, odd_dir, tmp_path):
    model = fit_ridge(read_valid_stats(spark, odd_dir))
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model


def test_elastic_net_satisfies_optimality_conditions(spark, data_dir):
    terms = dict(linear.elastic_net_fit(spark, data_dir).collect())
    pdf = load_valid_rows(data_dir)
    varying_features = [name for name in FEATURES if pdf[name].nunique() > 1]
    assert all(terms[name] == 0 for name in FEATURES if name not in varying_features)

    x = pdf[varying_features].to_numpy()
    y = pdf[LABEL].to_numpy()
    weights = np.array([terms[n] for n in varying_features])
    residuals = y - terms["intercept"] - x @ weights
    gradient = -2 * residuals @ x / x.std(axis=0) / len(
        y
    ) + 2 * 0.075 / y.std() * weights * x.std(axis=0)
    active = weights != 0
    assert 0 < active.sum() < len(varying_features)
    assert residuals.mean() == pytest.approx(0, abs=1e-12)
    np.testing.assert_allclose(
        gradient[active], -0.15 * np.sign(weights[active]), rtol=1e-9
    )
    assert (np.abs(gradient[~active]) <= 0.15).all()


def reference_cv_rmse(pdf, features):
    """Return the mean RMSE across folds, fitting each ridge model by least squares on an augmented matrix."""
    fold_rmses = []
    for fold in range(3):
        train_pdf, test_pdf = pdf[pdf["fold"] != fold], pdf[pdf["fold"] == fold]
        varying_features = [name for name in features if train_pdf[name].nunique() > 1]
        x = train_pdf[varying_features].to_numpy()
        y = train_pdf[LABEL].to_numpy()
        shrinkage = np.diag(x.std(axis=0) * np.sqrt(len(y) * 0.15 / y.std()))
        matrix = np.vstack([x - x.mean(axis=0), shrinkage])
        target = np.r_[y - y.mean(), np.zeros(len(varying_features))]
        predictions = (
            y.mean()
            + (test_pdf[varying_features].to_numpy() - x.mean(axis=0))
            @ np.linalg.lstsq(matrix, target)[0]
        )
        fold_rmses.append(np.sqrt(np.mean((test_pdf[LABEL] - predictions) ** 2)))
    return np.mean(fold_rmses)


def test_forward_selection_matches_refitting_each_candidate_subset(spark, data_dir):
    pdf = load_valid_rows(data_dir, [*CANDIDATE_FEATURES, LABEL])[
        [*CANDIDATE_FEATURES, LABEL, "fold"]
    ]
    selected, step_rmses = [], []
    while True:
        candidate_rmses = {
            name: reference_cv_rmse(pdf, [*selected, name])
            for name in CANDIDATE_FEATURES
            if name not in selected
        }
        best_feature = min(candidate_rmses, key=candidate_rmses.get)
        if step_rmses and candidate_rmses[best_feature] >= 0.999 * step_rmses[-1]:
            break
        selected.append(best_feature)
        step_rmses.append(candidate_rmses[best_feature])

    steps = collect_sorted_rows(linear.forward_feature_selection(spark, data_dir))
    assert [step[:2] for step in steps] == list(enumerate(selected, 1))
    assert [step[2] for step in steps] == pytest.approx(step_rmses)


def test_no_feature_or_penalty_is_selected_when_a_fold_is_empty(spark):
    df = to_spark(
        spark,
        pd.DataFrame({"x": [1, 2, 3, 4], "y": [1.0, 2, 2, 5], "fold": [0, 0, 2, 2]}),
    )
    assert linear_studies.forward_selection(df, ["x"], "y").isEmpty()
    assert collect_sorted_rows(
        linear_studies.penalty_search(df, [0.1], ["x"], "y")
    ) == [(0.1, None, False)]


def test_ad_hoc_sql_registers_views_and_binds_parameters(spark, odd_dir):
    statement = "SELECT count(*) FROM holdout_residuals WHERE kills > :kills"
    row_count = linear.ad_hoc_sql(spark, odd_dir, statement, {"kills": 2}).first()[0]
    assert row_count == len(load_valid_rows(odd_dir).query("held_out and kills > 2"))
    assert spark.table("training_rows").columns == list(MODEL_COLUMNS)
