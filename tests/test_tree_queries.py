"""Test invariants of the tree queries with full hyperparameters, since their results have no SQL reference."""

import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from placecast.models.linear import solve
from placecast.operators.moments import Moments
from placecast.queries import jobs, linear, trees
from placecast.schema import FEATURES, IDENTIFIERS, LABEL, MODEL_COLUMNS, PREDICTION
from tests.helpers import (
    to_pandas,
    hash_key,
    r2,
    collect_sorted_rows,
    predict_with_tree,
    load_valid_rows,
)
from tests.made_up_tables import make_edge_case_tables, make_player_row, write_data_dir


@pytest.fixture(scope="module")
def rows(sample_dir):
    return load_valid_rows(sample_dir)


def by_name(value):
    return getattr(value, "__name__", "")


def rmse(labels, predictions):
    return np.sqrt(np.mean((labels - predictions) ** 2))


def same_rows(left, right):
    return (
        left.value_counts(dropna=False)
        .sort_index()
        .equals(right.value_counts(dropna=False).sort_index())
    )


@pytest.mark.parametrize(
    ("query", "settings", "least_r2"),
    [
        (trees.tuned_tree_holdout, {14, 15}, 0.7),
        (trees.tuned_forest_holdout, {50, 100}, 0.8),
        (trees.boosted_trees_holdout, {4, 5}, 0.8),
    ],
    ids=by_name,
)
def test_tuned_models_score_exact_holdout_set_and_meet_min_r2(
    spark, sample_dir, rows, query, settings, least_r2
):
    result = to_pandas(query(spark, sample_dir))
    *passthrough_cols, _, param_col = result.columns
    assert same_rows(result[passthrough_cols], rows.query("held_out")[passthrough_cols])
    assert result[param_col].nunique() == 1 and result[param_col][0] in settings
    assert result[PREDICTION].notna().all()
    assert r2(result[LABEL], result[PREDICTION]) >= least_r2


@pytest.mark.parametrize(
    ("query", "limit"),
    [(trees.tree_grid_search, 0.6), (trees.forest_grid_search, 0.45)],
    ids=by_name,
)
def test_grid_search_reports_all_folds_and_flags_best_params(
    spark, sample_dir, rows, query, limit
):
    result = to_pandas(query(spark, sample_dir))
    train = rows.query("not held_out")
    by_param = result.groupby(result.columns[0])
    assert [list(group) for _, group in by_param["n_validation"]] == [
        list(train.groupby("fold").size())
    ] * 2
    assert (
        result["rmse"].between(0, limit * train[LABEL].std(), inclusive="right").all()
    )
    np.testing.assert_allclose(result["mean_rmse"], by_param["rmse"].transform("mean"))
    assert list(result["is_best"]) == list(
        result["mean_rmse"] == result["mean_rmse"].min()
    )


def test_larger_min_leaf_size_reduces_overfitting(spark, data_dir):
    result = to_pandas(trees.tree_leaf_size_search(spark, data_dir))
    valid_df = load_valid_rows(data_dir)
    by_leaf_size = result.groupby("min_leaf_rows")
    assert dict(by_leaf_size["n_validation"].sum()) == dict.fromkeys(
        [1, 20, 100], (~valid_df["held_out"]).sum()
    )
    assert by_leaf_size["rmse"].mean()[20] < by_leaf_size["rmse"].mean()[1]


def test_model_comparison_ranks_models_on_same_holdout_set(spark, sample_dir, rows):
    result = to_pandas(trees.model_comparison(spark, sample_dir)).set_index("model")
    baseline = (
        linear.holdout_metrics_by_mode(spark, sample_dir).where("mode = 'all'").first()
    )
    assert set(result["n_test"]) == {rows["held_out"].sum()}
    assert result["rmse"]["linear"] == pytest.approx(baseline.rmse)
    assert result["r2"]["tree"] >= 0.7 and result["r2"]["forest"] >= 0.8
    assert list(result.sort_values("rmse")["rank"]) == [1, 2, 3]

    tree_result = to_pandas(trees.tuned_tree_holdout(spark, sample_dir))
    assert result["rmse"]["tree"] == pytest.approx(
        rmse(tree_result[LABEL], tree_result[PREDICTION]), rel=1e-12
    )


def test_model_report_nodes_reproduce_reported_metrics(spark, sample_dir, rows):
    report = to_pandas(trees.tuned_model_report(spark, sample_dir))
    test = rows.query("held_out")
    assert (
        list(report["prediction"].notna())
        == list(report["feature"].isna())
        == list(report["threshold"].isna())
    )
    for model, n_trees, param_values, min_r2 in (
        ("tree", 1, {14, 15}, 0.7),
        ("forest", 24, {50, 100}, 0.8),
    ):
        nodes = report[report["model"] == model]
        tree_predictions = [
            predict_with_tree(tree, test) for _, tree in nodes.groupby("tree")
        ]
        ((param_value, *metrics),) = (
            nodes[["setting", "n_test", "rmse", "r2"]].drop_duplicates().to_numpy()
        )
        predicted = np.mean(tree_predictions, axis=0)
        assert metrics == pytest.approx(
            [len(test), rmse(test[LABEL], predicted), r2(test[LABEL], predicted)]
        )
        assert (
            len(tree_predictions) == n_trees
            and param_value in param_values
            and metrics[-1] > min_r2
        )


def linear_predictions(train, test, **solver_kwargs):
    model = solve(
        Moments.of(MODEL_COLUMNS, train[list(MODEL_COLUMNS)].to_numpy().T),
        **solver_kwargs,
    )
    return model.intercept + test[list(FEATURES)].to_numpy() @ model.weights, model


def test_multi_parameter_search_reports_all_metrics_per_combination(
    spark, sample_dir, rows
):
    result = to_pandas(trees.multi_parameter_search(spark, sample_dir)).set_index(
        ["model", "metric", "setting"]
    )
    scores = result["score"].sort_index()
    assert list(scores["tree", "r2"].index) == ["14,100", "14,50", "15,100", "15,50"]
    assert (scores["tree", "r2"] > 0.7).all()
    for (model, metric), group in scores.groupby(level=[0, 1]):
        best = group.idxmax() if metric == "r2" else group.idxmin()
        assert [
            key for key in result.index[result["is_best"]] if key[:2] == (model, metric)
        ] == [best]

    for setting in ("0.015,0", "0.015,0.5", "0.15,0", "0.15,0.5"):
        penalty, l1_ratio = map(float, setting.split(","))
        fold_metrics = []
        for fold, test in rows.groupby("fold"):
            predicted, _ = linear_predictions(
                rows[rows["fold"] != fold], test, penalty=penalty, l1_share=l1_ratio
            )
            labels = test[LABEL]
            fold_metrics.append(
                [
                    (labels - predicted).abs().mean(),
                    r2(labels, predicted),
                    rmse(labels, predicted),
                ]
            )
        assert list(scores["linear", :, setting]) == pytest.approx(
            np.mean(fold_metrics, axis=0)
        )


def test_blend_weights_minimize_out_of_fold_rmse(spark, sample_dir, rows):
    result = to_pandas(trees.blend_models(spark, sample_dir))
    base_cols = ["linear_wp", "tree_wp", "forest_wp"]
    rows = rows.assign(fold=rows["fold"].mask(rows["held_out"]))
    assert same_rows(result[["id", "fold", LABEL]], rows[["id", "fold", LABEL]])
    for fold, fold_df in rows.fillna({"fold": -1}).groupby("fold"):
        expected, _ = linear_predictions(
            rows[~rows["held_out"] & (rows["fold"] != fold)], fold_df
        )
        assert sorted(
            result["linear_wp"][result["fold"].fillna(-1) == fold]
        ) == pytest.approx(sorted(expected))

    weights = np.linalg.lstsq(result[base_cols], result[PREDICTION])[0]
    np.testing.assert_allclose(
        result[base_cols] @ weights, result[PREDICTION], atol=1e-9
    )
    assert weights.sum() == pytest.approx(1) and weights.min() > -1e-9
    train = result[result["fold"].notna()]
    test = result[result["fold"].isna()]
    random_weights = np.random.default_rng(0).dirichlet([0.5] * 3, 300)
    assert all(
        rmse(train[LABEL], train[PREDICTION])
        <= rmse(train[LABEL], train[base_cols] @ w)
        for w in random_weights
    )
    # If the validation fold leaked into training, a deep tree would fit it almost perfectly.
    assert r2(train[LABEL], train["tree_wp"]) < 0.95
    assert r2(test[LABEL], test["tree_wp"]) > 0.7
    assert (
        min(r2(test[LABEL], test["forest_wp"]), r2(test[LABEL], test[PREDICTION])) > 0.8
    )


def test_permutation_importance_ranks_walkdistance_and_killplace_in_top_three(
    spark, sample_dir, rows
):
    result = to_pandas(trees.permutation_importance(spark, sample_dir))
    test = rows.query("held_out")
    assert set(result["n_test"]) == {len(test)} and set(result["model"]) == {
        "linear",
        "tree",
        "forest",
    }
    for _, model_df in result.sort_values("rank").groupby("model"):
        assert model_df["importance"].is_monotonic_decreasing and list(
            model_df["rank"]
        ) == list(range(1, 17))
        assert {"walkdistance", "killplace"} <= set(model_df["feature"][:3])

    predicted, baseline = linear_predictions(rows.query("not held_out"), test)
    shuffled_rmse = result.query("model == 'linear'").set_index("feature")[
        "shuffled_rmse"
    ]
    for feature, weight in zip(FEATURES, baseline.weights, strict=True):
        contribution = weight * test[feature].to_numpy()
        all_pairs_rmse = rmse(
            (test[LABEL].to_numpy() - predicted + contribution)[:, None], contribution
        )
        assert shuffled_rmse[feature] == pytest.approx(
            all_pairs_rmse, rel=3 / np.sqrt(len(test))
        )


def test_model_text_dump_has_matching_branches_and_feature_names(spark, odd_dir):
    lines = to_pandas(trees.model_text_dump(spark, odd_dir)).sort_values("line_no")
    for model, n_trees in (("tree", 1), ("forest", 24)):
        tokens = lines[lines["model"] == model]["line"].str.split()
        keyword_counts = tokens.str[0].value_counts()
        assert (
            keyword_counts["If"]
            == keyword_counts["Else"]
            == keyword_counts["Predict:"] - n_trees
            > 20 * n_trees
        )
        assert set(tokens[tokens.str[0] == "If"].str[1].str[1:]) <= set(FEATURES)


def test_most_errors_lie_within_one_rmse(spark, sample_dir, rows):
    result = to_pandas(trees.tree_error_bands(spark, sample_dir))
    assert dict(result.groupby("model")["n"].sum()) == dict.fromkeys(
        ["forest", "tree"], rows["held_out"].sum()
    )
    shares = result.pivot(index="model", columns="band", values="share")
    assert shares[1].between(0.6, 0.9).all() and shares[3].between(0, 0.1).all()


def test_deeper_trees_reduce_training_error_and_eventually_overfit(
    spark, sample_dir, rows
):
    curve = to_pandas(trees.tree_depth_curve(spark, sample_dir)).set_index("max_depth")
    assert set(curve["n_train"] + curve["n_test"]) == {len(rows)}
    assert (np.diff(curve["n_leaves"]) > 0).all() and (
        np.diff(curve["train_rmse"]) < 0
    ).all()
    assert curve["test_rmse"][16] > curve["train_rmse"][16]
    assert curve["test_rmse"].min() <= 0.45 * rows.query("held_out")[LABEL].std()


def test_tree_rules_reproduce_node_counts_and_predictions(spark, sample_dir, rows):
    nodes = to_pandas(trees.tree_rules(spark, sample_dir))
    assert nodes["depth"].max() == 15
    assert nodes.groupby("feature")["threshold"].nunique().max() <= 99
    assert r2(rows[LABEL], predict_with_tree(nodes, rows)) >= 0.85
    with duckdb.connect() as connection:
        connection.from_df(rows).create("training")
        for node in nodes.sample(1_500, random_state=0).itertuples():
            node_stats = connection.sql(
                f"SELECT count(*), avg({LABEL}) FROM training WHERE {node.rule}"
            )
            assert node_stats.fetchall()[0] == pytest.approx(
                (node.n, node.prediction), abs=1e-9
            )


def test_forest_trees_are_distinct_and_ensemble_meets_min_r2(spark, sample_dir, rows):
    nodes = to_pandas(trees.forest_rules(spark, sample_dir))
    tree_predictions = np.array(
        [predict_with_tree(tree, rows) for _, tree in nodes.groupby("tree")]
    )
    assert len(np.unique(tree_predictions, axis=0)) == 24 and nodes["depth"].max() == 10
    assert r2(rows[LABEL], tree_predictions.mean(axis=0)) >= 0.8

    with duckdb.connect() as connection:
        connection.from_df(rows.assign(place=range(len(rows)))).create("training")
        for tree in (0, 23):
            leaves = nodes[(nodes["tree"] == tree) & nodes["feature"].isna()]
            rule_predictions = [
                (row_index, leaf.prediction)
                for leaf in leaves.itertuples()
                for (row_index,) in connection.sql(
                    f"SELECT place FROM training WHERE {leaf.rule}"
                ).fetchall()
            ]
            assert sorted(rule_predictions) == list(enumerate(tree_predictions[tree]))


def test_feature_importance_ranks_walkdistance_and_killplace_in_top_three(
    spark, sample_dir
):
    result = to_pandas(trees.feature_importance(spark, sample_dir))
    assert dict(result.groupby("model")["importance"].sum()) == pytest.approx(
        {"tree": 1, "forest": 1}
    )
    for _, model_df in result.sort_values("rank").groupby("model"):
        assert model_df["importance"].is_monotonic_decreasing and len(model_df) == len(
            FEATURES
        )
        assert {"walkdistance", "killplace"} <= set(model_df["feature"][:3])


def test_partial_dependence_increases_with_walkdistance_and_decreases_with_killplace(
    spark, sample_dir, rows
):
    result = to_pandas(trees.partial_dependence(spark, sample_dir)).set_index(
        ["feature", "value"]
    )
    mean_prediction = result["mean_prediction"]
    assert list(result["n"]) == [len(rows)] * 22
    assert (
        mean_prediction["walkdistance", 5000]
        >= mean_prediction["walkdistance", 0] + 0.2
    )
    assert mean_prediction["killplace", 1] > mean_prediction["killplace", 100]


@pytest.mark.parametrize(
    "query", [jobs.tree_batch_scores, jobs.forest_batch_scores], ids=by_name
)
def test_batch_scoring_preserves_all_rows_and_scores_only_finite_rows(
    spark, sample_dir, rows, query
):
    keys = list(IDENTIFIERS)
    result = to_pandas(query(spark, sample_dir))
    scoring_df = pd.read_parquet(f"{sample_dir}/scoring_stats.parquet")
    scoring_df["scored"] = np.isfinite(scoring_df[list(FEATURES)]).all(axis=1)
    assert same_rows(
        result[keys].assign(scored=result[PREDICTION].notna()),
        scoring_df[[*keys, "scored"]],
    )

    joined = result.dropna().merge(scoring_df.query("scored"), on=keys)
    assert joined[PREDICTION].corr(joined["walkdistance"]) > 0.6
    assert joined[PREDICTION].corr(joined["killplace"]) < -0.5
    assert joined[PREDICTION].mean() == pytest.approx(rows[LABEL].mean(), abs=0.05)


@pytest.mark.parametrize(
    "query",
    [trees.tuned_tree_holdout, trees.tuned_forest_holdout, trees.boosted_trees_holdout],
    ids=by_name,
)
def test_tuned_models_outperform_constant_baseline_on_edge_cases(spark, odd_dir, query):
    result = to_pandas(query(spark, odd_dir))
    keys = ["id", LABEL]
    assert same_rows(result[keys], load_valid_rows(odd_dir).query("held_out")[keys])
    # Use the median because a few synthetic labels are extreme outliers.
    baseline_error = (result[LABEL] - result[LABEL].median()).abs().median()
    assert (result[LABEL] - result[PREDICTION]).abs().median(
        skipna=False
    ) < baseline_error / 2


@pytest.mark.parametrize(
    "query", [jobs.tree_batch_scores, jobs.forest_batch_scores], ids=by_name
)
def test_edge_case_predictions_are_within_label_range_or_null(spark, odd_dir, query):
    keys = list(IDENTIFIERS)
    result = to_pandas(query(spark, odd_dir))
    scoring_df = pd.read_parquet(f"{odd_dir}/scoring_stats.parquet")
    scoring_df["scored"] = np.isfinite(scoring_df[list(FEATURES)]).all(axis=1)
    for output_col in result.columns.drop(keys):
        assert same_rows(
            result[keys].assign(scored=result[output_col].notna()),
            scoring_df[[*keys, "scored"]],
        )
    assert (
        result[PREDICTION]
        .dropna()
        .between(*load_valid_rows(odd_dir)[LABEL].agg(["min", "max"]))
        .all()
    )


# Expected row counts when match_stats is empty, has a single holdout row, or has a single training row.
INSUFFICIENT_DATA_CASES = {
    trees.tree_grid_search: (6, 6, 6),
    trees.tuned_forest_holdout: (0, 1, 0),
    trees.model_comparison: (3, 3, 3),
    trees.tree_error_bands: (0, 2, 0),
    trees.tree_depth_curve: (8, 8, 8),
    trees.tree_rules: (0, 1, 1),
    trees.model_text_dump: (0, 0, 49),
    trees.feature_importance: (32, 32, 32),
    trees.partial_dependence: (22, 22, 22),
    trees.exact_shallow_tree: (0, 1, 1),
    trees.tuned_model_report: (0, 0, 25),
    trees.multi_parameter_search: (24, 24, 24),
    trees.permutation_importance: (48, 48, 48),
    trees.blend_models: (0, 1, 1),
    jobs.tree_batch_scores: (166, 166, 166),
    jobs.forest_batch_scores: (166, 166, 166),
    jobs.resume_model_search: (12, 12, 12),
}


@pytest.mark.parametrize("query", INSUFFICIENT_DATA_CASES, ids=by_name)
def test_insufficient_data_returns_expected_row_count_without_nans(
    spark, tmp_path_factory, query
):
    ids = {hash_key("", f"p{i}") % 10_000 < 1_500: f"p{i}" for i in range(30)}
    holdout_row, train_row = (
        make_player_row(random.Random(0), id=ids[is_holdout])
        for is_holdout in (True, False)
    )
    for matches, expected_count in zip(
        ([], [holdout_row], [train_row]), INSUFFICIENT_DATA_CASES[query], strict=True
    ):
        data_dir = write_data_dir(
            tmp_path_factory.mktemp("few"),
            make_edge_case_tables() | {"match_stats": matches},
        )
        result = collect_sorted_rows(query(spark, data_dir))
        assert len(result) == expected_count
        assert not any(
            isinstance(value, float) and np.isnan(value)
            for row in result
            for value in row
        )
