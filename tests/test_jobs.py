"""End-to-end tests for batch job outputs, idempotency and restart recovery."""

import os
import random
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from placecast.functions.hashing import is_held_out
from placecast.models import regressors
from placecast.models.linear import LinearModel, fit_ridge
from placecast.models.store import load_model, save_model
from placecast.models.tuning import GridSearch, Trial
from placecast.operators.cleaning import require_labels
from placecast.operators.splitting import split_by_key
from placecast.plans import corrections, promotion
from placecast.plans.batch_scoring import predict_files, score_files
from placecast.plans.holdout_study import tune_and_evaluate
from placecast.plans.resumable_scoring import ResumableScoring
from placecast.plans.resumable_search import resume_searches
from placecast.plans.train_and_score import train_and_score
from placecast.plans.training_files import publish_training_table
from placecast.plans.views import RESIDUALS_VIEW, TRAINING_VIEW
from placecast.queries import exploration, inputs_sql, jobs, linear, loading_sql
from placecast.queries.inputs import restore_csv_folder, match_stats, read_valid_stats
from placecast.schema import CANDIDATE_FEATURES, FEATURES, LABEL, PREDICTION
from placecast.sources.csv_files import take_first_files
from placecast.sources.snapshots import SnapshotTable
from placecast.sources.tables import read_table
from tests.helpers import (
    to_pandas,
    assert_same_table,
    get_physical_plan,
    count_records_read,
    collect_sorted_rows,
    run_sql,
    load_valid_rows,
)
from tests.made_up_tables import to_csv_line, make_player_row

DOUBLE_KILLS_MODEL = LinearModel(["kills"], [2.0], [0.0], intercept=0.0, n=1)
SMALL_TREE_SEARCH = GridSearch("tree", regressors.tree, {"max_depth": (2, 3)})
SMALL_FOREST_SEARCH = GridSearch(
    "forest", partial(regressors.forest, trees=2, max_depth=2), {"max_bins": (8, 16)}
)


def test_train_and_score_keeps_all_rows_and_predicts_plausibly(spark, sample_dir):
    result_pdf = to_pandas(jobs.train_and_score_files(spark, sample_dir))
    input_pdf = run_sql(f"FROM {inputs_sql.SCORING_FILES}", sample_dir).to_pandas()
    finite_pdf = input_pdf[np.isfinite(input_pdf[list(FEATURES)]).all(axis=1)]
    assert sorted(result_pdf["id"].fillna("")) == sorted(input_pdf["id"].fillna(""))
    assert sorted(result_pdf.dropna(subset=PREDICTION)["id"].fillna("")) == sorted(
        finite_pdf["id"].fillna("")
    )

    joined_pdf = result_pdf.drop_duplicates("id", keep=False).merge(finite_pdf, on="id")
    assert joined_pdf[PREDICTION].corr(joined_pdf["walkdistance"]) > 0.6
    assert joined_pdf[PREDICTION].corr(joined_pdf["killplace"]) < -0.5


def test_train_and_score_rerun_overwrites_outputs(spark, odd_dir, tmp_path):
    input_dirs = restore_csv_folder(spark, odd_dir, "match_lines"), restore_csv_folder(
        spark, odd_dir, "scoring_lines"
    )
    initial_count = train_and_score(spark, *input_dirs, str(tmp_path)).count()
    leaderboard = spark.read.parquet(f"{tmp_path}/leaderboard").toArrow()
    rerun_result = train_and_score(
        spark, *input_dirs, str(tmp_path), deploy="linear"
    ).toArrow()

    assert rerun_result.num_rows == initial_count
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/leaderboard").toArrow(), leaderboard
    )
    reports = {
        "leaderboard",
        "linear_equation",
        "linear_error_bands",
        "tree_rules",
        "forest_rules",
    }
    assert set(os.listdir(tmp_path)) == {"model", "predictions", *reports}
    assert_same_table(
        score_files(spark, str(tmp_path), input_dirs[1], f"{tmp_path}/again").toArrow(),
        rerun_result,
    )


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    original_split = split_by_key(read_valid_stats(spark, odd_dir))
    flipped_split = original_split._replace(
        test=original_split.test.withColumn(LABEL, 1 - col(LABEL))
    )
    before, after = (
        collect_sorted_rows(
            tune_and_evaluate(SMALL_TREE_SEARCH, split, str(tmp_path)).select(
                "id", PREDICTION
            )
        )
        for split in (original_split, flipped_split)
    )
    assert before == after
    assert set(os.listdir(tmp_path)) == {
        "predictions",
        "accuracy",
        "model",
        "rules",
        "cross_validation",
    }


def test_publish_replaces_existing_table_or_view(spark, tmp_path):
    spark.range(1).createTempView("players")
    (tmp_path / "in").mkdir()
    for count in (3, 2):
        lines = [
            to_csv_line(make_player_row(random.Random(seed))) for seed in range(count)
        ]
        (tmp_path / "in" / "day.csv").write_text("\n".join(["header", *lines]))
        publish_training_table(
            spark, f"{tmp_path}/in", os.path.relpath(tmp_path / "out"), table="players"
        )
        assert spark.table("players").count() == count
        assert spark.read.parquet(f"{tmp_path}/out/training_table").count() == count


def test_screening_registers_view_with_all_rows_and_candidate_columns(spark, odd_dir):
    spark.catalog.dropTempView(TRAINING_VIEW)
    exploration.screen_training_files(spark, odd_dir)
    expected = run_sql(
        f"SELECT {', '.join([*CANDIDATE_FEATURES, LABEL])} FROM {inputs_sql.TRAINING_FILES}",
        odd_dir,
    )
    assert expected.num_columns == 21
    assert_same_table(spark.table(TRAINING_VIEW).toArrow(), expected)


def test_baseline_report_registers_residuals_view_matching_error_bands(spark, odd_dir):
    spark.catalog.dropTempView(RESIDUALS_VIEW)
    bands = collect_sorted_rows(
        linear.linear_baseline_report(spark, odd_dir).select("band", "n")
    )
    residuals_pdf = to_pandas(spark.table(RESIDUALS_VIEW))
    np.testing.assert_allclose(
        residuals_pdf["residual"], residuals_pdf[LABEL] - residuals_pdf[PREDICTION]
    )
    assert (
        sorted(
            np.ceil(residuals_pdf["rmse_multiple"].abs())
            .clip(1, 3)
            .value_counts()
            .items()
        )
        == bands
    )


@pytest.mark.parametrize("other_header", ["Kills,Id", "id,kills"])
def test_scoring_scans_files_twice_regardless_of_header_layout(
    spark, tmp_path, configure, other_header
):
    configure("spark.sql.files.maxPartitionBytes", "16k")
    (tmp_path / "in").mkdir()
    for name, header in {"a": "Kills,Id", "b": "Kills,Id", "c": other_header}.items():
        (tmp_path / "in" / f"{name}.csv").write_text(f"{header}\n" + "1,2\n" * 10_000)
    predictions = []
    records_read = count_records_read(
        spark,
        lambda: predictions.extend(
            collect_sorted_rows(
                predict_files(spark, DOUBLE_KILLS_MODEL, f"{tmp_path}/in")
            )
        ),
    )
    assert len(predictions) == 30_000 and predictions[-1][1:] == (
        ("1", 4) if other_header == "id,kills" else ("2", 2)
    )
    assert 60_000 <= records_read < 60_100


def test_saved_linear_model_loads_as_pipeline_and_resolves_columns_by_name(
    spark, odd_dir, tmp_path
):
    model = fit_ridge(read_valid_stats(spark, odd_dir))
    df = match_stats(spark, odd_dir)
    save_model(spark, model, str(tmp_path))
    mllib_df = PipelineModel.load(f"{tmp_path}/model").transform(
        df.select(sorted(df.columns))
    )
    assert collect_sorted_rows(
        mllib_df.select("id", "prediction")
    ) == collect_sorted_rows(model.score(df).select("id", PREDICTION))
    assert len(mllib_df.collect()) == df.count()
    assert load_model(spark, str(tmp_path)) == model


@pytest.mark.parametrize(("spoiled", "winner"), [("matches", 2), ("feed", 1)])
def test_promotes_better_model_and_retains_both_versions(
    spark, sample_dir, tmp_path, spoiled, winner
):
    feed_df = read_table(spark, sample_dir, "stats_feed")
    flipped_df = feed_df.withColumn(
        LABEL, when(is_held_out("id"), col(LABEL)).otherwise(1 - col(LABEL))
    )
    tables = (flipped_df, feed_df) if spoiled == "matches" else (feed_df, flipped_df)
    comparison_df = promotion.retrain_and_promote(*tables, str(tmp_path))
    assert promotion.get_active_model_dir(
        spark, str(tmp_path)
    ) == promotion.get_version_dir(str(tmp_path), winner)
    for row in comparison_df.collect():
        assert (
            load_model(spark, promotion.get_version_dir(str(tmp_path), row.version)).n
            == row.n_train
            > 0
        )


def test_require_labels_raises_on_missing_label(spark, odd_dir):
    with pytest.raises(ValueError, match=f"have no {LABEL}"):
        require_labels(match_stats(spark, odd_dir))


@pytest.mark.parametrize("finished", [0, 1, 3])
def test_scoring_resumes_to_same_result_from_any_checkpoint(spark, tmp_path, finished):
    def write_input_file(index):
        (tmp_path / "in" / f"file {index}.csv").write_text(
            f"Kills,Id\n{index},p{index}\n{index},p{index}\n"
        )

    def create_job():
        return ResumableScoring(
            spark, str(tmp_path), f"{tmp_path}/in", f"{tmp_path}/out"
        )

    def get_output_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "out").rglob("*.parquet")
        }

    (tmp_path / "in").mkdir()
    for index in range(4):
        write_input_file(index)
    save_model(spark, DOUBLE_KILLS_MODEL, str(tmp_path))

    create_job().run(files_per_wave=2, max_files=finished)
    mtimes_before_stop = get_output_mtimes()
    create_job().write_wave(take_first_files(create_job().pending_files(), 9))
    assert create_job().predictions().count() == 2 * finished

    write_input_file(4)
    create_job().run(files_per_wave=3)
    assert collect_sorted_rows(create_job().predictions().select("id", PREDICTION)) == [
        (f"p{n // 2}", n // 2 * 2) for n in range(10)
    ]
    mtimes_after_restart = get_output_mtimes()
    assert mtimes_before_stop.items() <= mtimes_after_restart.items()

    create_job().run()
    assert get_output_mtimes() == mtimes_after_restart


def test_resumed_search_reuses_completed_trials_and_training_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    train_df = split_by_key(read_valid_stats(spark, odd_dir)).train
    searches = [SMALL_TREE_SEARCH, SMALL_FOREST_SEARCH]
    original_run = Trial.run
    executed_trials = []
    failing_folds = {1}

    def run_with_injected_failure(trial, training):
        if trial.fold in failing_folds:
            raise ConnectionError
        executed_trials.append(trial)
        return original_run(trial, training)

    monkeypatch.setattr(Trial, "run", run_with_injected_failure)
    with pytest.raises(ConnectionError):
        resume_searches(searches, train_df, str(tmp_path))
    failing_folds.clear()
    resumed_df = resume_searches(searches, train_df.where("kills > 3"), str(tmp_path))
    assert collect_sorted_rows(
        resume_searches(searches, train_df, str(tmp_path))
    ) == collect_sorted_rows(resumed_df)

    assert len(executed_trials) == len(set(executed_trials)) == 9
    assert collect_sorted_rows(resumed_df.select("run").distinct()) == [(1,), (2,)]
    uninterrupted_df = resume_searches(searches, train_df, str(tmp_path / "straight"))
    assert_same_table(
        resumed_df.drop("run").toArrow(), uninterrupted_df.drop("run").toArrow()
    )


def test_resume_model_search_completes_in_two_runs(spark, sample_dir):
    result_pdf = to_pandas(jobs.resume_model_search(spark, sample_dir))
    train_pdf = load_valid_rows(sample_dir)
    train_pdf = train_pdf.query("not held_out")
    assert (
        len(result_pdf.drop_duplicates(["model", "setting", "fold"]))
        == len(result_pdf)
        == 12
    )
    assert set(result_pdf["run"]) == {1, 2}
    assert list(result_pdf["n_validation"]) == list(
        result_pdf["fold"].map(train_pdf["fold"].value_counts())
    )
    assert (
        result_pdf["rmse"]
        <= result_pdf["model"].map({"tree": 0.6, "forest": 0.45})
        * train_pdf[LABEL].std()
    ).all()


def test_merge_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    feed_df = read_table(spark, odd_dir, "stats_feed")
    with pytest.raises(FileNotFoundError):
        corrections.merge_corrections(feed_df, output_dir)
    corrections.initialise_table(match_stats(spark, odd_dir), output_dir)
    original = corrections.get_corrected_table(spark, output_dir).read().toArrow()

    with pytest.raises(PySparkException):
        corrections.merge_corrections(
            feed_df.where("assert_true(kills < 9) IS NULL"), output_dir
        )
    assert_same_table(
        corrections.get_corrected_table(spark, output_dir).read().toArrow(), original
    )

    merged = corrections.merge_corrections(feed_df, output_dir).toArrow()
    assert_same_table(
        corrections.merge_corrections(feed_df, output_dir).toArrow(), merged
    )


@pytest.mark.parametrize("halves", [(0, 1), (1, 0)])
def test_merge_result_is_independent_of_batch_order(spark, odd_dir, tmp_path, halves):
    feed_df = read_table(spark, odd_dir, "stats_feed")
    corrections.initialise_table(match_stats(spark, odd_dir), str(tmp_path))
    for half in halves:
        merged_df = corrections.merge_corrections(
            feed_df.where(col("record_id") % 2 == half), str(tmp_path)
        )
    assert_same_table(
        merged_df.toArrow(), run_sql(loading_sql.MERGE_STAT_CORRECTIONS, odd_dir)
    )


def test_small_merge_does_not_rewrite_or_shuffle_table(
    spark, sample_dir, tmp_path, capsys
):
    matches_df = match_stats(spark, sample_dir)
    new_record_df = (
        read_table(spark, sample_dir, "stats_feed")
        .dropna()
        .withColumn("id", lit("newcomer"))
        .limit(1)
    )
    corrections.initialise_table(matches_df, str(tmp_path))
    merged_df = corrections.merge_corrections(new_record_df, str(tmp_path))
    assert merged_df.count() == matches_df.count() + 1
    assert SnapshotTable(spark, f"{tmp_path}/table").versions() == [0]
    base_table_plan = get_physical_plan(merged_df, capsys).split("FileScan")[0]
    assert "BroadcastHashJoin" in base_table_plan and "Exchange" not in base_table_plan
