import random
import re

import pandas as pd
import pytest

from placecast import cli
from placecast.models.linear import fit_ridge
from placecast.models.store import load_model, save_model
from placecast.queries.inputs import restore_csv_folder, read_valid_stats
from placecast.schema import LABEL, MATCH_COLUMNS, PREDICTION
from placecast.sources.tables import read_table
from placecast.streaming.scoring import read_scores
from tests.helpers import (
    to_pandas,
    to_spark,
    r2,
    collect_sorted_rows,
    predict_with_tree,
    load_valid_rows,
)
from tests.made_up_tables import to_csv_line, make_player_row


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.COMMANDS)], ids=" ".join
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: placecast" in capsys.readouterr().out


def test_query_prints_and_writes_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "rating_screen", odd_dir, "--output-dir", str(tmp_path)])
    assert "killpoints" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/rating_screen").count() == 3


def test_audit_files_reports_invalid_header(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "audit-files",
            restore_csv_folder(spark, odd_dir, "match_lines"),
            str(tmp_path),
        ]
    )
    invalid_headers = [
        line for line in capsys.readouterr().out.splitlines() if "|false" in line
    ]
    assert len(invalid_headers) == 1 and "file_id=-2/" in invalid_headers[0]


def test_audit_summary_includes_every_invalid_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(80):
        (tmp_path / "in" / f"{i}.csv").write_text("not,the,header\n")
    cli.main(["audit-files", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out/summary").where("NOT header_ok").count()
        == 80
    )


@pytest.mark.parametrize(("sep", "header"), [(";", True), (" ", False)])
def test_audit_files_supports_other_csv_dialects(spark, tmp_path, sep, header):
    # Synthetic lines: a valid one with commas and a quoted delimiter in its IDs, then one per error class.
    valid_fields = ["a,b", f'"c{sep}d"', "e", *["1"] * (len(MATCH_COLUMNS) - 3)]
    malformed = {
        "short": valid_fields[:-1],
        "long": [*valid_fields, "1"],
        "unreadable": [*valid_fields[:-1], "1,"],
    }
    (tmp_path / "in").mkdir()
    lines = [*[MATCH_COLUMNS] * header, valid_fields, *malformed.values()]
    (tmp_path / "in" / "a.csv").write_text("\n".join(map(sep.join, lines)))
    cli.main(
        [
            "audit-files",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--sep",
            sep,
            *["--no-header"] * (not header),
        ]
    )
    summary_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("summary", "quarantine")
    )
    assert collect_sorted_rows(summary_df.select("header_ok", "n_rows", "n_good")) == [
        (True, 4, 1)
    ]
    assert collect_sorted_rows(quarantine_df.select("line_class", "line")) == sorted(
        zip(malformed, map(sep.join, malformed.values()))
    )


def test_sql_prints_or_writes_result_without_truncation(
    spark, odd_dir, tmp_path, capsys
):
    command = ["sql", odd_dir, "SELECT kills FROM training_rows"]
    cli.main(command)
    header, *printed_rows = capsys.readouterr().out.splitlines()
    cli.main([*command, "--output-dir", str(tmp_path)])
    assert (
        header == "kills"
        and len(printed_rows) == spark.table("training_rows").count() > 400
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == sorted(
        (float(kills),) for kills in printed_rows
    )


def test_tuning_report_matches_saved_model(spark, odd_dir, tmp_path, caplog):
    cli.main(["tune-model", "tree", f"{odd_dir}/match_stats.parquet", str(tmp_path)])
    holdout = load_valid_rows(odd_dir).query("held_out")
    rule_predictions = predict_with_tree(pd.read_parquet(tmp_path / "rules"), holdout)
    model_predictions = to_pandas(
        load_model(spark, str(tmp_path)).score(to_spark(spark, holdout))
    )[PREDICTION]
    assert sorted(rule_predictions) == sorted(model_predictions)

    ((n, rmse, stored_r2),) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/accuracy")
    )
    expected = (
        len(holdout),
        ((holdout[LABEL] - rule_predictions) ** 2).mean() ** 0.5,
        r2(holdout[LABEL], rule_predictions),
    )
    assert (n, rmse, stored_r2) == pytest.approx(expected)
    assert re.search(rf"RMSE {rmse:.2f}, r2 -?\d+\.\d\d on {n} held-out", caplog.text)
    assert len(pd.read_parquet(tmp_path / "cross_validation").dropna()) == 6


def test_predictions_are_independent_of_csv_delimiter_and_header(spark, tmp_path):
    rng = random.Random(3)
    lines = [to_csv_line(make_player_row(rng)) for _ in range(200)]
    (tmp_path / "commas.csv").write_text("\n".join([",".join(MATCH_COLUMNS), *lines]))
    (tmp_path / "semicolons.csv").write_text("\n".join(lines).replace(",", ";"))

    options = [
        "--training-sep",
        ";",
        "--no-training-header",
        "--scoring-sep",
        ";",
        "--no-scoring-header",
    ]
    cli.main(
        [
            "train-and-score",
            *[f"{tmp_path}/semicolons.csv"] * 2,
            f"{tmp_path}/one",
            *options,
        ]
    )
    cli.main(["train-and-score", *[f"{tmp_path}/commas.csv"] * 2, f"{tmp_path}/other"])
    semicolon_rows, comma_rows = (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}/predictions").dropna()
        )
        for name in ("one", "other")
    )
    assert semicolon_rows == comma_rows and len(semicolon_rows) == 200


def test_saved_model_supports_batch_and_streaming_scoring(spark, odd_dir, tmp_path):
    save_model(spark, fit_ridge(read_valid_stats(spark, odd_dir)), str(tmp_path))
    scoring_dir = restore_csv_folder(spark, odd_dir, "scoring_lines")
    cli.main(
        [
            "resume-scoring",
            str(tmp_path),
            scoring_dir,
            f"{tmp_path}/files",
            "--max-files",
            "2",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/files/finished/v0").count() == 2

    feed_df = read_table(spark, odd_dir, "stats_feed")
    feed_df.write.parquet(f"{tmp_path}/feed")
    cli.main(["stream-score", str(tmp_path), f"{tmp_path}/feed", f"{tmp_path}/live"])
    assert (
        read_scores(spark, f"{tmp_path}/live").count()
        == feed_df.select("record_id").distinct().count()
    )
