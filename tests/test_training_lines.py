"""The training job parses each CSV field only once."""

from unittest.mock import patch

import pytest

from placecast.operators.cleaning import filter_finite_rows, select_model_columns
from placecast.operators.splitting import random_assignments
from placecast.plans.train_and_score import train_and_score
from placecast.queries.inputs import restore_csv_folder
from placecast.schema import MODEL_COLUMNS
from placecast.sources.csv_files import read_with_schema
from tests.helpers import assert_same_table, get_physical_plan


def test_numeric_fields_are_parsed_once_without_changing_split(
    spark, odd_dir, tmp_path, capsys
):
    csv_dir = restore_csv_folder(spark, odd_dir, "match_lines")
    with (
        patch(
            "placecast.plans.train_and_score.random_assignments",
            side_effect=InterruptedError,
        ) as mock_assignments,
        pytest.raises(InterruptedError),
    ):
        train_and_score(spark, csv_dir, csv_dir, str(tmp_path))
    (cleaned_df,) = mock_assignments.call_args.args
    assert get_physical_plan(cleaned_df, capsys).count("NaN|-?Infinity") == len(
        MODEL_COLUMNS
    )

    expected_df = filter_finite_rows(
        select_model_columns(read_with_schema(spark.read, csv_dir))
    )
    assert_same_table(
        random_assignments(cleaned_df).toArrow(),
        random_assignments(expected_df).toArrow(),
    )
