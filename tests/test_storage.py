from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import current_timestamp

from placecast.sources.scratch import materialize, create_scratch_folder
from placecast.sources.snapshots import SnapshotTable
from tests.helpers import collect_sorted_rows


def test_scratch_folders_are_unique_and_created_under_checkpoint_dir(
    spark, tmp_path, configure
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path.as_uri())
    first, second = (
        Path(urlparse(create_scratch_folder(spark)).path) for _ in range(2)
    )
    assert sorted(tmp_path.iterdir()) == sorted([first, second])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark)


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(spark.range(5).select(current_timestamp()))
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)


def test_snapshot_table_ignores_uncommitted_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(2))

    spark.range(7).write.parquet(table.path(1))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]

    table.publish(spark.range(1))
    assert table.versions() == [2, 0]
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.read(0).count() == 2


def test_versions_sort_numerically_and_can_be_republished(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for version, n_rows in ((9, 1), (10, 2), (10, 3)):
        table.publish(spark.range(n_rows), version)
    assert table.read().count() == 3
    assert table.versions(after=9) == [10]
