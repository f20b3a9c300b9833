"""Checkpointed scoring of a CSV directory, so that an interrupted run resumes where it left off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placecast.models.store import load_model
from placecast.plans.batch_scoring import predict_files
from placecast.schema import PLAYER_ID, PREDICTION
from placecast.sources.csv_files import (
    SOURCE_FILE,
    to_glob_escaped_paths,
    take_first_files,
    list_files,
)
from placecast.sources.scratch import materialize
from placecast.sources.snapshots import SnapshotTable
from placecast.sources.tables import read_parts, create_local_df

_FINISHED_DDL = f"{SOURCE_FILE} string"
_PREDICTIONS_DDL = f"{SOURCE_FILE} string, {PLAYER_ID} string, {PREDICTION} double"


class ResumableScoring:
    """Scores files in numbered batches ("waves"), each a single Spark job over many files.

    A batch writes its predictions, then commits by publishing a manifest of its files under ``finished``. Only
    committed batches are read, and the next run overwrites an uncommitted one. This gives exactly-once
    output for each line, wherever a run is interrupted. Runs that share an output directory must not run
    concurrently, and should use the same saved model.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        scoring_dir: str,
        output_dir: str,
        sep: str = ",",
        header: bool = True,
    ) -> None:
        self._spark = spark
        self._model = load_model(spark, model_dir)
        self._scoring_dir = scoring_dir
        self._output_dir = output_dir
        self._layout = {"sep": sep, "header": header}
        self._finished = SnapshotTable(spark, f"{output_dir}/finished")

    def pending_files(self) -> DataFrame:
        """Return the ``SOURCE_FILE`` of each file not in a committed batch, including any added since the last run."""
        return self._unfinished(list_files(self._spark, self._scoring_dir))

    def run(self, files_per_wave: int = 2_000, max_files: int | None = None) -> None:
        """Score the pending files, or only the next ``max_files`` of them to limit the run time."""
        pending_df = materialize(self.pending_files())
        n_files = (
            pending_df.count()
            if max_files is None
            else min(pending_df.count(), max_files)
        )
        for offset in range(0, n_files, files_per_wave):
            files = take_first_files(
                self._unfinished(pending_df), min(files_per_wave, n_files - offset)
            )
            batch_id = self.write_wave(files)
            self._finished.publish(
                create_local_df(self._spark, zip(files), _FINISHED_DDL).coalesce(1),
                batch_id,
            )

    def write_wave(self, files: Sequence[str]) -> int:
        """Write the predictions for ``files`` as the next batch, without committing it, and return the batch ID."""
        last_batch_id = self._finished.latest()
        batch_id = 0 if last_batch_id is None else last_batch_id + 1
        predictions_df = predict_files(
            self._spark, self._model, to_glob_escaped_paths(files), **self._layout
        )
        predictions_df.write.mode("overwrite").parquet(self._wave_path(batch_id))
        return batch_id

    def predictions(self) -> DataFrame:
        """Return the ``SOURCE_FILE``, player ID and prediction for every row in the committed batches."""
        return read_parts(
            self._spark,
            map(self._wave_path, self._finished.versions()),
            _PREDICTIONS_DDL,
        )

    def _unfinished(self, files_df: DataFrame) -> DataFrame:
        committed_df = read_parts(
            self._spark,
            map(self._finished.path, self._finished.versions()),
            _FINISHED_DDL,
        )
        return files_df.join(committed_df, SOURCE_FILE, "left_anti")

    def _wave_path(self, batch_id: int) -> str:
        return f"{self._output_dir}/waves/{batch_id}"
