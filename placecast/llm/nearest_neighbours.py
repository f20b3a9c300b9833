"""Approximate maximum inner product search using an inverted multi-index.

Each query probes cells, nearest first, until it has enough candidates, which are then reranked exactly. Index
entries stay in a DataFrame: cells are laid out contiguously and split into equal-sized shards, so a large cell spans
several shards, and each query is routed only to the shards that hold its probed cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from placecast.llm import ragged
from placecast.llm.quantiser import Quantiser
from placecast.settings import SEED
from placecast.sources.scratch import materialize

_MAX_CENTROIDS = 2048
# Target number of queries that one task ranks against one shard.
_QUERIES_PER_GROUP = 1024
# Number of probed cells a task buffers before emitting a batch.
_BUFFERED_CELLS = 1_000_000
_SCORES_DDL = "query_id bigint, vec_id bigint, score double, cell int"


@dataclass(frozen=True)
class CellLayout:
    """The offsets of each cell's entries: cell ``c`` covers the half-open range ``[bounds[c], bounds[c + 1])``."""

    quantiser: Quantiser
    bounds: np.ndarray
    shard_rows: int


@dataclass(frozen=True)
class MultiIndex:
    """The materialized index ``entries`` (``vec_id``, ``vector`` and ``cell``) and their cell layout."""

    entries: DataFrame
    layout: CellLayout


def build_index(
    embeddings: DataFrame,
    centroids: int | None = None,
    sample_rows: int = 20_000,
    shard_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = SEED,
) -> MultiIndex:
    """Index all valid rows, fitting ``centroids`` centroids per vector half on at most ``sample_rows`` rows.

    ``centroids`` defaults to about 1.5 times the cube root of the row count. Shards are sized for at most
    ``shard_rows`` rows, with at least one shard per core. The number of shards does not affect results.

    A row is invalid if its id is null, or its vector is null, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input gives an empty index.
    """
    valid_df = _filter_valid_vectors(embeddings, id_column, vector_column)
    num_rows, dimensions = valid_df.agg(count("*"), F.max(size("vector"))).first()
    sample = (
        _to_matrix(
            _sample_by_hash(valid_df, num_rows, sample_rows, seed)["vector"], dimensions
        )
        if num_rows
        else np.zeros((1, 2))
    )
    quantiser = Quantiser.fit(
        sample,
        centroids or min(1 + int(1.5 * math.cbrt(num_rows)), _MAX_CENTROIDS),
        seed,
    )

    @arrow_udf("int")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_matrix(vectors, quantiser.dimensions)))

    entries_df = materialize(valid_df.withColumn("cell", assign_cells("vector")))
    nonempty_cells = entries_df.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(quantiser.cell_count, np.int64)
    cell_sizes[nonempty_cells["cell"].to_numpy()] = nonempty_cells["count"].to_numpy()
    num_shards = max(
        math.ceil(num_rows / shard_rows),
        embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    return MultiIndex(
        entries_df,
        CellLayout(
            quantiser,
            ragged.lengths_to_bounds(cell_sizes),
            max(math.ceil(num_rows / num_shards), 1),
        ),
    )


def candidates_for_recall(
    index: MultiIndex,
    k: int,
    recall: float = 0.96,
    sample_size: int = 200,
    seed: int = SEED,
) -> int:
    """Estimate how many candidates a query must rerank to reach the target ``recall`` at ``k``, on average.

    Samples up to ``sample_size`` entries as queries, finds their exact neighbours by brute force in one scan of the
    index, and measures how deep those neighbours fall in the probe order.
    """
    quantiser = index.layout.quantiser
    cell_sizes = np.diff(index.layout.bounds)
    sample = _sample_by_hash(
        index.entries, int(cell_sizes.sum()), sample_size, seed + 1
    )
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["vector"], quantiser.dimensions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_ids = batch["vec_id"].to_numpy()
            scores = query_vectors @ _to_matrix(batch["vector"], quantiser.dimensions).T
            top_indices = [
                _top_k_indices(row, entry_ids, exclude_id, k)
                for row, exclude_id in zip(scores, query_ids, strict=True)
            ]
            yield from _build_scores_table(
                batch, query_ids, top_indices, list(map(np.take, scores, top_indices))
            ).to_batches()

    ground_truth = _top_k_per_query(
        index.entries.mapInArrow(brute_force_search, _SCORES_DDL), k
    ).toArrow()
    depths = [0]
    for query_id, vector in zip(query_ids, query_vectors, strict=True):
        probe_order = np.argsort(quantiser.cell_distances(vector))
        entries_before_cell = np.empty_like(cell_sizes)
        entries_before_cell[probe_order] = ragged.lengths_to_bounds(
            cell_sizes[probe_order]
        )[:-1]
        depths.extend(
            entries_before_cell[
                ground_truth["cell"].to_numpy()[
                    ground_truth["query_id"].to_numpy() == query_id
                ]
            ]
        )
    return int(np.quantile(depths, recall, method="higher")) + 1


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    candidates: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Each query probes whole cells until it has at least ``candidates`` entries or exhausts the index. The score is the
    double-precision inner product of the original vectors, and ties are broken by ascending ``vec_id``.

    Entries with the query's own id are excluded, and invalid queries (see ``build_index``) return no rows. Duplicate
    entries count as separate neighbours. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    layout = index.layout
    # Queries are small but expensive to process, so the partition count must not depend on data size.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = _filter_valid_vectors(
        queries, id_column, vector_column
    ).repartition(num_partitions, "vec_id")
    unique_queries_df = repartitioned_df.groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    )

    def plan_partition_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _plan_probes(layout, max(candidates, k + 1), batch)

    @arrow_udf("bigint")
    def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        start = layout.bounds[cells.to_numpy()]
        end = layout.bounds[cells.to_numpy() + 1]
        return pa.array(
            (start + id_hashes.to_numpy() % (end - start)) // layout.shard_rows
        )

    def rerank_shard(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _rerank(layout.quantiser.dimensions, k, entries, probes)

    vector_type = unique_queries_df.schema["vector"].dataType.simpleString()
    probes_df = materialize(
        unique_queries_df.mapInArrow(
            plan_partition_probes,
            f"query_id bigint, vector {vector_type}, shard bigint, cells array<int>",
        )
    )
    # Salt hot shards to reduce skew: replicate their entries per salt value ("lane") and split the queries among them.
    salt_counts_df = probes_df.groupBy("shard").agg(
        ceil(count("*") / _QUERIES_PER_GROUP).alias("lanes")
    )
    probes_df = (
        probes_df.join(salt_counts_df, "shard")
        .withColumn("lane", pmod(xxhash64("query_id"), "lanes"))
        .drop("lanes")
    )
    entries_df = index.entries.withColumn(
        "shard", assign_shards("cell", xxhash64("vec_id"))
    ).join(salt_counts_df, "shard")
    entries_df = entries_df.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    ).drop("lanes")

    cogrouped = entries_df.groupBy("shard", "lane").cogroup(
        probes_df.groupBy("shard", "lane")
    )
    return _top_k_per_query(
        cogrouped.applyInArrow(rerank_shard, _SCORES_DDL), k
    ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).alias("vector"),
    )
    # This also rejects NaN, which Spark orders above infinity, and null elements, which make the predicate null.
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _sample_by_hash(
    df: DataFrame, num_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Deterministically sample up to ``sample_size`` of the ``num_rows`` rows by content hash."""
    hash_fraction = pmod(xxhash64(lit(seed), "vec_id", "vector"), lit(2**53)) / 2**53
    oversampled_df = df.withColumn("draw", hash_fraction).filter(
        col("draw") * num_rows < 1.2 * sample_size + 30
    )
    return oversampled_df.orderBy("draw").limit(sample_size).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _plan_probes(
    layout: CellLayout, candidates: int, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and target shard, listing the cells to probe in that shard."""
    cell_sizes = np.diff(layout.bounds).tolist()
    batch_start, cells, probe_counts = 0, [], []
    for batch_end, vector in enumerate(
        _to_matrix(queries["vector"], layout.quantiser.dimensions), start=1
    ):
        num_entries, probed_cells = 0, []
        for cell in filter(cell_sizes.__getitem__, layout.quantiser.traverse(vector)):
            probed_cells.append(cell)
            num_entries += cell_sizes[cell]
            if num_entries >= candidates:
                break
        cells += sorted(probed_cells)
        probe_counts.append(len(probed_cells))
        if len(cells) >= _BUFFERED_CELLS or batch_end == len(queries):
            yield _split_probes_by_shard(
                layout,
                queries[batch_start:batch_end],
                np.array(cells, np.int32),
                ragged.lengths_to_bounds(probe_counts),
            )
            batch_start = batch_end
            cells = []
            probe_counts = []


def _split_probes_by_shard(
    layout: CellLayout, queries: pa.RecordBatch, cells: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    """Group each query's sorted cells by shard. A cell that spans several shards is listed under each."""
    first_shards = layout.bounds[cells] // layout.shard_rows
    shards_per_cell = (
        (layout.bounds[cells + 1] - 1) // layout.shard_rows - first_shards + 1
    )
    shards = ragged.concat_ranges(first_shards, shards_per_cell)
    query_indices = np.repeat(ragged.segment_ids(bounds), shards_per_cell)
    group_starts = np.flatnonzero(
        np.diff(shards, prepend=-1) | np.diff(query_indices, prepend=-1)
    )
    return pa.record_batch(
        {
            "query_id": queries["vec_id"].take(query_indices[group_starts]),
            "vector": queries["vector"].take(query_indices[group_starts]),
            "shard": shards[group_starts],
            "cells": ragged.to_list_array(
                np.repeat(cells, shards_per_cell), np.append(group_starts, len(shards))
            ),
        }
    )


def _rerank(dimensions: int, k: int, entries: pa.Table, probes: pa.Table) -> pa.Table:
    """Return each query's exact top ``k`` entries among the cells it probes in one shard."""
    entries = entries.sort_by("cell")
    entry_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    entry_vectors = _to_matrix(entries["vector"], dimensions)
    query_vectors = _to_matrix(probes["vector"], dimensions)
    top_indices, top_scores = [], []
    for query_id, query_vector, probed_cells in zip(
        query_ids, query_vectors, probes["cells"].to_numpy(), strict=True
    ):
        starts = np.searchsorted(cells, probed_cells)
        candidate_indices = ragged.concat_ranges(
            starts, np.searchsorted(cells, probed_cells, side="right") - starts
        )
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum(
            "ij,j->i", entry_vectors.take(candidate_indices, axis=0), query_vector
        )
        top_k = _top_k_indices(scores, entry_ids[candidate_indices], query_id, k)
        top_indices.append(candidate_indices[top_k])
        top_scores.append(scores[top_k])
    return _build_scores_table(entries, query_ids, top_indices, top_scores)


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, exclude_id: int, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, skipping ``exclude_id`` and breaking ties by ascending id."""
    indices = np.flatnonzero(ids != exclude_id)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _build_scores_table(
    entries: pa.Table | pa.RecordBatch,
    query_ids: np.ndarray,
    entry_indices: list[np.ndarray],
    scores: list[np.ndarray],
) -> pa.Table:
    """Build a table with the ``_SCORES_DDL`` schema from each query's selected entry indices and scores."""
    selected_entries = entries.select(["vec_id", "cell"]).take(
        np.concatenate([np.empty(0, np.int64), *entry_indices])
    )
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(indices) for indices in entry_indices]
            ),
            "vec_id": selected_entries["vec_id"],
            "score": np.concatenate([np.empty(0), *scores]),
            "cell": selected_entries["cell"],
        }
    )


def _top_k_per_query(scores_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's rows by score and keep the top ``k``. Spark pushes the limit down before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.withColumn("rank", rank).filter(col("rank") <= k)
