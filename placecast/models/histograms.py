"""Executor-side tree training: aggregate each partition's label statistics by node and bin, and select splits.

The statistics are (count, sum, sum of squares). They are accumulated row by row and then partition by partition,
as in MLlib, so that floating-point rounding breaks ties between equally good splits in the same way.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One partition, shared by all fits: the features, label and fold, each dictionary-encoded as (values, row codes).
EncodedColumns = list[tuple[np.ndarray, np.ndarray]]

# One partition, for one fit: ``bins`` by feature and row, and ``labels``. A forest adds bootstrap counts (``draws``) by
# tree and row; boosting adds running predictions (``predicted``). Data is pickled by class name, so use built-in types.
Block = dict[str, np.ndarray]

# Ascending row indices, each with its slot: the index of the row's node within a group of open nodes.
RowAssignments = tuple[np.ndarray, np.ndarray]

# The maximum bin index; a split at this bin sends every row left.
LAST_BIN = 255

# The maximum number of nodes merged in one batch.
MAX_BATCH_SIZE = 256

# A task builds histograms for about this many nodes at a time, regardless of tree depth.
_NODE_BATCH_SIZE = 512

# Rows are processed in chunks whose working arrays, about 100 bytes per row, fit in the per-core CPU cache.
_CHUNK_ROWS = 16_384

# Near the root, evaluating every node's split on whole columns is cheaper than looking up the split for each row.
_COLUMN_LEVELS = 4


class TreeLevel(NamedTuple):
    """Trees grown to ``depth``, with the split ``feature`` and last left bin (``cut``) by tree and node.

    Each unfinished tree has its open ``nodes`` and, in ``tried``, one row of candidate features per open node.
    """

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    nodes: dict[int, np.ndarray]
    tried: dict[int, np.ndarray]


class SplitRules(NamedTuple):
    """The bin count per feature, the split constraints, and the number of partitions that contribute statistics."""

    widths: np.ndarray
    min_leaf_rows: int
    min_gain: float
    partitions: int


def variance(stats: np.ndarray) -> np.ndarray:
    """Compute the label variance from (count, sum, sum of squares) along the first axis."""
    n, total, sum_squares = stats
    return (sum_squares - total * total / n) / n


def encode(
    n_columns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a partition of doubles into one binary record per column: distinct values and row codes."""
    batches = list(batches)
    for index in range(n_columns):
        column = pa.chunked_array(
            [batch.column(index) for batch in batches], pa.float64()
        ).combine_chunks()
        encoded = column.fill_null(math.nan).dictionary_encode()
        values = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
        yield pa.record_batch(
            {"values": [values.tobytes()], "codes": [codes.tobytes()]}
        )


def as_columns(records: Iterable[Sequence[bytes]]) -> Iterator[EncodedColumns]:
    """Deserialize a partition's ``encode`` records into arrays."""
    pairs = ((np.frombuffer(values), codes) for values, codes in records)
    yield [
        (values, np.frombuffer(codes, np.min_scalar_type(len(values))))
        for values, codes in pairs
    ]


def count_rows(columns: EncodedColumns) -> int:
    """Return the number of rows in a partition."""
    return len(columns[0][1])


def sampled_features(
    positions: np.ndarray,
    stride: int,
    without_fold: int | None,
    partition: int,
    parts: Iterable[EncodedColumns],
) -> Iterator[np.ndarray]:
    """Yield the values, by feature, of the training rows at ``positions``. A partition spans ``stride`` positions."""
    (columns,) = parts
    rows, local_positions = (
        _training_row_indices(without_fold, columns),
        positions - partition * stride,
    )
    rows = rows[local_positions[(local_positions >= 0) & (local_positions < len(rows))]]
    yield np.array([values[codes[rows]] for values, codes in columns[:-2]])


def training_block(
    thresholds: Sequence[np.ndarray], without_fold: int | None, columns: EncodedColumns
) -> Block:
    """Build a block with binned features from all rows, excluding ``without_fold`` if given."""
    return _bin_rows(thresholds, columns, _training_row_indices(without_fold, columns))


def fold_block(
    thresholds: Sequence[np.ndarray], fold: int, columns: EncodedColumns
) -> Block:
    """Build a block with binned features from the rows of one fold."""
    folds, codes = columns[-1]
    return _bin_rows(thresholds, columns, np.flatnonzero(_take(folds == fold, codes)))


def _training_row_indices(fold: int | None, columns: EncodedColumns) -> np.ndarray:
    folds, codes = columns[-1]
    return (
        np.arange(len(codes))
        if fold is None
        else np.flatnonzero(_take((folds != fold) & ~np.isnan(folds), codes))
    )


def _bin_rows(
    thresholds: Sequence[np.ndarray], columns: EncodedColumns, rows: np.ndarray
) -> Block:
    *features, (labels, label_codes), _ = columns
    bins = [
        _take(np.searchsorted(bin_edges, values).astype(np.uint8), _take(codes, rows))
        for bin_edges, (values, codes) in zip(thresholds, features, strict=True)
    ]
    return {"bins": np.array(bins), "labels": _take(labels, _take(label_codes, rows))}


def count_draws(record: Sequence[bytes]) -> bytes:
    """Count how often each position was sampled, given the low byte of every sampled position in ascending order.

    The low byte is sufficient unless 255 consecutive positions are skipped, which has probability e^-255.
    """
    deltas = np.diff(np.frombuffer(record[0], np.uint8), prepend=np.uint8(0))
    counts = np.zeros(deltas.sum(dtype=int) + 1, np.uint8)
    position = 0
    for chunk in _chunk_slices(len(deltas)):
        chunk_counts = np.bincount(deltas[chunk].cumsum(dtype=int), minlength=1)
        counts[position : position + len(chunk_counts)] += chunk_counts.astype(np.uint8)
        position += len(chunk_counts) - 1
    return counts.tobytes()


def with_draws(trees: int, pair: tuple[Block, bytes]) -> Block:
    """Add the bootstrap counts from ``count_draws`` to a block, one count per tree and row."""
    block, counts = pair
    n_counts = len(block["labels"]) * trees
    draws = np.frombuffer(counts[:n_counts].ljust(n_counts, b"\0"), np.uint8)
    return block | {"draws": draws.reshape(-1, trees).T.copy()}


def with_partition(partition: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Tag each block with its ``partition``, so statistics merge in the same order whichever task computes them."""
    return (block | {"partition": np.array(partition)} for block in blocks)


def with_tree_added(tree: TreeLevel, predictions: np.ndarray, block: Block) -> Block:
    """Add a fitted tree's per-node ``predictions`` to the block's running predictions."""
    return block | {
        "predicted": block.get("predicted", 0.0)
        + _predict(tree, 0, predictions, block["bins"])
    }


def squared_errors(
    models: Sequence[tuple[TreeLevel, np.ndarray]], block: Block
) -> list[float]:
    """Return each model's sum of squared errors. A model pairs fitted trees with contributions by tree and node."""
    sums = []
    for trees, contributions in models:
        predicted = sum(
            _predict(trees, tree, values, block["bins"])
            for tree, values in enumerate(contributions)
        )
        sums.append(float(np.square(block["labels"] - predicted).sum()))
    return sums


def _predict(
    trees: TreeLevel, tree: int, predictions: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    predicted = np.empty(bins.shape[1])
    for chunk in _chunk_slices(len(predicted)):
        predicted[chunk] = _take(
            predictions, _traverse_tree(trees, tree, bins, chunk)[1]
        )
    return predicted


def sum_labels(
    level: TreeLevel, edges: np.ndarray, lot: int, block: Block
) -> Iterator[tuple]:
    """Yield a partition's label statistics per node, candidate feature and bin, in batches of ``lot`` open nodes.

    Each batch is keyed by its tree and first slot. Consecutive ``edges`` delimit each candidate feature's cells in a
    node's histogram. Deep nodes have sparse histograms, so empty cells are omitted.
    """
    partition = int(block["partition"])
    group_size = lot * math.ceil(_NODE_BATCH_SIZE / lot)
    for tree, tried in level.tried.items():
        for first_slot, assignments in _by_node_group(
            _assign_rows_to_nodes(level, tree, block), len(tried), group_size
        ):
            counts, totals = _build_histograms(
                block,
                tree,
                tried[first_slot : first_slot + group_size],
                edges,
                assignments,
            )
            for start in range(0, len(counts), lot):
                nonempty = np.flatnonzero(counts[start : start + lot] > 0)
                histogram = (
                    nonempty.astype(np.int32),
                    _take(counts[start:], nonempty),
                    _take(totals[start:], nonempty),
                )
                yield (tree, first_slot + start), (partition, histogram)


def _assign_rows_to_nodes(
    level: TreeLevel, tree: int, block: Block
) -> Iterator[RowAssignments]:
    """Yield a tree's training rows and their slots, chunk by chunk. Rows already in a leaf get an extra final slot."""
    nodes = level.nodes[tree]
    slot_by_node = np.full(2 << level.depth, len(nodes))
    slot_by_node[nodes] = np.arange(len(nodes))
    for chunk in _chunk_slices(len(block["labels"])):
        sampled = (
            np.flatnonzero(block["draws"][tree, chunk] > 0)
            if "draws" in block
            else None
        )
        rows, node_ids = _traverse_tree(level, tree, block["bins"], chunk, sampled)
        yield rows, _take(slot_by_node, node_ids)


def _by_node_group(
    assignments: Iterable[RowAssignments], n_nodes: int, size: int
) -> Iterator[tuple[int, Iterable[RowAssignments]]]:
    """Yield the first slot of each group of ``size`` nodes, and the group's rows with slots relative to it."""
    if n_nodes <= size:
        yield 0, assignments
        return
    rows, slots = map(np.concatenate, zip(*assignments, strict=True))
    starts = range(0, n_nodes, size)
    groups = _take(
        np.append(np.arange(n_nodes) // size, len(starts)).astype(
            np.min_scalar_type(len(starts))
        ),
        slots,
    )
    *members, _ = np.split(
        groups.argsort(kind="stable"),
        np.bincount(groups, minlength=len(starts) + 1).cumsum()[:-1],
    )
    for start, indices in zip(starts, members, strict=True):
        yield start, [
            (_take(rows, indices[chunk]), _take(slots, indices[chunk]) - start)
            for chunk in _chunk_slices(len(indices))
        ]


def _build_histograms(
    block: Block,
    tree: int,
    tried: np.ndarray,
    edges: np.ndarray,
    assignments: Iterable[RowAssignments],
) -> tuple[np.ndarray, np.ndarray]:
    """Return counts and totals by node and cell, given one row of candidate features per node in ``tried``.

    Each total is a complex number with the sum of squares as its imaginary part, so one addition updates both sums.
    """
    bins, width = block["bins"], int(edges[-1])
    # Rows already in a leaf go to an extra final histogram, which is discarded.
    counts, totals = (
        np.zeros((len(tried) + 1) * width, dtype) for dtype in (np.int32, complex)
    )
    offsets = np.vstack([tried, tried[0]]).T.astype(int, order="C") * bins.shape[1]
    is_shared_feature = (tried == tried[0]).all(axis=0)
    for rows, slots in assignments:
        if len(rows) == 0:
            continue
        weights, label_stats = _row_contributions(block, tree, rows)
        chunk_bins = bins[:, rows[0] : rows[-1] + 1]
        node_offsets = (slots * width).astype(np.min_scalar_type(len(counts)))
        cells = np.empty(len(rows), int)
        for index, feature in enumerate(tried[0]):
            if is_shared_feature[index]:
                row_bins = (
                    chunk_bins[feature]
                    if chunk_bins.shape[1] == len(rows)
                    else _take(bins[feature], rows)
                )
            else:
                row_bins = _take(
                    bins, np.add(_take(offsets[index], slots, cells), rows, out=cells)
                )
            cells[:] = node_offsets + row_bins
            np.add.at(counts[edges[index] :], cells, weights)
            np.add.at(totals[edges[index] :], cells, label_stats)
    return counts.reshape(-1, width)[:-1], totals.reshape(-1, width)[:-1]


def _row_contributions(
    block: Block, tree: int, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's contribution to the histogram counts and totals."""
    labels = _take(block["labels"], rows)
    if "predicted" in block:
        # Boosting fits the negative gradient of the squared error.
        labels = 2 * (labels - _take(block["predicted"], rows))
    weights = (
        _take(block["draws"][tree], rows).astype(np.int32)
        if "draws" in block
        else np.ones(len(rows), np.int32)
    )
    label_stats = np.empty(len(rows), complex)
    weighted_labels = weights * labels
    label_stats.real, label_stats.imag = weighted_labels, weighted_labels * labels
    return weights, label_stats


def _traverse_tree(
    level: TreeLevel,
    tree: int,
    bins: np.ndarray,
    chunk: slice,
    sampled: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's rows, or the ``sampled`` ones, and their nodes at ``level.depth``. Rows go left past a leaf."""
    features = level.feature[tree]
    split_bins = level.cut[tree]
    nodes = np.ones(chunk.stop - chunk.start, np.uint8)
    for depth in range(min(level.depth, _COLUMN_LEVELS)):
        goes_right = np.zeros(len(nodes), bool)
        for node in range(2**depth, 2 ** (depth + 1)):
            if split_bins[node] < LAST_BIN:
                goes_right |= (nodes == node) & (
                    bins[features[node], chunk] > split_bins[node]
                )
        nodes += nodes + goes_right.view(np.uint8)

    rows = (
        np.arange(chunk.start, chunk.stop) if sampled is None else chunk.start + sampled
    )
    nodes = (nodes if sampled is None else _take(nodes, sampled)).astype(int)
    offsets = features.astype(int) * bins.shape[1]
    for _ in range(_COLUMN_LEVELS, level.depth):
        indices = _take(offsets, nodes)
        goes_right = _take(bins, np.add(indices, rows, out=indices)) > _take(
            split_bins, nodes
        )
        nodes += nodes
        nodes += goes_right
    return rows, nodes


def _take(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return the flattened ``values`` at ``indices``, which must be valid. Wrap mode is faster than bounds checking."""
    return values.take(indices, out=out, mode="wrap")


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    """Split the rows into chunk slices; zero rows yield one empty slice."""
    return (
        slice(start, min(start + _CHUNK_ROWS, n_rows))
        for start in range(0, max(n_rows, 1), _CHUNK_ROWS)
    )


def best_splits(
    tried: dict[int, np.ndarray],
    variances: dict[int, np.ndarray] | None,
    rules: SplitRules,
    edges: np.ndarray,
    lot: int,
    keyed: tuple,
) -> tuple:
    """Merge all partitions' ``sum_labels`` results for one key, and find each node's best split (the first on ties).

    Returns the key and, per node, the gain (-inf if no split is valid), feature, split bin, and the statistics of the
    node and both children. Node ``variances`` come from the parent splits, and are None for roots.
    """
    (tree, first_slot), partition_results = keyed
    features = tried[tree][first_slot : first_slot + lot]
    histograms = (
        histogram
        for _, histogram in sorted(partition_results, key=lambda pair: pair[0])
    )
    cells, counts, totals = map(np.concatenate, zip(*histograms, strict=True))
    cells, shape = cells.astype(int), (3, len(features), edges[-1])
    cell_stats = [
        np.bincount(cells, values, shape[1] * shape[2])
        for values in (counts, totals.real, totals.imag)
    ]
    by_feature = np.split(np.reshape(cell_stats, shape), edges[1:-1], axis=-1)
    merged = [
        (np.flatnonzero(stats[0] > 0), stats.cumsum(axis=-1, dtype=float))
        for stats in by_feature
    ]

    # A root has no parent split to inherit statistics from, so derive them from its first feature with a threshold.
    _, cumulative = merged[(rules.widths[features[0]] > 1).argmax()]
    node_stats = cumulative[..., 0] + (cumulative[..., -1] - cumulative[..., 0])
    with np.errstate(all="ignore"):
        impurity = (
            variance(node_stats)
            if variances is None
            else variances[tree][first_slot : first_slot + lot]
        )
        candidates = [
            _find_best_split_bins(nonempty, cumulative, impurity, rules)
            for nonempty, cumulative in merged
        ]
    gains, split_bins, left, right = map(np.array, zip(*candidates, strict=True))
    best = gains.argmax(axis=0), np.arange(len(features))
    return (
        (tree, first_slot),
        gains[best],
        features.T[best],
        split_bins[best],
        node_stats,
        left[best].T,
        right[best].T,
    )


def _find_best_split_bins(
    nonempty: np.ndarray,
    cumulative: np.ndarray,
    impurity: np.ndarray,
    rules: SplitRules,
) -> tuple:
    """Return each node's best gain, split bin and child statistics.

    ``cumulative`` holds cumulative statistics by node and bin. Empty bins add no new split candidates and are skipped.
    """
    node = nonempty // cumulative.shape[-1]
    left = cumulative.reshape(3, -1).take(nonempty, axis=1)
    right = cumulative[..., -1].take(node, axis=1) - left
    n = left[0] + right[0]
    gain = (
        impurity[node] - left[0] / n * variance(left) - right[0] / n * variance(right)
    )
    is_valid = (np.minimum(left[0], right[0]) >= rules.min_leaf_rows) & (
        gain >= rules.min_gain
    )

    gains = np.full(cumulative.shape[1:], -np.inf)
    gains.put(nonempty[is_valid], gain[is_valid])
    slots = np.arange(len(gains))
    split_bins = gains.argmax(axis=1)
    left = cumulative[:, slots, split_bins]
    return gains[slots, split_bins], split_bins, left.T, (cumulative[..., -1] - left).T
