"""Test that forest label histograms are accumulated in row order with low peak memory."""

import tracemalloc

import numpy as np

from placecast.models.histograms import TreeLevel, sum_labels


def test_sum_labels_is_exact_and_peak_memory_fits_cpu_cache():
    rng, n_rows = np.random.default_rng(1), 200_000
    bins = rng.integers(0, 10, (2, n_rows), np.uint8)
    draws = rng.poisson(1, (1, n_rows)).astype(np.uint8)
    block = {
        "bins": bins,
        "labels": rng.random(n_rows),
        "draws": draws,
        "partition": np.array(0),
    }
    splits = np.zeros((1, 2), np.uint8), np.full((1, 2), 4, np.uint8)
    level = TreeLevel(
        1, *splits, {0: np.array([2, 3])}, {0: np.array([[0], [1]], np.uint8)}
    )

    tracemalloc.start()
    try:
        ((_, (_, (nonempty_cells, counts, totals))),) = sum_labels(
            level, np.array([0, 10]), 2, block
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    cells = np.where(bins[0] > 4, 10 + bins[1], bins[0])
    assert nonempty_cells.tolist() == np.unique(cells).tolist()
    assert counts.tolist() == np.bincount(cells, draws[0])[nonempty_cells].tolist()
    assert (
        totals.real.tolist()
        == np.bincount(cells, draws[0] * block["labels"])[nonempty_cells].tolist()
    )
    assert peak_bytes < 1.5 * 2**20
