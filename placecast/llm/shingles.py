"""Word shingles for a small batch of texts, with MinHash banding and exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placecast.llm import ragged
from placecast.llm.banding import Banding
from placecast.llm.text import Words, hash_strings

# Number of shingles per matrix multiplication.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """The 64-bit shingle hashes of each text, including duplicates."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles of ``size`` lowercased words. A shorter text with at least one word yields one shingle."""
        words = Words.of(texts)
        bounds = ragged.lengths_to_bounds(
            np.where(words.counts > 0, np.maximum(words.counts, size), 0)
        )
        padded = np.zeros(bounds[-1], np.uint64)
        padded[ragged.concat_ranges(bounds[:-1], words.counts)] = hash_strings(
            pc.utf8_lower(words.distinct)
        )[words.ids]
        hashes = ragged.window_hashes(padded, ragged.window_starts(bounds, size), size)
        return cls(hashes, ragged.lengths_to_bounds(ragged.window_counts(bounds, size)))

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return one row of MinHash band hashes for each text that has shingles."""
        starts = self.bounds[np.flatnonzero(np.diff(self.bounds))]
        bands = np.zeros((banding.bands, len(starts)), np.uint64)
        # The hashes are already random, so multiplying by an odd number is enough to get a new permutation.
        multipliers = (
            ragged.mix64(
                np.arange(banding.bands * banding.rows, dtype=np.uint64), seed=1
            )
            | 1
        )
        values = self.hashes.astype(np.uint32)
        permuted = np.empty(len(self.hashes), np.uint32)
        for i, multiplier in enumerate(multipliers.astype(np.uint32)):
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            bands[i // banding.rows] = ragged.mix64(
                bands[i // banding.rows] + min_hashes, seed=i
            )
        return bands.T.view(np.int64)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Compute pairwise Jaccard similarity between the full shingle sets of the ``left`` and ``right`` texts."""
        _, shingle_ids, text_ids, sizes = self._sets()

        # Only shingles that appear in at least two texts can contribute to an intersection.
        doc_freq = np.bincount(shingle_ids)
        text_ids = text_ids[doc_freq[shingle_ids] > 1]
        column_bounds = ragged.lengths_to_bounds(doc_freq[doc_freq > 1])
        overlap = np.zeros((len(sizes[left]), len(sizes[right])))
        for chunk_start in range(0, len(column_bounds) - 1, _CHUNK_SIZE):
            bounds = column_bounds[chunk_start : chunk_start + _CHUNK_SIZE + 1]
            incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
            incidence[text_ids[bounds[0] : bounds[-1]], ragged.segment_ids(bounds)] = 1
            overlap += incidence[left] @ incidence[right].T
        return overlap / np.maximum(sizes[left, None] + sizes[right] - overlap, 1)

    def consensus(self) -> tuple[int, np.ndarray]:
        """Return a fingerprint of the shingles found in a majority of texts, and each text's similarity to that set."""
        distinct, shingle_ids, text_ids, sizes = self._sets()
        in_majority = 2 * np.bincount(shingle_ids) > len(sizes)
        overlap = np.bincount(text_ids[in_majority[shingle_ids]], minlength=len(sizes))
        return int(distinct[in_majority].view(np.int64).sum()), overlap / np.maximum(
            sizes + in_majority.sum() - overlap, 1
        )

    def _sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct hashes, the sorted distinct (shingle id, text id) pairs, and each text's set size."""
        text_count = len(self.bounds) - 1
        distinct, inverse = np.unique(self.hashes, return_inverse=True)
        pair_keys = np.sort(inverse * text_count + ragged.segment_ids(self.bounds))
        shingle_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], text_count
        )
        return (
            distinct,
            shingle_ids,
            text_ids,
            np.bincount(text_ids, minlength=text_count),
        )
