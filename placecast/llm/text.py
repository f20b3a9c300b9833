"""Text and word tokenization helpers for Spark columns and for arrays within a task.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    zeroifnull,
)

from placecast.llm import ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at once. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 4 << 20


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: str) -> Column:
    """Count the words in each text, returning 0 for null."""
    return zeroifnull(regexp_count(col(column).cast("string"), lit(WORD_PATTERN))).cast(
        "bigint"
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array of texts into chunks of about ``chunk_bytes``, keeping each text intact."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )


def map_texts(
    column: str,
    transform: Callable[[pa.Array], pa.Array],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``transform`` to a text column one chunk at a time, returning a column of type ``ddl``."""

    @arrow_udf(ddl)
    def transform_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return transform_texts(sanitize_text(column))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. String operations run once per word in ``distinct``.

    The words of text ``i`` are given by the dictionary indices ``ids[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            ragged.lengths_to_bounds(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_strings(self.distinct, seed)[self.ids]

    def totals(self, values_by_word_id: np.ndarray) -> np.ndarray:
        """Look up each word's value and sum the values per text."""
        return ragged.sums(values_by_word_id[self.ids], self.bounds)

    def select(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's list of words, filtered by the boolean ``mask``."""
        selected_words = self.distinct.cast(pa.string()).take(self.ids[mask])
        return ragged.to_list_array(
            selected_words, ragged.lengths_to_bounds(mask)[self.bounds]
        )
