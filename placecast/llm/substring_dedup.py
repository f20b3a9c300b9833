"""Substring deduplication: remove passages that occur earlier in the corpus.

Most word windows are unique, and grouping them all would shuffle several times the corpus size. The first pass
therefore counts them in a count-min sketch, at about four bytes per window. The second pass groups only windows
counted at least twice, by 128-bit fingerprint, to find their first occurrences. Texts are shuffled once into blocks,
and every pass reuses that shuffle. Fingerprints are hash-partitioned into lanes and sent as one row per block and lane.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftrightunsigned, xxhash64

from placecast.llm import ragged
from placecast.llm.count_min import (
    REPEAT_FLAGS_DDL,
    STRIPE_COUNTERS_DDL,
    StripedCountMinSketch,
)
from placecast.llm.text import CHUNK_BYTES, Words, sanitize_text

_SPAN_DDL = "struct<start: bigint, end: bigint>"
_CANDIDATE_FIELDS = ("high", "low", "doc_id", "start")
_CANDIDATES_DDL = "block bigint, lane bigint, high array<bigint>, low array<bigint>, doc_id array<bigint>, start array<int>"
_FIRST_OCCURRENCES_DDL = "block bigint, start array<int>"
_SKETCH_DEPTH = 2
_DRAW_BITS = 62
# Target minimum bytes of a block's text represented by each row sent to a sketch stripe.
_BYTES_PER_PIECE = 64


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    counters_per_byte: float = 1.0,
    block_bytes: int | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and ``removed`` spans.

    A word is removed if it is in a run of ``window`` words that also starts earlier, either in a document with a
    smaller id or in the same document. Duplicates are detected on the original input, before any removal. Remaining
    words are joined by single spaces. Spans are zero-based, half-open word ranges ``[start, end)``.

    ``counters_per_byte`` sets the sketch width per byte of text. ``block_bytes`` sets how much text a task holds at
    once; it defaults to 4 MB, rising to 80 MB for a 100 TB corpus. Neither affects the result.

    Null text is treated as empty, texts shorter than the window keep all their words, and long texts are searched in
    full. Every row is returned. Null ids sort last and ties are broken by content hash, so only one of a set of
    duplicate rows keeps its words. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    rows = documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    # Add a few bytes of overhead per row so that blocks of empty texts are also bounded in size.
    total_bytes = rows.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    block_bytes = block_bytes or max(
        CHUNK_BYTES, math.isqrt(total_bytes * _BYTES_PER_PIECE)
    )
    block_count = max(
        math.ceil(total_bytes / block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    width = math.ceil(total_bytes * counters_per_byte)
    processor = _BlockProcessor(
        window,
        block_count,
        StripedCountMinSketch(
            _SKETCH_DEPTH, width, math.ceil(_SKETCH_DEPTH * width / block_count)
        ),
    )

    # Spark counts a function's parameters to decide whether to pass the grouping key, so methods need wrapping.
    def sketch_block(block: pa.Table) -> pa.Table:
        return processor.sketch_block(block)

    def merge_stripe(stripe: pa.Table) -> pa.Table:
        return processor.sketch.merge(stripe)

    # Include the text in the hash to avoid skew from hot ids. Blocks are hash ranges, so they preserve hash order.
    hashed = rows.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _DRAW_BITS)
    )
    blocks = hashed.selectExpr(
        f"draw div {2**_DRAW_BITS // block_count + 1} AS block", "*"
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(sketch_block, STRIPE_COUNTERS_DDL)
    # Two passes read the repeat flags. Repartitioning lets both reuse one shuffle, so stripes are merged only once.
    repeat_flags = (
        partial_counts.groupBy("stripe")
        .applyInArrow(merge_stripe, REPEAT_FLAGS_DDL)
        .repartition("block")
    )

    candidates = blocks.cogroup(repeat_flags.groupBy("block")).applyInArrow(
        lambda block, block_flags: processor.first_candidates(block, block_flags),
        _CANDIDATES_DDL,
    )
    first_occurrences = candidates.groupBy("lane").applyInArrow(
        _find_first_occurrences, _FIRST_OCCURRENCES_DDL
    )
    repeat_metadata = repeat_flags.unionByName(
        first_occurrences, allowMissingColumns=True
    )
    return blocks.cogroup(repeat_metadata.groupBy("block")).applyInArrow(
        lambda block, block_metadata: processor.cut_repeats(block, block_metadata),
        f"doc_id bigint, n_words bigint, n_removed bigint, text string, removed array<{_SPAN_DDL}>",
    )


class _BlockWindows:
    """The sliding windows of one block, in corpus order. ``starts`` holds word offsets relative to the block."""

    def __init__(self, block: pa.Table, size: int):
        block = block.sort_by(
            [("doc_id", "ascending"), ("draw", "ascending"), ("text", "ascending")]
        )
        self.ids = block["doc_id"]
        self.words = Words.of(block["text"].combine_chunks())
        self.starts = ragged.window_starts(self.words.bounds, size)
        self.hashes = ragged.window_hashes(self.words.hashes(), self.starts, size)


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for each deduplication pass."""

    window: int
    lanes: int
    sketch: StripedCountMinSketch

    def sketch_block(self, block: pa.Table) -> pa.Table:
        """Compute the block's partial count-min sketch."""
        return self.sketch.pieces(
            block["block"][0].as_py(), _BlockWindows(block, self.window).hashes
        )

    def first_candidates(self, block: pa.Table, repeat_flags: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each candidate duplicate, so a frequent window yields one entry."""
        windows = _BlockWindows(block, self.window)
        flagged = np.flatnonzero(self.sketch.may_repeat(windows.hashes, repeat_flags))
        starts = windows.starts[flagged]
        low_hashes = ragged.window_hashes(
            windows.words.hashes(seed=1), starts, self.window
        )
        occurrences = pa.table(
            {
                "high": windows.hashes[flagged].view(np.int64),
                "low": low_hashes.view(np.int64),
                "start": starts,
            }
        )
        earliest = occurrences.group_by(["high", "low"], use_threads=False).aggregate(
            [("start", "min")]
        )
        starts = earliest["start_min"].to_numpy()
        candidates = {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "lane": earliest["low"].to_numpy() % self.lanes,
            "high": earliest["high"],
            "low": earliest["low"],
            "doc_id": windows.ids.take(
                np.searchsorted(windows.words.bounds, starts, side="right") - 1
            ),
            "start": starts.astype(np.int32),
        }
        return _collect_lists(pa.table(candidates), "block", "lane")

    def cut_repeats(self, block: pa.Table, repeat_metadata: pa.Table) -> pa.Table:
        """Remove candidate duplicate windows, keeping the first occurrence of each in the corpus."""
        windows = _BlockWindows(block, self.window)
        words = windows.words
        repeat_flags = repeat_metadata.filter(repeat_metadata["stripe"].is_valid())
        is_repeat = np.zeros(len(words.ids), bool)
        is_repeat[
            windows.starts[self.sketch.may_repeat(windows.hashes, repeat_flags)]
        ] = True
        is_repeat[pc.list_flatten(repeat_metadata["start"]).to_numpy()] = False

        starts, ends, text_ids = _merge_spans(
            np.flatnonzero(is_repeat), self.window, words.bounds
        )
        keep_mask = np.ones(len(words.ids), bool)
        keep_mask[ragged.concat_ranges(starts, ends - starts)] = False
        bounds = np.searchsorted(text_ids, np.arange(len(block) + 1))
        spans = ragged.to_struct_array(
            start=starts - words.bounds[text_ids], end=ends - words.bounds[text_ids]
        )
        return pa.table(
            {
                "doc_id": windows.ids,
                "n_words": words.counts,
                "n_removed": ragged.sums(ends - starts, bounds),
                "text": pc.binary_join(words.select(keep_mask), " "),
                "removed": ragged.to_list_array(spans, bounds),
            }
        )


def _find_first_occurrences(lane: pa.Table) -> pa.Table:
    """Reduce one lane of ``_CANDIDATES_DDL`` rows to corpus-wide first occurrences (``_FIRST_OCCURRENCES_DDL``)."""
    block_ids = np.repeat(
        lane["block"].to_numpy(), pc.list_value_length(lane["start"]).to_numpy()
    )
    candidates = pa.table(
        {
            "block": block_ids,
            **{name: pc.list_flatten(lane[name]) for name in _CANDIDATE_FIELDS},
        }
    )
    ordered = candidates.sort_by([("doc_id", "ascending"), ("block", "ascending")])
    earliest = ordered.group_by(["high", "low"], use_threads=False).aggregate(
        [("block", "first"), ("start", "first")]
    )
    return _collect_lists(
        pa.table({"block": earliest["block_first"], "start": earliest["start_first"]}),
        "block",
    )


def _collect_lists(table: pa.Table, *keys: str) -> pa.Table:
    """Group by ``keys`` and collect each remaining column into a list."""
    value_columns = [name for name in table.column_names if name not in keys]
    grouped = table.group_by(list(keys), use_threads=False).aggregate(
        [(name, "list") for name in value_columns]
    )
    return grouped.rename_columns({f"{name}_list": name for name in value_columns})


def _merge_spans(
    starts: np.ndarray, size: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each text; return each span's start, end and text index."""
    text_ids = np.searchsorted(bounds, starts, side="right") - 1
    is_span_start = (np.diff(starts, prepend=0) > size) | (
        np.diff(text_ids, prepend=-1) > 0
    )
    return (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + size,
        text_ids[is_span_start],
    )
