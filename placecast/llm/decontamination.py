"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and benchmark items are split into sliding windows of template tokens and joined on the window hash.
A matching window only seeds an alignment: the full item is then compared with the document at that offset,
including lists of numbers or names. This maps item tokens to document tokens. An alignment is consistent if the
mapping is one-to-one: each name or number in the item corresponds to a single one in the document.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from placecast.llm import ragged
from placecast.llm.columns import document_key, packed, unpack_rows
from placecast.llm.templates import Templates, compare_aligned_tokens
from placecast.llm.text import map_texts
from placecast.sources.scratch import materialize

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"
INCONSISTENT = "inconsistent"

WINDOW_TOKENS = 8
MIN_OVERLAP = 13
# Shorter texts are too generic to treat as benchmark items.
MIN_ITEM_TOKENS = 4

_WINDOWS_DDL = "n_tokens bigint, windows array<struct<template: bigint, start: bigint>>"
_TOKEN_FORMS = ("literal", "with_names", "without_names")
_TOKENS_DDL = ", ".join(f"{form} array<bigint>" for form in _TOKEN_FORMS)
_COMPARISON_DDL = (
    "first bigint, covered bigint, covered_unchanged bigint, anchored bigint, anchored_unchanged bigint, "
    "verbatim bigint, is_consistent boolean"
)
_MAX_FILTER_BITS = 29


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_overlap: int = MIN_OVERLAP,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the contaminating ``item_ids`` and all ``overlaps`` for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An overlap is an item's best alignment that covers at
    least ``min_overlap`` tokens, or all of a shorter item. It holds ``item_id``, ``kind``, and the ``start_token``
    and ``n_tokens`` of the match in the document. Its kind is ``verbatim`` if unchanged windows alone reach that
    coverage. Otherwise it is ``reparameterised`` if the token mapping is consistent, or ``inconsistent`` if not,
    which does not count as contamination. Both require a matching window with two fixed words or a match of the
    full item, and a third of the tokens must be unchanged, either in those windows or across all covered tokens.
    An item with no such window is only detected where one of its windows is unchanged.

    Null and empty texts are clean, and long texts are not truncated. Items that are null or shorter than
    ``MIN_ITEM_TOKENS`` never match. Each row is evaluated on its own text, even if its id is null or duplicated.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark leaves all documents clean.
    """
    doc_keys, overlaps = _find_overlaps(
        documents, benchmark, window, min_overlap, text_column, id_column
    )
    doc_overlaps = overlaps.groupBy("document").agg(
        sort_array(collect_list("overlap")).alias("overlaps")
    )
    overlaps_col = coalesce("overlaps", array())
    item_ids = F.filter(overlaps_col, lambda overlap: overlap["kind"] != INCONSISTENT)[
        "item_id"
    ]
    return doc_keys.join(doc_overlaps, "document", "left").select(
        col("document.id").alias("doc_id"),
        (F.size(item_ids) > 0).alias("contaminated"),
        item_ids.alias("item_ids"),
        overlaps_col.alias("overlaps"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_overlap: int = MIN_OVERLAP,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` marks as contaminated, leaving all columns unchanged."""
    _, overlaps = _find_overlaps(
        documents, benchmark, window, min_overlap, text_column, id_column
    )
    # Materialize first so Spark has size statistics when deciding whether the join must shuffle the texts.
    contaminated = materialize(
        overlaps.filter(col("overlap.kind") != INCONSISTENT).select("document")
    )
    rows = documents.select(
        packed(), document_key(id_column, text_column).alias("document")
    )
    return unpack_rows(rows.join(contaminated, "document", "left_anti"))


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_overlap: int,
    text_column: str,
    id_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: all ``document`` keys, and one row per ``document`` and ``overlap``."""
    items = benchmark.select(document_key("item_id", "text").alias("item"), "text")
    item_windows = items.select(
        "item",
        map_texts("text", partial(_item_windows, window), _WINDOWS_DDL).alias("cut"),
    )
    item_index = materialize(
        item_windows.select("item", "cut.n_tokens", inline("cut.windows")).distinct()
    )

    window_size = least("n_tokens", lit(window))
    n_windows, sizes, longest_item = item_index.agg(
        count("*"), collect_set(window_size), F.max("n_tokens")
    ).first()
    extract_windows = partial(
        _document_windows,
        sorted({window, *sizes}),
        longest_item or window,
        _build_window_filter(item_index, n_windows),
    )
    texts = documents.select(
        document_key(id_column, text_column).alias("document"),
        col(text_column).alias("text"),
    )
    doc_windows = materialize(
        texts.select(
            "document",
            map_texts("text", extract_windows, _WINDOWS_DDL)["windows"].alias(
                "windows"
            ),
        )
    )

    matches = doc_windows.select(
        "document", inline("windows").alias("template", "seen_at")
    ).join(item_index, "template")
    shift = (col("seen_at") - col("start")).alias("shift")
    # Materialize first so Spark has size statistics when deciding whether the join must shuffle all texts.
    seeds = materialize(
        matches.select("document", "item", "n_tokens", shift).distinct()
    )
    return doc_windows.select("document"), _select_best_overlaps(
        _align_seeds(seeds, texts, items, window), min_overlap
    )


def _build_window_filter(
    item_index: DataFrame, n_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter on benchmark window hashes, used to prune windows before the join.

    The filter has no false negatives, and its bitmap is capped at 64 MB. A larger benchmark raises the false
    positive rate but does not change the result.
    """
    shift = 64 - min(n_windows.bit_length() + 12, _MAX_FILTER_BITS)
    bits = item_index.select(shiftrightunsigned("template", shift).alias("bit"))
    bitmap_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (58 - shift), "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> shift).view(np.int64)
        return (
            (
                bitmap.view(np.uint8).take(bit_indices >> 3)
                >> (bit_indices & 7).astype(np.uint8)
            )
            & 1
        ).view(bool)

    return might_contain


def _item_windows(window: int, texts: pa.Array) -> pa.Array:
    """Return all windows of each item. An item shorter than ``window`` yields one window of its own length."""
    templates = Templates(texts)
    lengths = np.diff(templates.bounds)
    starts_by_size = {
        size: templates.bounds[:-1][lengths == size]
        for size in range(MIN_ITEM_TOKENS, window)
    }
    starts_by_size[window] = ragged.window_starts(templates.bounds, window)
    window_groups = [
        group
        for size, starts in starts_by_size.items()
        for group in templates.windows(starts, size)
    ]
    return _group_windows_by_text(templates, window_groups)


def _document_windows(
    sizes: Sequence[int],
    longest_item: int,
    may_be_wanted: Callable[[np.ndarray], np.ndarray],
    texts: pa.Array,
) -> pa.Array:
    """Return the windows of each text that might match a benchmark item.

    Windows in repeated spans longer than any item are skipped, since they would only yield duplicate alignments.
    """
    templates = Templates(texts)
    window_groups = []
    for size in sizes:
        for starts, hashes in templates.windows(
            ragged.window_starts(templates.bounds, size), size
        ):
            candidates = np.flatnonzero(may_be_wanted(hashes))
            bounds = np.searchsorted(starts[candidates], templates.bounds)
            is_new = np.ones(len(candidates), bool)
            for text_index in np.flatnonzero(np.diff(bounds) > longest_item):
                text_slice = slice(bounds[text_index], bounds[text_index + 1])
                is_new[text_slice] = templates.in_new_stretch(
                    text_index, starts[candidates[text_slice]], longest_item
                )
            window_groups.append(
                (starts[candidates[is_new]], hashes[candidates[is_new]])
            )
    return _group_windows_by_text(templates, window_groups)


def _group_windows_by_text(
    templates: Templates, window_groups: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Merge ``(starts, hashes)`` groups into one list of windows per text, sorted by start position."""
    starts, hashes = map(np.concatenate, zip(*window_groups, strict=True))
    order = np.argsort(starts, kind="stable")
    starts, hashes = starts[order], hashes[order]

    bounds = np.searchsorted(starts, templates.bounds)
    windows = ragged.to_struct_array(
        template=hashes.view(np.int64),
        start=starts - templates.bounds[ragged.segment_ids(bounds)],
    )
    return ragged.to_struct_array(
        n_tokens=np.diff(templates.bounds),
        windows=ragged.to_list_array(windows, bounds),
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Tokenize each text into a struct with one list per token form."""
    templates = Templates(texts)
    token_lists = [
        ragged.to_list_array(form.view(np.int64), templates.bounds)
        for form in templates.forms
    ]
    return pa.StructArray.from_arrays(token_lists, _TOKEN_FORMS)


def _align_seeds(
    seeds: DataFrame, texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Compare the full item with the document at each seed's ``shift``. No row holds more tokens than its item."""

    def tokenize_matched(df: DataFrame, join_key: str) -> DataFrame:
        matched = df.join(seeds.select(join_key), join_key, "left_semi").dropDuplicates(
            [join_key]
        )
        return matched.select(
            join_key, map_texts("text", _tokenize, _TOKENS_DDL).alias("tokens")
        )

    def slice_tokens(start: Column, length: Column) -> Column:
        return struct(
            *(
                F.slice(f"tokens.{form}", start + 1, length).alias(form)
                for form in _TOKEN_FORMS
            )
        )

    @arrow_udf(_COMPARISON_DDL)
    def compare_tokens(item_tokens: pa.Array, doc_tokens: pa.Array) -> pa.Array:
        bounds = ragged.lengths_to_bounds(
            doc_tokens.field("literal").value_lengths().to_numpy()
        )
        sides = (
            [form.flatten().to_numpy().view(np.uint64) for form in side.flatten()]
            for side in (item_tokens, doc_tokens)
        )
        return ragged.to_struct_array(**compare_aligned_tokens(*sides, bounds, window))

    # An aligned item can extend past either end of the document.
    start = greatest("shift", lit(0))
    shift = col("shift")
    doc_spans = seeds.join(tokenize_matched(texts, "document"), "document").select(
        *seeds.columns,
        slice_tokens(start, shift + col("n_tokens") - start).alias("copy"),
    )
    comparison = compare_tokens(
        slice_tokens(start - shift, F.size("copy.literal")), "copy"
    )
    aligned = doc_spans.join(tokenize_matched(items, "item"), "item").select(
        *seeds.columns, comparison.alias("comparison")
    )
    return aligned.select(*seeds.columns, "comparison.*").withColumn(
        "start_token", start + col("first")
    )


def _select_best_overlaps(alignments: DataFrame, min_overlap: int) -> DataFrame:
    """Classify the alignments and keep the best one per document and item."""
    required_tokens = least("n_tokens", lit(min_overlap))
    is_anchored = col("anchored") > 0
    # Also check the anchored tokens separately, so a long list of changed numbers can't mask reused wording.
    meets_anchored_ratio = is_anchored & (
        3 * col("anchored_unchanged") >= col("anchored")
    )
    meets_covered_ratio = 3 * col("covered_unchanged") >= col("covered")
    is_anchored_or_complete = is_anchored | (col("covered") == col("n_tokens"))
    is_reused = (col("covered") >= required_tokens) & (
        meets_anchored_ratio | (is_anchored_or_complete & meets_covered_ratio)
    )
    kind = (
        when(col("verbatim") >= required_tokens, VERBATIM)
        .when(is_reused & col("is_consistent"), REPARAMETERISED)
        .when(is_reused, INCONSISTENT)
    )
    classified = alignments.withColumn("kind", kind).filter("kind IS NOT NULL")
    severity = array_position(
        lit([INCONSISTENT, REPARAMETERISED, VERBATIM]), col("kind")
    )
    overlap = struct(
        col("item.id").alias("item_id"),
        "kind",
        "start_token",
        col("covered").alias("n_tokens"),
    )
    best_overlap = max_by(overlap, struct(severity, "covered", -col("start_token")))
    return (
        classified.groupBy("document", "item.id")
        .agg(best_overlap.alias("overlap"))
        .select("document", "overlap")
    )
