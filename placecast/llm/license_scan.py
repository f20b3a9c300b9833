"""Detect license notices with MinHash LSH over overlapping text windows, using built-in Spark functions.

Texts and templates are compared as shingles of lowercased alphanumeric words, so case, punctuation, comment
markers and line breaks are ignored. The window size depends on the template length: a window is two strides
long and at least one stride longer than the template, so every occurrence is fully contained in some window.
This gives a lower bound on their Jaccard similarity, which determines the LSH banding.

Window signatures exclude shingles that appear in no template. These can't contribute to containment, so
dropping them only raises the similarity and keeps ordinary prose out of the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from placecast.llm.banding import Banding
from placecast.llm.columns import document_key
from placecast.llm.license_templates import LICENSES, License
from placecast.sources.tables import create_local_df

# Maximum length of a match relative to its template, to allow for inserted words.
_MAX_MATCH_LENGTH_RATIO = 1.25
_MAX_HASHES = 256
# Above this total template size, skip the broadcast hint and let Spark choose the join strategy.
_BROADCAST_CHARACTERS = 10_000_000


def scan_licenses(
    documents: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
    shingle_words: int = 3,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, the sorted names of detected ``licenses`` and their ``matches`` for each document.

    A template matches if one window contains at least ``min_containment`` of its shingles; LSH retrieves such a
    window with probability at least ``recall``. Each notice yields a match with its zero-based ``start_word`` and
    exclusive ``end_word``, its ``license``, ``terms`` and exact ``containment``. If templates of different
    licenses match the same words, such as the headers of two license versions, only the closest is kept.

    Texts that are null, empty or have no notice get empty lists, and long texts are not truncated. Each row is
    evaluated on its own text, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    templates = _build_templates(documents.sparkSession, licenses, shingle_words)
    template_sizes = templates.select(
        array_size("template_shingles"), "stride"
    ).collect()
    banding = Banding.for_recall(
        _min_jaccard_similarity(template_sizes, min_containment), recall, _MAX_HASHES
    )
    should_broadcast = (
        sum(len(text) for entry in licenses for text in entry.templates)
        <= _BROADCAST_CHARACTERS
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if should_broadcast else df

    doc_key = document_key(id_column, text_column).alias("document")
    texts = documents.select(doc_key, _extract_words(text_column))
    shingles = texts.select(
        "document", posexplode(_shingle_hashes(shingle_words)).alias("word", "shingle")
    )
    template_shingles = templates.select(
        "stride", explode("template_shingles").alias("shingle")
    ).distinct()
    # Windows are small but expensive to MinHash, so the partition count must not be derived from data size.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = _shingle_windows(
        shingles.join(maybe_broadcast(template_shingles), "shingle")
    ).repartition(n_partitions, "document", "window")

    template_bands = templates.withColumn(
        "template_bands", _lsh_band_hashes(col("template_shingles"), banding)
    )
    lsh_index = template_bands.select(
        "template", explode("template_bands").alias("band")
    )
    candidates = (
        windows.withColumn(
            "bands", _lsh_band_hashes(array_distinct("found.shingle"), banding)
        )
        .withColumn("band", explode_outer("bands"))
        .join(maybe_broadcast(lsh_index), "band")
        .join(maybe_broadcast(template_bands.drop("stride")), "template")
        # A window and a template usually share many bands; keep only the first so each pair is verified once.
        .filter(col("band") == get(array_intersect("bands", "template_bands"), 0))
    )
    max_match_words = 2 * max(stride for _, stride in template_sizes) + shingle_words
    doc_matches = _matches_by_document(
        _verify_candidates(candidates, min_containment, shingle_words), max_match_words
    )

    matches = coalesce("matches", array())
    license_names = sort_array(array_distinct(matches["license"]))
    with_matches = documents.select(doc_key).join(doc_matches, "document", "left")
    return with_matches.select(
        col("document.id").alias("doc_id"),
        license_names.alias("licenses"),
        matches.alias("matches"),
    )


def _extract_words(column: str) -> Column:
    return regexp_extract_all(
        lower(col(column).cast("string")), lit(r"[\p{L}\p{N}]+"), 0
    ).alias("words")


def _shingle_hashes(size: int) -> Column:
    """Hash each shingle of ``size`` consecutive ``words``, in order. Return null if there are too few words."""
    words = col("words")
    starts = sequence(lit(0), F.size(words) - size)
    hashes = transform(
        starts,
        lambda start: xxhash64(*(words[start + offset] for offset in range(size))),
    )
    return when(F.size(words) >= size, hashes)


def _lsh_band_hashes(shingles: Column, banding: Banding) -> Column:
    """Hash each band of the set's MinHash signature. Sets with a different ``stride`` never share a band hash."""

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return array_min(
                transform(
                    shingles,
                    lambda shingle: xxhash64(shingle, band * banding.rows + row),
                )
            )

        return xxhash64("stride", *map(minhash, range(banding.rows)))

    return transform(sequence(lit(0), lit(banding.bands - 1)), hash_band)


def _build_templates(
    spark: SparkSession, licenses: Sequence[License], shingle_words: int
) -> DataFrame:
    """Build one row per template with its ordered shingles, shingle set and window ``stride`` (a power of two)."""
    templates = [
        (entry.name, entry.terms, text)
        for entry in licenses
        for text in entry.templates
    ]
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = create_local_df(
        spark, rows, "template int, license string, terms string, text string"
    )
    with_shingles = texts.select("*", _extract_words("text")).withColumn(
        "shingles", _shingle_hashes(shingle_words)
    )
    stride = F.pow(
        2, ceil(log2(array_size("shingles") * _MAX_MATCH_LENGTH_RATIO))
    ).cast("int")
    shingle_set = array_distinct("shingles").alias("template_shingles")
    return with_shingles.select(
        "template", "license", "terms", stride.alias("stride"), "shingles", shingle_set
    )


def _min_jaccard_similarity(template_sizes: list[Row], min_containment: float) -> float:
    """Return the lowest possible Jaccard similarity between any of these templates and a window it matches."""
    if not template_sizes or not all(size for size, _ in template_sizes):
        raise ValueError("There must be templates, each at least one shingle long")
    return min(
        min_containment * size / (2 * stride + (1 - min_containment) * size)
        for size, stride in template_sizes
    )


def _shingle_windows(shingles: DataFrame) -> DataFrame:
    """Collect each window's shingles into ``found``. Windows span two strides, so every shingle is in two windows."""
    last_window = floor(col("word") / col("stride"))
    return (
        shingles.withColumn("window", explode(array(last_window - 1, last_window)))
        .groupBy("document", "stride", "window")
        .agg(collect_set(struct("word", "shingle")).alias("found"))
    )


def _verify_candidates(
    candidates: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Extract matches from the windows that contain at least ``min_containment`` of a template's shingles.

    A window can contain several notices, so each run of shingles in template order is a separate match if it meets
    the threshold on its own. If no run does, they are combined into one match flagged ``is_scattered``.
    """

    def containment(entries: Column) -> Column:
        return F.size(
            array_intersect(entries["shingle"], "template_shingles")
        ) / F.size("template_shingles")

    hits, run_bounds, matching_runs, match_hits = map(
        col, ("hits", "cuts", "copies", "copy")
    )

    def is_run_boundary(index: Column) -> Column:
        remaining_shingles = F.slice(
            "shingles",
            array_position("shingles", hits[index - 1]["shingle"]) + 1,
            F.size("shingles"),
        )
        is_interior = index.between(1, F.size(hits) - 1)
        return when(
            is_interior, ~array_contains(remaining_shingles, hits[index]["shingle"])
        ).otherwise(True)

    def slice_run(index: Column) -> Column:
        return F.slice(
            hits, run_bounds[index - 1] + 1, run_bounds[index] - run_bounds[index - 1]
        )

    shared_shingles = F.filter(
        "found", lambda entry: array_contains("template_shingles", entry["shingle"])
    )
    runs = transform(sequence(lit(1), F.size(run_bounds) - 1), slice_run)
    verified = (
        candidates.filter(containment(col("found")) >= min_containment)
        .withColumn("hits", sort_array(shared_shingles))
        .withColumn("cuts", F.filter(sequence(lit(0), F.size(hits)), is_run_boundary))
        .withColumn(
            "copies",
            F.filter(runs, lambda entries: containment(entries) >= min_containment),
        )
        .withColumn("is_scattered", F.size(matching_runs) == 0)
        .withColumn(
            "copy",
            explode_outer(
                when(col("is_scattered"), array(hits)).otherwise(matching_runs)
            ),
        )
    )
    match = struct(
        array_min(match_hits["word"]).alias("start_word"),
        (array_max(match_hits["word"]) + shingle_words).alias("end_word"),
        "license",
        "terms",
        containment(match_hits).alias("containment"),
    )
    return verified.select("document", "template", "is_scattered", match.alias("match"))


def _matches_by_document(verified: DataFrame, max_match_words: int) -> DataFrame:
    """Deduplicate overlapping matches and collect the rest per ``document``.

    Keep each template's best match at each position, then drop matches that are mostly overlapped by a match
    for another license with higher containment.
    """
    neighbour_window = (
        Window.partitionBy("document")
        .orderBy("start_word")
        .rangeBetween(-max_match_words, max_match_words)
    )
    match = col("match")
    length = match["end_word"] - match["start_word"]
    rank = struct("is_scattered", -match["containment"], length, match["start_word"])

    def overlap_length(other: Column) -> Column:
        start = greatest(other["match"]["start_word"], match["start_word"])
        return least(other["match"]["end_word"], match["end_word"]) - start

    def is_better_duplicate(other: Column) -> Column:
        return (
            (other["template"] == col("template"))
            & (other["rank"] < col("rank"))
            & (overlap_length(other) > 0)
        )

    def is_better_license_match(other: Column) -> Column:
        other_match = other["match"]
        is_closer = (other_match["license"] != match["license"]) & (
            other_match["containment"] > match["containment"]
        )
        return is_closer & (2 * overlap_length(other) > length)

    def drop_superseded(
        matches: DataFrame, is_better: Callable[[Column], Column]
    ) -> DataFrame:
        neighbours = collect_list(struct("template", "rank", "match")).over(
            neighbour_window
        )
        return (
            matches.withColumn("rivals", neighbours)
            .filter(~exists("rivals", is_better))
            .drop("rivals")
        )

    ranked = verified.distinct().withColumns(
        {"rank": rank, "start_word": match["start_word"]}
    )
    best_matches = drop_superseded(
        drop_superseded(ranked, is_better_duplicate), is_better_license_match
    )
    return best_matches.groupBy("document").agg(
        sort_array(collect_list("match")).alias("matches")
    )
