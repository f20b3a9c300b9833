"""Self-join documents on the Jaccard similarity of their word shingles, using MinHash LSH.

Exact duplicates are collapsed first, and texts that share an LSH bucket (a band hash) become candidates. Candidate
pairs are never enumerated, since a large near-duplicate cluster has too many. Instead, each candidate is assigned
to one block of bounded size, along with other members of its largest bucket. Two blocks that share a bucket form a
tile, in which one task verifies all pairs and emits only a link count and one connectivity edge per text.
Each pair is in at most one tile, so no link is counted twice and a large cluster is spread across many tasks.

The core of a very large cluster needs no pairwise comparison. Jaccard distance is a metric, so all texts within
half the maximum distance of the same consensus are linked: they form a clique, whose links are counted directly.
When only classes are needed, a connected component works as well as a clique, however sparse it is.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from placecast.llm import ragged
from placecast.llm.banding import Banding
from placecast.llm.columns import packed, unpack_rows
from placecast.llm.components import connected_components
from placecast.llm.shingles import Shingles
from placecast.llm.text import map_texts, sanitize_text
from placecast.sources.scratch import materialize

_MAX_HASHES = 128
# Small enough for a chunk's shingles to stay in the CPU cache across all hash functions.
_SIGNING_BYTES = 1 << 20
_BLOCK_SHINGLES = 500_000
# For clusters with fewer blocks than this, verifying the tiles is cheaper than a clique detection pass.
_CLIQUE_BLOCKS = 6
_NO_CLIQUE = 0


def jaccard_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    block_texts: int = 512,
    text_column: str = "text",
    id_column: str = "doc_id",
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and (if ``count_links``) ``n_links`` per document.

    Two documents are linked if the Jaccard similarity of their lowercased shingle sets is at least ``threshold``.
    Every link is verified; LSH retrieves a ``recall`` fraction of the pairs at the threshold, and more above it.
    ``n_links`` is the number of other documents linked to this one, including exact duplicates. A class is a
    connected component, identified by its smallest id. ``block_texts`` bounds the work per task. If ``count_links``
    is false, texts in a large cluster that are known to be connected are not compared any further.

    A text with fewer than ``shingle_words`` words is a single shingle, and long texts are not truncated. Null or
    blank texts have no links, and a row with a null id has a null class and no links. Repeated rows count as exact
    duplicates; different texts with the same id may cause their classes to merge. Other columns are ignored, and
    empty input returns no rows.
    """
    compute_signatures = partial(
        _minhash_signatures,
        shingle_words,
        Banding.for_recall(threshold, recall, _MAX_HASHES),
    )
    signature = map_texts(
        text_column,
        compute_signatures,
        "n_shingles bigint, buckets array<bigint>",
        _SIGNING_BYTES,
    )
    key_columns = [
        col(id_column).cast("bigint").alias("doc_id"),
        _text_digest(text_column).alias("digest"),
    ]
    signatures = materialize(
        documents.select(*key_columns, signature.alias("signature"))
    )
    unique_texts = materialize(
        signatures.filter("doc_id IS NOT NULL AND signature.n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("key", xxhash64("digest"))
    )

    members = _bucket_members(unique_texts)
    primary_buckets = materialize(
        _assign_primary_buckets(members, block_texts).join(
            unique_texts.drop("signature"), "key"
        )
    )
    with_text = documents.select(
        *key_columns, sanitize_text(text_column).alias("text")
    ).join(primary_buckets, ["doc_id", "digest"])
    candidates = materialize(with_text.dropDuplicates(["doc_id", "digest"]))

    hot_bucket_texts = candidates.filter(
        col("crowd") > _CLIQUE_BLOCKS * _BLOCK_SHINGLES / col("load")
    )
    find_cliques = _find_cliques if count_links else _find_connected_cores
    cliques = materialize(find_cliques(hot_bucket_texts, shingle_words, threshold))
    with_block_pairs = candidates.join(
        _plan_block_pairs(members, primary_buckets, cliques), "key"
    )
    links = materialize(
        _tile_links(with_block_pairs, shingle_words, threshold).unionByName(
            _clique_links(cliques)
        )
    )

    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(col("doc_id").alias("node"), "root"))
    text_classes = (
        unique_texts.select("digest", "copies", col("doc_id").alias("node"))
        .join(roots, "node", "left")
        .join(link_counts, "digest", "left")
        .selectExpr(
            "digest",
            "coalesce(root, node) AS class_id",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
    )
    # Materialize to make this a plain join, so AQE can split partitions skewed by large groups of duplicates.
    classes = signatures.join(materialize(text_classes), "digest", "left").selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, coalesce(class_id, doc_id)) AS class_id",
        "if(doc_id IS NULL, 0, zeroifnull(n_links)) AS n_links",
    )
    return classes if count_links else classes.drop("n_links")


def deduplicate_by_class(
    documents: DataFrame,
    classes: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest id in each class from ``jaccard_classes``, leaving all columns unchanged.

    If several rows share that id, the first in text order is kept. Rows with a null id have no class and are all kept.
    """
    doc_id = col(id_column).cast("bigint")
    # Salt null ids with a hash of the text to avoid skew.
    salted_key = struct(
        doc_id.alias("doc_id"),
        when(doc_id.isNull(), xxhash64(text_column)).alias("salt"),
    )
    rows = documents.select(packed(), salted_key.alias("key"))
    duplicate_keys = classes.filter("doc_id != class_id").selectExpr(
        "struct(doc_id, bigint(NULL) AS salt) AS key"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col("row")[text_column].asc_nulls_last())
    )
    ranked = rows.join(duplicate_keys, "key", "left_anti").withColumn(
        "place", row_number
    )
    return unpack_rows(ranked.filter("place = 1 OR key.doc_id IS NULL"))


def _text_digest(text_column: str) -> Column:
    return unhex(sha2(sanitize_text(text_column), 256))


def _minhash_signatures(
    shingle_words: int, banding: Banding, texts: pa.Array
) -> pa.Array:
    shingles = Shingles.of(texts, shingle_words)
    counts = np.diff(shingles.bounds)
    buckets = ragged.to_list_array(
        shingles.band_hashes(banding).ravel(),
        ragged.lengths_to_bounds((counts > 0) * banding.bands),
    )
    return ragged.to_struct_array(n_shingles=counts, buckets=buckets)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return one row per text and shared ``bucket``, with the bucket's size (``crowd``) and minimum id (``leader``)."""
    members = texts.select(
        "key",
        "doc_id",
        "signature.n_shingles",
        explode("signature.buckets").alias("bucket"),
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("doc_id").alias("leader")
    )
    return materialize(
        members.drop("doc_id").join(
            materialize(bucket_stats.filter("crowd > 1")), "bucket"
        )
    )


def _assign_primary_buckets(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign each candidate to its largest bucket.

    ``home`` is that bucket's minimum id, so the buckets of one cluster mostly share a value, and ``crowd`` is its
    size. ``least_leader`` is the minimum id across all of the candidate's buckets, and ``load`` is the block
    capacity that the candidate uses.
    """
    return members.groupBy("key").agg(
        F.min(struct(-col("crowd"), "leader"))["leader"].alias("home"),
        F.max("crowd").alias("crowd"),
        F.min("leader").alias("least_leader"),
        greatest(F.max("n_shingles"), lit(_BLOCK_SHINGLES // block_texts)).alias(
            "load"
        ),
    )


def _assign_blocks(assignments: DataFrame) -> DataFrame:
    """Add a ``block`` column that splits each ``home`` group into as many blocks as its total load requires."""
    block_counts = assignments.groupBy("home").agg(
        ceil(F.sum("load") / _BLOCK_SHINGLES).alias("pieces")
    )
    with_block_counts = assignments.join(
        materialize(block_counts.filter("pieces > 1")), "home", "left"
    )
    return with_block_counts.withColumn(
        "block", xxhash64("home", pmod("key", "pieces"))
    )


def _find_cliques(
    crowded: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the texts close to their block's consensus, with the consensus fingerprint as their ``clique`` id.

    Blocks of the same cluster usually produce the same consensus, and therefore a single clique.
    """

    def select_clique_members(block: pa.Table) -> pa.Table:
        fingerprint, similarities = Shingles.of(
            block["text"].combine_chunks(), shingle_words
        ).consensus()
        with_clique = block.drop_columns(["block", "text"]).append_column(
            "clique", [np.full(len(block), fingerprint)]
        )
        return with_clique.filter(2 * similarities > 1 + threshold)

    blocks = (
        _assign_blocks(crowded)
        .select("block", "text", "key", "digest", "doc_id", "copies")
        .groupBy("block")
    )
    schema = "key bigint, digest binary, doc_id bigint, copies bigint, clique bigint"
    return blocks.applyInArrow(select_clique_members, schema)


def _find_connected_cores(
    crowded: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the texts in large components formed by intra-block links, with one ``clique`` id per component.

    Texts are partitioned into blocks twice, on different keys, so that each partitioning connects the other's blocks.
    """
    alternate_keys = struct(
        xxhash64("least_leader").alias("home"), xxhash64("key").alias("key")
    )
    partition_keys = inline(array(struct("home", "key"), alternate_keys))
    blocks = _assign_blocks(
        crowded.select(partition_keys, "doc_id", "digest", "copies", "load", "text")
    )
    links = _tile_links(
        blocks.withColumn("partners", array("block")), shingle_words, threshold
    )
    roots = connected_components(
        materialize(links.selectExpr("doc_id AS node", "root"))
    )

    with_roots = crowded.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clique = xxhash64(coalesce("root", "doc_id")).alias("clique")
    texts = materialize(
        with_roots.select("key", "digest", "doc_id", "copies", "load", clique)
    )
    # Each clique gets dedicated blocks, so one too small to fill a block would increase the number of tiles.
    large_cliques = (
        texts.groupBy("clique")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > _BLOCK_SHINGLES)
    )
    return texts.drop("load").join(materialize(large_cliques), "clique", "left_semi")


def _clique_links(cliques: DataFrame) -> DataFrame:
    """Count each member's ``links`` to the rest of its clique, and use the clique's minimum id as its ``root``."""
    totals = materialize(
        cliques.groupBy("clique").agg(
            F.sum("copies").alias("total"), F.min("doc_id").alias("root")
        )
    )
    return cliques.join(totals, "clique").selectExpr(
        "digest", "doc_id", "total - copies AS links", "root"
    )


def _plan_block_pairs(
    members: DataFrame, primary_buckets: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Return each candidate's ``key``, its ``block`` and the blocks it must be compared with (``partners``).

    Each clique gets its own ``home`` group, whose blocks are only compared with blocks outside the clique.
    """
    assignments = primary_buckets.join(
        cliques.select("key", "clique"), "key", "left"
    ).selectExpr(
        "key",
        "load",
        "coalesce(clique, home) AS home",
        f"coalesce(clique, {_NO_CLIQUE}) AS clique",
    )
    blocks = _assign_blocks(assignments).select("key", "clique", "block")
    member_blocks = materialize(members.select("key", "bucket").join(blocks, "key"))

    bucket_blocks = member_blocks.groupBy("bucket").agg(
        collect_set(struct("clique", "block")).alias("present")
    )
    partners_expr = f"filter(present, other -> clique = {_NO_CLIQUE} OR other.clique != clique).block AS blocks"
    bucket_cliques = bucket_blocks.withColumn(
        "clique", explode(array_distinct("present.clique"))
    )
    with_partners = member_blocks.join(
        materialize(bucket_cliques.selectExpr("bucket", "clique", partners_expr)),
        ["bucket", "clique"],
    )
    return with_partners.groupBy("key", "block").agg(
        array_distinct(flatten(collect_list("blocks"))).alias("partners")
    )


def _tile_links(
    candidates: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each linked text's link count (``links``) and minimum reachable id (``root``) within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        blocks, ids, copies = (
            tile[name].to_numpy() for name in ("block", "doc_id", "copies")
        )
        left = slice(0, np.searchsorted(blocks, blocks[0], side="right"))
        right = slice(np.searchsorted(blocks, blocks[-1]), len(blocks))

        similarities = Shingles.of(
            tile["text"].combine_chunks(), shingle_words
        ).similarities(left, right)
        left_rows, right_rows = np.nonzero(similarities >= threshold)
        right_rows += right.start
        left_rows, right_rows = (
            left_rows[left_rows < right_rows],
            right_rows[left_rows < right_rows],
        )
        src = np.concatenate([left_rows, right_rows])
        dst = np.concatenate([right_rows, left_rows])

        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, src, copies[dst])
        roots = _min_reachable_ids(ids, src, dst)
        return pa.table(
            {
                "digest": tile["digest"],
                "doc_id": ids,
                "links": link_counts,
                "root": roots,
            }
        ).filter(link_counts > 0)

    tile_rows = candidates.withColumn("partner", explode("partners")).select(
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "block",
        "doc_id",
        "digest",
        "copies",
        "text",
    )
    return tile_rows.groupBy("low", "high").applyInArrow(
        verify_tile, "digest binary, doc_id bigint, links bigint, root bigint"
    )


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id reachable from each node of a small graph. Edges must be listed in both directions."""
    min_ids = ids.copy()
    while (min_ids[src] != min_ids[dst]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    return min_ids
