"""Corpus operators configured with production settings, exposed as functions of ``(spark, data_dir)``.

The queries read the following tables from the data directory, each stored as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``.
- ``benchmark``: ``item_id`` and ``text`` of the evaluation items that must be excluded from training.
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from placecast.llm.curriculum import plan_curriculum
from placecast.llm.decontamination import flag_contamination
from placecast.llm.jaccard_join import jaccard_classes
from placecast.llm.language_id import identify_languages, train_language_profiles
from placecast.llm.license_scan import scan_licenses
from placecast.llm.lm_scoring import score_texts
from placecast.llm.lm_training import train_language_model
from placecast.llm.nearest_neighbours import build_index, candidates_for_recall, search
from placecast.llm.sharding import assign_shards, shard_for_key
from placecast.llm.substring_dedup import remove_repeated_passages
from placecast.llm.text import word_count
from placecast.llm.token_counts import count_tokens
from placecast.llm.vocabulary import load_vocabulary
from placecast.operators.ordering import with_running_totals
from placecast.sources.scratch import materialize
from placecast.sources.tables import read_table

# A byte-level vocabulary, so any word in any language can be tokenized.
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Weights at the start, middle and end of training, with means of 5, 2 and 1: the mix evens out towards the end.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.5, 2.5))

SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

NEIGHBOURS = 20
QUERY_STRIDE = 20


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def assign_source_schedules(documents: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct().withColumn("n", lit(1))
    ranked_sources = with_running_totals(sources, [], asc_nulls_last("source"), ["n"])
    schedules = array(*(lit(list(schedule)) for schedule in SCHEDULES))
    schedule_index = ((col("running_n") - 1) % len(SCHEDULES)).cast("int")
    return ranked_sources.select("source", schedules[schedule_index].alias("schedule"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily tokenized word pieces in each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, load_vocabulary(VOCABULARY_FILE)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items each document contains, verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and label its spans, holding out a quarter of the corpus from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _is_held_out(folds=4, fold=2)
    profiles = train_language_profiles(documents.filter(~is_holdout))
    return identify_languages(
        documents.select("doc_id", is_holdout, "text"), profiles
    ).drop("text")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document and when, ordered by first position in training."""
    documents = read_table(spark, data_dir, "documents")
    document_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_curriculum(
        document_sizes, assign_source_schedules(document_sizes), MIX_BUDGET, MAX_EPOCHS
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    summary = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return summary.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, plus the shard it would map to if one more shard were added."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(metadata, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occurred earlier; return per-document word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on five-word shingles, and count each document's matches."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product, using every twentieth one as a query."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search(index, queries, NEIGHBOURS, candidates_for_recall(index, NEIGHBOURS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out a fifth of the corpus from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _is_held_out(folds=5, fold=1)
    model = train_language_model(documents.filter(~is_holdout))
    train_tokens = lit(model.total_tokens).cast("bigint").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        is_holdout,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with their locations."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
