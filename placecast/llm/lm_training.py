"""Distributed training of the maximum-entropy language model on a full corpus.

Token counts are exact and stay in a DataFrame, since the vocabulary grows with the corpus. The weights have a fixed
size and are learned by iterative parameter mixing (McDonald et al., 2010): in each update, tasks run SGD from the
current weights on their own shard of the texts, and Spark averages the deltas. Each text is in exactly one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from placecast.llm import ragged
from placecast.llm.maxent import (
    MaxEntWeights,
    history_features,
    prefix_buckets,
    tokens_of,
)
from placecast.llm.text import CHUNK_BYTES, Words, iter_chunks, sanitize_text
from placecast.settings import SEED
from placecast.sources.scratch import materialize

# Pseudocount for additive smoothing; also the smoothed count of an out-of-vocabulary token.
SMOOTHING = 0.5

_MAX_SHORTLIST_TOKEN_BYTES = 64
_NUM_STRIPES = 16
# Maximum number of deltas merged at each node of the tree aggregation.
_FAN_IN = 64
_DELTAS_DDL = "shard bigint, stripe bigint, change binary, uses binary"


@dataclass(frozen=True)
class OutputUnits:
    """Maps tokens to output units. Each ``frequent`` token has its own unit; the rest share one per prefix bucket."""

    frequent: pa.Array
    numbers: np.ndarray

    def of(self, tokens: Words) -> np.ndarray:
        """Return the unit id of every token, in text order."""
        frequent_indices = (
            pc.index_in(tokens.distinct, self.frequent).fill_null(-1).to_numpy()
        )
        bucket_indices = len(self.frequent) + prefix_buckets(
            tokens.distinct, len(self.numbers) - len(self.frequent)
        )
        return self.numbers[
            np.where(frequent_indices >= 0, frequent_indices, bucket_indices)
        ][tokens.ids]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has every ``token`` with its count ``n``; ``listed`` shortlists the most frequent."""

    counts: DataFrame
    listed: pa.Table
    total_tokens: int
    distinct_tokens: int
    units: OutputUnits
    weights: MaxEntWeights


def train_language_model(
    documents: DataFrame,
    classes: int = 32,
    hash_bits: int = 17,
    updates: int = 2,
    shard_tokens: int = 2_000_000,
    listed_tokens: int = 250_000,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Train for one epoch over the full texts, split into ``updates`` rounds of parameter mixing.

    ``classes`` must be even and sets both the number of classes and the units per class. The weight table has
    2 ** ``hash_bits`` rows. Rows are hashed by id and text into shards of about ``shard_tokens`` tokens, so the same
    input gives the same model on any cluster. A shortlist of at most ``listed_tokens`` counts is sent to the
    executors; its size does not affect scores as long as it covers every token that would get its own unit.

    Null text is treated as empty and contributes only the end token. Duplicate rows are each counted, and null ids
    are allowed. Empty input gives a model with a uniform distribution over units.
    """
    if classes < 2 or classes % 2:
        raise ValueError("classes must be a positive even number")
    texts_df = documents.select(
        xxhash64(lit(SEED), id_column).alias("draw"),
        sanitize_text(text_column).alias("text"),
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "token string, n bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    )
    total_tokens, vocab_size = counts_df.agg(zeroifnull(F.sum("n")), count("*")).first()
    shortlist = _most_frequent_tokens(counts_df, listed_tokens)
    units, unit_mass = _build_output_units(counts_df, shortlist, classes)

    weights = MaxEntWeights.untrained(unit_mass, hash_bits)
    num_shards = max(math.ceil(total_tokens / (shard_tokens * updates)), 2)
    for update in range(updates):
        round_df = texts_df.filter(pmod("draw", lit(updates)) == update)
        sharded_df = round_df.withColumn(
            "shard", pmod(xxhash64("draw", "text"), lit(num_shards)).cast("int")
        )
        weights = _update_weights(weights, units, sharded_df, num_shards)
    return LanguageModel(counts_df, shortlist, total_tokens, vocab_size, units, weights)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], 2 * CHUNK_BYTES):
            tokens = tokens_of(texts)
            yield pa.record_batch(
                {"token": tokens.distinct, "n": np.bincount(tokens.ids)}
            )


def _most_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short tokens by descending count. Tied tokens are all included or all excluded."""
    short_tokens_df = counts_df.filter(
        octet_length("token") <= _MAX_SHORTLIST_TOKEN_BYTES
    )
    # Derive a threshold from the small count histogram to avoid sending every partition's top tokens to one task.
    histogram = (
        short_tokens_df.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    )
    eligible_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    top_tokens_df = (
        short_tokens_df.filter(col("n") >= int(eligible_counts[-1]))
        if len(eligible_counts)
        else short_tokens_df.limit(0)
    )
    return (
        top_tokens_df.toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
        .combine_chunks()
    )


def _build_output_units(
    counts_df: DataFrame, shortlist: pa.Table, classes: int
) -> tuple[OutputUnits, np.ndarray]:
    """Assign up to 3/4 of the units to frequent tokens and the rest to prefix buckets, numbered by descending mass."""
    top_tokens = shortlist[: 3 * classes * classes // 4]
    frequent_tokens = pa.array(top_tokens["token"].to_pylist(), pa.string())
    num_buckets = classes * classes - len(frequent_tokens)

    def sum_bucket_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(num_buckets)
        for batch in batches:
            rare_tokens = batch.filter(
                pc.invert(pc.is_in(batch["token"], frequent_tokens))
            )
            np.add.at(
                mass,
                prefix_buckets(rare_tokens["token"], num_buckets),
                rare_tokens["n"].to_numpy() + SMOOTHING,
            )
        yield pa.record_batch({"group": np.arange(num_buckets), "mass": mass})

    # Each bucket reserves mass for one unknown token, which represents all of its out-of-vocabulary tokens.
    bucket_mass = np.full(num_buckets, SMOOTHING)
    partial_masses_df = counts_df.mapInArrow(
        sum_bucket_masses, "group bigint, mass double"
    )
    for bucket, mass in partial_masses_df.groupBy("group").sum("mass").collect():
        bucket_mass[bucket] += mass
    mass = np.concatenate([top_tokens["n"].to_numpy() + SMOOTHING, bucket_mass])
    order = np.argsort(-mass, kind="stable")
    return OutputUnits(frequent_tokens, np.argsort(order).astype(np.int32)), mass[
        order
    ].reshape(classes, classes)


def _update_weights(
    weights: MaxEntWeights, units: OutputUnits, sharded_df: DataFrame, num_shards: int
) -> MaxEntWeights:
    """Run one round of parameter mixing, averaging each stripe's deltas by tree aggregation with bounded fan-in."""
    # Decay the learning rate by per-shard usage counts. With global counts and many shards, updates would be tiny.
    initial_weights = MaxEntWeights(
        weights.unit_mass, weights.table, weights.uses // num_shards
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        return _run_sgd_on_shard(initial_weights, units, shard)

    # Hash partitioning would assign several shards to some tasks and turn them into stragglers.
    deltas_df = (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, _DELTAS_DDL)
    )
    while num_shards > 1:
        with_parent_df = deltas_df.withColumn("parent", floor(col("shard") / _FAN_IN))
        deltas_df = with_parent_df.groupBy("parent", "stripe").applyInArrow(
            _average_deltas, _DELTAS_DDL
        )
        num_shards = math.ceil(num_shards / _FAN_IN)
    stripes = deltas_df.toArrow().sort_by("stripe")
    if not len(stripes):
        return weights
    delta, usage_counts = _deserialize_deltas(stripes)
    return MaxEntWeights(
        weights.unit_mass,
        weights.table + delta.reshape(weights.table.shape),
        weights.uses + usage_counts.reshape(-1),
    )


def _run_sgd_on_shard(
    initial_weights: MaxEntWeights, units: OutputUnits, shard: pa.Table
) -> pa.Table:
    """Run one SGD pass over a shard's tokens in random order and return the serialized weight deltas."""
    shard_id = shard["shard"][0].as_py()
    texts = shard.sort_by([("draw", "ascending"), ("text", "ascending")])[
        "text"
    ].combine_chunks()
    examples = [
        (history_features(tokens), units.of(tokens))
        for tokens in map(tokens_of, iter_chunks(texts))
    ]
    features, targets = map(
        partial(np.concatenate, axis=-1), zip(*examples, strict=True)
    )

    weights = MaxEntWeights(
        initial_weights.unit_mass,
        initial_weights.table.copy(),
        initial_weights.uses.copy(),
    )
    weights.descend(
        features, targets, np.random.default_rng(shard_id).permutation(len(targets))
    )
    return _serialize_deltas(
        shard_id,
        np.arange(_NUM_STRIPES),
        weights.table - initial_weights.table,
        weights.uses - initial_weights.uses,
    )


def _average_deltas(changes: pa.Table) -> pa.Table:
    """Average the deltas for one stripe, weighting each row's delta by its usage count."""
    deltas, usage_counts = _deserialize_deltas(changes.sort_by("shard"))
    total_usage = usage_counts.sum(axis=0)
    mean_delta = (
        np.einsum("srw,sr->rw", deltas, usage_counts)
        / np.maximum(total_usage, 1)[:, None]
    )
    return _serialize_deltas(
        changes["parent"][0].as_py(),
        changes["stripe"][:1].to_numpy(),
        mean_delta,
        total_usage,
    )


def _serialize_deltas(
    shard_id: int, stripe_ids: np.ndarray, delta: np.ndarray, usage_counts: np.ndarray
) -> pa.Table:
    def encode_stripes(values: np.ndarray) -> pa.Array:
        data = values.reshape(-1).view(np.uint8)
        return ragged.to_binary_array(
            data, np.arange(len(stripe_ids) + 1) * (len(data) // len(stripe_ids))
        )

    columns = {
        "change": encode_stripes(delta.astype(np.float16)),
        "uses": encode_stripes(usage_counts.astype(np.float32)),
    }
    return pa.table(
        {"shard": np.full(len(stripe_ids), shard_id), "stripe": stripe_ids, **columns}
    )


def _deserialize_deltas(changes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    usage_counts = (
        ragged.from_binary_array(changes["uses"])[0]
        .view(np.float32)
        .reshape(len(changes), -1)
    )
    return (
        ragged.from_binary_array(changes["change"])[0]
        .view(np.float16)
        .reshape(*usage_counts.shape, -1),
        usage_counts,
    )
