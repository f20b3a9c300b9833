"""Score texts with a trained language model and a unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from placecast.llm import ragged
from placecast.llm.lm_training import SMOOTHING, LanguageModel, OutputUnits
from placecast.llm.maxent import MaxEntWeights, history_features, tokens_of
from placecast.llm.text import map_texts
from placecast.sources.scratch import materialize

_PARTIAL_SCORES_DDL = "n_tokens bigint, n_listed bigint, listed_logs double, context_logs double, unlisted array<string>"


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    Tokens are the ASCII-lowercased words plus an end token; ``n_known`` counts those seen in training. ``score`` is
    the document's log10 probability under the model, and ``base_score`` under a smoothed unigram model. Both use
    exact token counts: frequent tokens are looked up in an in-memory shortlist, so only rare tokens need a join.

    Null text is treated as empty and has only the end token. Long texts are not truncated. Every row is scored
    separately, even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    partial_scores = map_texts(
        text_column,
        partial(_compute_partial_scores, model.listed, model.units, model.weights),
        _PARTIAL_SCORES_DDL,
    )
    partial_scores_df = documents.select(
        col(id_column).alias("doc_id"), partial_scores.alias("parts")
    )
    # Generated row ids depend on partitioning, so materialize them before both sides of the join use them.
    scored_df = materialize(
        partial_scores_df.select(
            monotonically_increasing_id().alias("number"), "doc_id", "parts.*"
        )
    )

    rare_tokens_df = scored_df.select(
        "number", explode("unlisted").alias("token")
    ).join(model.counts, "token")
    rare_totals_df = rare_tokens_df.groupBy("number").agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("n") + SMOOTHING)).alias("rare_logs"),
    )
    n_known = col("n_listed") + zeroifnull("n_rare")
    oov_log_count_sum = (col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_count_sum = col("listed_logs") + zeroifnull("rare_logs") + oov_log_count_sum
    total_mass = model.total_tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = log_count_sum + col("context_logs")
    return scored_df.join(rare_totals_df, "number", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _compute_partial_scores(
    listed: pa.Table, units: OutputUnits, weights: MaxEntWeights, texts: pa.Array
) -> pa.Array:
    """Compute each text's score components, except the counts of tokens outside the shortlist."""
    tokens = tokens_of(texts)
    counts = (
        listed["n"]
        .take(pc.index_in(tokens.distinct, listed["token"]))
        .fill_null(0)
        .to_numpy()
    )
    in_shortlist = counts > 0

    targets = units.of(tokens)
    # P(token | unit) is the token's smoothed count divided by the unit's mass; the caller adds the log count.
    context_log_scores = weights.log10_probabilities(
        history_features(tokens), targets
    ) - np.log10(weights.unit_mass).take(targets)
    return ragged.to_struct_array(
        n_tokens=tokens.counts,
        n_listed=tokens.totals(in_shortlist),
        listed_logs=tokens.totals(np.log10(counts + SMOOTHING) * in_shortlist),
        context_logs=ragged.sums(context_log_scores, tokens.bounds),
        unlisted=tokens.select(~in_shortlist[tokens.ids]),
    )
