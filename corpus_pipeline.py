"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input columns. See the operators' docstrings for how null,
empty and very long texts, duplicate rows, extra columns and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placecast.llm.columns import packed, unpack_rows
from placecast.llm.curriculum import plan_curriculum, training_order
from placecast.llm.decontamination import decontaminate
from placecast.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from placecast.llm.language_id import identify_languages, train_language_profiles
from placecast.llm.offsets import stored_order
from placecast.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SHARDS,
    assign_source_schedules,
)
from placecast.llm.sharding import assign_shards, write_shards
from placecast.llm.text import word_count
from placecast.session import session_builder
from placecast.sources.scratch import materialize
from placecast.sources.tables import read_table

# Low enough to keep a text that is evenly split between two known languages.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as a language present in the labelled documents.

    A document is dropped if its text is null, has no letters or scores below ``MIN_LANGUAGE_SCORE``, regardless of
    its own label. If no document is labelled, no profiles can be trained and the input is returned unchanged.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs
    scored_df = identify_languages(
        docs.select(packed()), profiles, text_column="row.text"
    )
    return unpack_rows(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Blank texts are always kept."""
    return deduplicate_by_class(docs, jaccard_classes(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or re-parameterised."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, in training order.

    A document may be repeated or omitted. Documents with no words are always omitted.
    """
    sized_df = docs.select(
        packed(), "doc_id", "source", word_count("text").alias("size")
    )
    return unpack_rows(
        training_order(
            plan_curriculum(
                sized_df, assign_source_schedules(docs), MIX_BUDGET, MAX_EPOCHS
            )
        )
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots preserve the stored order, so every shard follows the curriculum."""
    return assign_shards(docs, SHARDS, order=stored_order())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the output shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    write_shards(run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
