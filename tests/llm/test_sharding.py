import random
import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from placecast.llm import queries
from placecast.llm.offsets import stored_order
from placecast.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from placecast.sources.tables import create_local_df
from tests.helpers import to_pandas, collect_sorted_rows
from tests.llm.made_up_corpus import make_edge_case_documents, write_corpus


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def slots_are_contiguous(pdf):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard")["slot"]
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    hashed_df = create_local_df(spark, zip(keys), "key bigint").select(
        "key", jump_hash(col("key"), shards)
    )
    assert dict(hashed_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_resharding_moves_only_a_proportional_share_to_new_shards(spark):
    moved_pdf = to_pandas(find_moved_rows(spark.range(20_000).toDF("doc_id"), 8, 10))
    assert set(moved_pdf["new_shard"]) == {8, 9} and set(moved_pdf["shard"]) == set(
        range(8)
    )
    assert len(moved_pdf) == pytest.approx(4_000, rel=0.05)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_maps_to_one_shard_without_partition_skew(spark):
    df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id) AS host"
    )
    sharded_pdf = to_pandas(
        assign_shards(df, 5, key="host").withColumn("task", spark_partition_id())
    )
    assert sharded_pdf[sharded_pdf["host"].isna()][
        "shard"
    ].nunique() == 1 and slots_are_contiguous(sharded_pdf)
    assert sharded_pdf["task"].value_counts().max() < 2_000


def test_written_shards_preserve_source_row_order(spark, tmp_path, configure):
    ordered_df = spark.range(3_000, numPartitions=5).toDF("doc_id")
    ordered_df.write.option("parquet.block.size", 1024).parquet(f"{tmp_path}/in")
    configure("spark.sql.files.maxPartitionBytes", "1k")
    write_shards(
        assign_shards(spark.read.parquet(f"{tmp_path}/in"), 3, order=stored_order()),
        f"{tmp_path}/out",
    )
    shard_files = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    shards = [pd.concat(map(pd.read_parquet, paths)) for paths in shard_files]
    assert sum(map(len, shards)) == 3_000
    for shard in shards:
        assert (
            list(shard["slot"]) == list(range(len(shard)))
            and shard["doc_id"].is_monotonic_increasing
        )


def test_assigns_slots_to_edge_case_rows_and_preserves_other_columns(odd):
    sharded_df = assign_shards(odd, 3)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        odd.drop("shard", "slot")
    )
    assert slots_are_contiguous(to_pandas(sharded_df.select("shard", "slot")))


def test_report_has_size_checksum_and_shard_per_document(spark, tmp_path):
    documents = [
        *make_edge_case_documents(),
        *((i, "é" * i, None, None) for i in range(100, 400)),
    ]
    report_pdf = to_pandas(
        queries.document_shards(spark, write_corpus(tmp_path, documents))
    )
    encoded = [(text or "").encode() for _, text, *_ in documents]
    expected = sorted((len(text) + 16, zlib.crc32(text)) for text in encoded)
    assert (
        sorted(zip(report_pdf["size"], report_pdf["text_crc32"], strict=True))
        == expected
    )
    assert slots_are_contiguous(report_pdf) and set(
        report_pdf.query("shard != grown_shard")["grown_shard"]
    ) == {40}
