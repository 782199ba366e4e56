import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.sharding import assign_shards, document_shards, jump_hash, shard_of
from tests.llm.made_up import (
    assert_extra_columns_intact,
    assert_same,
    generate_corpus,
    documents,
    read_rows,
    collect_tuples,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert_same(
        assignments,
        [(shard, slot) for shard, size in shard_sizes.items() for slot in range(size)],
    )


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1] + [
        rng.getrandbits(64) - 2**63 for _ in range(500)
    ]
    hashed_df = spark.createDataFrame(keys, "long").withColumn(
        "shard", jump_hash(col("value"), shards)
    )
    assert_same(
        collect_tuples(hashed_df),
        [(key, reference_jump_hash(key, shards)) for key in keys],
    )


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    assignments = collect_tuples(
        spark.range(34_000).select(
            shard_of("id", 16).alias("old"), shard_of("id", 17).alias("new")
        )
    )
    assert all(new in (old, 16) for old, new in assignments)
    assert all(
        1800 < size < 2200 for size in Counter(new for _, new in assignments).values()
    )


def test_edge_case_rows_get_contiguous_slots(either_spark):
    rows = generate_corpus() + [(5, "one hot key")] * 100
    sharded_df = assign_shards(
        documents(either_spark, rows).withColumn("shard", lit("old")),
        3,
        tie_break="text",
    )
    assert_contiguous_slots(collect_tuples(sharded_df, "shard", "slot"))
    assert_same(collect_tuples(sharded_df, "doc_id", "text"), rows)
    assert len(set(collect_tuples(sharded_df, "doc_id", "shard"))) == len(dict(rows))
    assert_extra_columns_intact(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="shards"):
        shard_of("doc_id", 0)


def test_job_computes_size_checksum_and_shard_for_every_document(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    ]
    assert_same(
        collect_tuples(result_df, "doc_id", "size", "text_crc32", "law"), expected
    )
    assert_contiguous_slots(collect_tuples(result_df, "shard", "slot"))
    assert {
        shard
        for shard, new_shard in collect_tuples(result_df, "shard", "grown_shard")
        if new_shard == shard
    } == set(range(16))
