"""Test rendezvous sharding against a pure Python reference and check its invariants."""

import math
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from rookledger.llm.jobs import shard_manifest
from rookledger.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, settings, collect_sorted_rows


def reference_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(struct.pack("<Q", key_hash), 42)

    def score_shard(shard):
        shard_hash = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12
        return -math.log((shard_hash + 0.5) / 2**52) / weights[shard]

    return min(
        (shard for shard, weight in enumerate(weights) if weight), key=score_shard
    )


def assert_contiguous_slots(sharded_df):
    slots = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 0, 2, 0.5, 4.5]
    assignments = collect_sorted_rows(
        spark.range(40_000).select("id", shard_for_key(col("id"), weights))
    )
    assert assignments == [
        (key, reference_shard(key, weights)) for key in range(40_000)
    ]
    sizes = Counter(shard for _, shard in assignments)
    assert [sizes[shard] / 5_000 for shard in range(5)] == pytest.approx(
        weights, rel=0.05
    )


@pytest.mark.parametrize(
    ("new", "side", "shard", "share"),
    [
        (11, "new_shard", 10, 1 / 11),
        (9, "old_shard", 9, 1 / 10),
        ([1, 1, 0, *[1] * 7], "old_shard", 2, 1 / 10),
        ([3, *[1] * 9], "new_shard", 0, 3 / 12 - 1 / 10),
    ],
)
def test_changing_one_shard_causes_minimal_data_movement(
    spark, new, side, shard, share
):
    moves_df = find_shard_moves(spark.range(40_000), 10, new, key="id")
    assert collect_sorted_rows(moves_df.groupBy(side).count()) == [
        (shard, pytest.approx(40_000 * share, rel=0.05))
    ]


def test_shard_assignment_is_independent_of_key_type(spark):
    keys = [col("id").cast(data_type) for data_type in ("int", "bigint", "string")]
    assignments_df = spark.range(200).select(*(shard_for_key(key, 7) for key in keys))
    assert all(len(set(row)) == 1 for row in assignments_df.collect())


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [1, math.nan], [math.inf]])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(None, shards)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    docs = docs.withColumns(
        {name: lit(0) for name in ("Shard", "slot", "place", "_run")}
    )
    sharded_df = assign_shards(docs, 3)
    assert sharded_df.columns == [*docs.drop("shard", "slot").columns, "shard", "slot"]
    expected = [
        (doc_id, text, reference_shard(doc_id, [1, 1, 1]))
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "shard") == in_order(
        expected
    )
    assert_contiguous_slots(sharded_df)
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_slot_assignment_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sharded_df = assign_shards(skewed_df, 2)
    assert_contiguous_slots(sharded_df)
    rows_per_task_df = (
        spark.read.parquet(*sharded_df.inputFiles()).groupBy("_run").count()
    )
    assert rows_per_task_df.agg(F.max("count")).head()[0] < 6_000


def test_written_shards_match_manifest_and_are_not_overwritten(
    spark, sample_dir, tmp_path
):
    manifest_df = shard_manifest(spark, sample_dir, 5, path := str(tmp_path / "shards"))
    written_df = spark.read.parquet(path).withColumn("text_crc32", crc32("text"))
    columns = "doc_id", "text_crc32", "shard", "slot"
    assert collect_sorted_rows(written_df, *columns) == collect_sorted_rows(
        manifest_df, *columns
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(written_df, path, 5)


def test_weighted_manifest_matches_reference(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir, weights=[1, 0, 5])
    doc_ids = sorted(doc_id for doc_id, _ in read_sample_texts(sample_dir))
    expected = [
        (
            doc_id,
            reference_shard(doc_id, [1, 0, 5]),
            reference_shard(doc_id, [1, 0, 5, 2]),
        )
        for doc_id in doc_ids
    ]
    assert (
        collect_sorted_rows(manifest_df, "doc_id", "shard", "grown_shard") == expected
    )
    assert_contiguous_slots(manifest_df)


def test_manifest_matches_reference_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    rows = [*read_sample_texts(sample_dir), *edge_case_rows()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = shard_manifest(spark, str(tmp_path))
    expected = [
        (
            doc_id,
            len(data) + 8,
            zlib.crc32(data),
            "key",
            reference_shard(doc_id, [1] * 24),
            reference_shard(doc_id, [1] * 25),
        )
        for doc_id, data in [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ]
    assert collect_sorted_rows(manifest_df.drop("slot")) == in_order(expected)
    assert_contiguous_slots(manifest_df)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(manifest_df))
