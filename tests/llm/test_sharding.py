"""Test that the Feistel shuffle is bijective, balanced across shards and deterministic."""

import math
import struct
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from squadworth.llm import jobs
from squadworth.llm.sharding import assign_shards, permute_index, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.support import write_documents


def test_permute_index_is_bijective(spark):
    counts = (1, 2, 3, 5, 16, 17, 99, 1025)
    permuted_dfs = (
        spark.range(count, numPartitions=1).select(
            lit(count), permute_index(col("id"), count)
        )
        for count in counts
    )
    assert collect_sorted_rows(reduce(DataFrame.union, permuted_dfs)) == [
        (count, index) for count in counts for index in range(count)
    ]


def test_shard_assignment_matches_reference_feistel_network(spark, many_partitions):
    count, seed = 130, 7
    modulus = math.ceil(math.sqrt(count))

    def encrypt(index):
        left, right = divmod(index, modulus)
        for round_number in range(1, 7):
            # Spark seeds each value's hash with the previous hash, starting from 42.
            digest = 42
            for value in (
                struct.pack("<i", seed),
                struct.pack("<i", round_number),
                struct.pack("<q", right),
            ):
                digest = xxhash.xxh64_intdigest(value, digest)
            left, right = right, (left + digest - 2**64 * (digest >= 2**63)) % modulus
        return left * modulus + right

    def cycle_walk(index):
        index = encrypt(index)
        return index if index < count else cycle_walk(index)

    result_df = assign_shards(
        spark.range(count).selectExpr("-3 * id AS doc_id"), 4, seed=seed
    )
    doc_ids = sorted(-3 * i for i in range(count))
    assert collect_sorted_rows(result_df) == [
        (doc_id, cycle_walk(i) % 4, cycle_walk(i) // 4)
        for i, doc_id in enumerate(doc_ids)
    ]


def test_job_fills_all_shards_evenly_without_gaps(spark, tmp_path, many_partitions):
    texts = [None, "", "é😀", "x" * 500_000, *["same"] * 996]
    input_dir = write_documents(
        tmp_path, [(*row, None, None) for row in enumerate(texts)]
    )
    manifest = collect_sorted_rows(jobs.shard_manifest(spark, input_dir))
    payloads = enumerate((text or "").encode() for text in texts)
    assert [row[:4] for row in manifest] == [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "rows")
        for doc_id, payload in payloads
    ]
    positions = [24 * slot + shard for *_, shard, slot, _ in manifest]
    assert sorted(positions) == list(range(1000)) and {row[-1] for row in manifest} == {
        None
    }
    assert (
        abs(np.corrcoef(positions, range(1000))[0, 1]) < 0.1
        and abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1
    )


def test_shard_assignment_is_deterministic_for_same_rows_and_seed(
    spark, many_partitions
):
    rows = [(i % 7 or None, f"text {i % 20}", "old", 1) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string, place int")
    actual = assign_shards(df, 3)
    assert actual.columns == ["doc_id", "text", "place", "shard", "slot"]
    actual = collect_sorted_rows(actual)
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    assert sorted(3 * slot + shard for *_, shard, slot in actual) == list(range(200))
    assert (
        actual
        == collect_sorted_rows(assign_shards(df.repartition(5), 3))
        != collect_sorted_rows(assign_shards(df, 3, seed=1))
    )
    assert assign_shards(df.limit(0), 3).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(spark.range(300), 2, key=["id"]), str(tmp_path / "shards")
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(150))
