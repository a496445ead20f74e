import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from paddock.llm import sharding
from paddock.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    write_tables,
)
from tests.plans import get_executed_plan


def reference_shards(rows, max_bytes, prefix=""):
    """Recursively split (hash bits, doc_id, bytes) rows and map each doc_id to (hash prefix, shard bytes, oversized)."""
    shard_bytes = sum(n_bytes for _, _, n_bytes in rows)
    if shard_bytes <= max_bytes or len({bits for bits, _, _ in rows}) == 1:
        return {
            doc_id: (prefix, shard_bytes, shard_bytes > max_bytes)
            for _, doc_id, _ in rows
        }
    left_rows, right_rows = (
        [row for row in rows if row[0][len(prefix)] == bit] for bit in "01"
    )
    return reference_shards(left_rows, max_bytes, prefix + "0") | reference_shards(
        right_rows, max_bytes, prefix + "1"
    )


@pytest.mark.parametrize("bits_per_pass, broadcast_slots", [(12, 10**6), (5, 0)])
def test_shards_match_recursive_splitting(
    spark, monkeypatch, settings, bits_per_pass, broadcast_slots
):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SLOTS", broadcast_slots)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generator = TextGenerator(1)
    documents = generator.numbered(
        [
            *("é" * generator.randrange(200) for _ in range(600)),
            "x" * 4000,
            "x" * 500_000,
        ]
    )
    docs_df = create_documents_df(spark, documents + [(7, "repeated row")] * 400)
    hashes = docs_df.select(xxhash64("doc_id", "text"), "doc_id", "text").collect()
    rows = [
        (f"{hash_value % 2**64:064b}", doc_id, len((text or "").encode()))
        for hash_value, doc_id, text in hashes
    ]

    assigned_df = assign_shards(docs_df, max_bytes=4000)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(assigned_df))
    actual = {
        doc_id: (row["hash_prefix"], row["shard_bytes"], row["oversized"])
        for doc_id, row in collect_by_doc_id(assigned_df).items()
    }
    assert actual == reference_shards(rows, 4000)


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    documents = (
        TextGenerator(2).numbered(TextGenerator(3).lines(200)) + [(None, "no id")] * 2
    )
    rows = write_shards(
        create_documents_df(spark, documents), str(tmp_path / "shards"), max_bytes=2500
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == len({row.shard_id for row in rows})
        > 5
    )


def test_small_corpus_fits_in_single_shard(spark, tmp_path):
    rows = shard_documents(
        spark, write_tables(tmp_path, [(1, "né"), (2, None)])
    ).collect()
    assert sorted(rows) == [(1, 1, "", 3, 3, False), (2, 1, "", 0, 3, False)]


def test_oversized_shard_of_duplicate_rows_is_split_across_tasks(
    spark, tmp_path, settings
):
    # AQE would otherwise coalesce these small partitions into a single task.
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    is_duplicate = col("id") % 3 == 0
    docs_df = spark.range(0, 900, 1, 12).select(
        when(~is_duplicate, col("id")).alias("doc_id"), lit("same").alias("text")
    )
    shards_df = write_shards(docs_df, str(tmp_path / "shards"), max_bytes=400)
    files = (
        shards_df.groupBy("oversized", "shard_id", "_metadata.file_path")
        .count()
        .collect()
    )
    oversized_row_counts = [file["count"] for file in files if file.oversized]
    assert sum(oversized_row_counts) == 300 and max(oversized_row_counts) <= 150
    assert len({file.shard_id for file in files if not file.oversized}) == len(
        files
    ) - len(oversized_row_counts)


def test_write_parallelism_scales_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BYTES_PER_TASK", 100)
    docs_df = spark.range(1000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    shards_df = write_shards(docs_df, str(tmp_path / "shards"), max_bytes=100)
    task_ids = {path.rpartition("/part-")[2][:5] for path in shards_df.inputFiles()}
    assert shards_df.count() == 1000 and len(task_ids) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
