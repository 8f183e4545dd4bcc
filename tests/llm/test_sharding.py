from collections import Counter

import pytest

from riskloom.llm.sharding import fill_table, place_on_shards, write_shards
from tests.llm.rows import documents, no_documents


def test_slots_are_even_and_follow_weights():
    even = Counter(fill_table({f"s{k}": 1 for k in range(10)}, 1009))
    assert set(even.values()) <= {100, 101}
    assert Counter(fill_table({"a": 3, "b": 1}, 1009))["a"] in range(755, 759)


def test_few_slots_move_when_a_shard_leaves():
    before = fill_table({f"s{k}": 1 for k in range(20)}, 10_007)
    after = fill_table({f"s{k}": 1 for k in range(19)}, 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != "s19")
    assert moved < 0.05 * len(before)


@pytest.mark.parametrize("shards, size", [({}, 7), ({"a": 0}, 7), ({"a": 1}, 8), ({str(k): 1 for k in range(9)}, 7)])
def test_wrong_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        fill_table(shards, size)


def test_documents(spark, tmp_path):
    docs = documents(spark).withColumnRenamed("kind", "shard")
    shards = {"a": 1, "b": 1, "c": 1}
    placed = place_on_shards(docs, "doc_id", shards)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["slot", "shard"]
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0
    assert placed.groupBy("doc_id").agg({"shard": "max"}).count() == placed.select("doc_id", "shard").distinct().count()
    assert place_on_shards(docs, "lang", shards).where("lang is null").select("slot").distinct().collect()[0][0] == 0
    assert place_on_shards(no_documents(spark), "doc_id", shards).count() == 0
    write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()
