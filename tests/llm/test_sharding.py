"""Shards: sizes, places and the editing of the slot map, on made-up documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from postpulse.llm import queries, sharding

SCHEMA = "doc_id bigint, text string, shard string, slot string, bytes string"


def documents(spark, n, first=0):
    return spark.createDataFrame([(i, "é" * (i * 37 % 900), "x", "y", "z") for i in range(first, first + n)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(900001, None), (900002, ""), (900003, "long " * 3000), (None, "a"), (None, "a"), (None, None), (5, "again"), (5, "again")]
    return documents(spark, 2000).unionByName(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA))


def test_every_document_has_a_place_in_shards_of_equal_size(spark, odd, scratch):
    odd.repartition(6).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.sharded_documents(spark, scratch).collect()
    texts = {(r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in odd.collect()}
    assert len(rows) == odd.count() and {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == texts
    shards = {}
    for r in rows:
        assert (r["law"], r["grown_shard"]) == ("bytes", None)
        shards.setdefault(r["shard"], []).append(r)
    assert sorted(shards) == list(range(8))
    for inside in shards.values():
        assert sorted(r["slot"] for r in inside) == list(range(len(inside)))
    sizes = [sum(r["size"] for r in inside) for inside in shards.values()]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 8


def loads(docs, slot_map):
    sizes = {r["shard"]: r["n"] for r in sharding.in_shards(docs, slot_map).groupBy("shard").agg(F.sum(sharding.stored_bytes()).alias("n")).collect()}
    return [sizes.get(n, 0) for n in range(max(sizes) + 1)]


def test_edited_maps_move_few_documents(spark, scratch):
    docs = documents(spark, 5000)
    sizes = sharding.slot_sizes(docs)
    sharding.publish_map(sharding.balanced_map(sizes, 4), scratch)
    first = sharding.read_map(spark, scratch)
    same = sharding.balanced_map(sizes, 4, first)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, first.select("slot", "shard").collect()))

    sharding.publish_map(sharding.balanced_map(sizes, 5, first), scratch)  # one more shard
    assert sharding.map_versions(spark, scratch) == [1, 2]
    grown = sharding.read_map(spark, scratch)
    assert max(loads(docs, grown)) <= 1.03 * sum(loads(docs, grown)) / 5
    moved = first.join(grown.withColumnRenamed("shard", "now"), "slot").where("shard <> now")
    assert moved.join(sizes, "slot").agg(F.sum("bytes")).first()[0] <= 0.25 * sum(loads(docs, grown))
    assert sorted(map(tuple, sharding.read_map(spark, scratch, 1).collect())) == sorted(map(tuple, first.collect()))

    fewer = sharding.balanced_map(sizes, 3, grown)
    assert len(loads(docs, fewer)) == 3 and max(loads(docs, fewer)) <= 1.03 * sum(loads(docs, fewer)) / 3


def test_written_shards_hold_all_documents(spark, odd, scratch):
    slot_map = sharding.balanced_map(sharding.slot_sizes(odd), 3)
    sharding.write_shards(odd, slot_map, f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    key = ["doc_id", "text", "slot"]
    assert sorted(map(str, back.select(key).collect())) == sorted(map(str, odd.select(key).collect()))
    assert {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2}


def test_no_documents(spark):
    none = documents(spark, 0)
    sizes = sharding.slot_sizes(none)
    slot_map = sharding.balanced_map(sizes, 8)
    assert slot_map.count() == sharding.SLOTS and sharding.shard_positions(none, sizes, slot_map).count() == 0
