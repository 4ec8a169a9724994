"""Shards of near-equal size over fixed virtual slots.

Each document hashes into one of a few thousand slots and stays there.  A small
map, stored in numbered versions, says which shard holds each slot.  To balance
shards again, or to add some, only the map is edited: a few slots change their
shard, and all other documents stay where they are.

A null text has no bytes.  A document without an id goes by its text.  Rows that
repeat an id share a slot.  An empty table gives a map all the same, and no rows.
Columns of the documents that are named like a result give way to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from postpulse.session import hadoop_path_exists, list_folder_names

SLOTS = 4096
#: A shard gives up slots only when it is larger than its equal share by more than this part.
SLACK = 0.01

# Largest slots first, each to the shard with the fewest bytes, then the fewest slots, then the lowest number.
FILL_SHARDS = """
aggregate(moving, named_struct('loads', loads, 'placed', cast(array() as array<struct<slot:int,shard:int>>)),
  (done, s) -> named_struct(
    'loads', transform(done.loads, l -> if(l.shard = array_min(done.loads).shard,
             named_struct('bytes', l.bytes + s.bytes, 'slots', l.slots + 1L, 'shard', l.shard), l)),
    'placed', concat(done.placed, array(named_struct('slot', s.slot, 'shard', array_min(done.loads).shard)))),
  done -> done.placed)
"""


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a document; it never changes."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return F.pmod(key, F.lit(slots)).cast("int")


def stored_bytes() -> Column:
    """UTF-8 bytes of the text and the end mark behind it."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(slot, bytes, n_docs) of every slot, empty ones included."""
    filled = docs.groupBy(virtual_slot(slots).alias("slot")).agg(F.sum(stored_bytes()).alias("bytes"),
                                                                 F.count(F.lit(1)).alias("n_docs"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(filled, "slot", "left").fillna(0, ["bytes", "n_docs"])


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """(slot, shard): the current map edited until all shards are near their equal share of the bytes.

    A shard keeps its slots, smallest first, up to its share.  The others, and
    those of shards that are no longer there, move to where there is room.
    Everything here has one row a slot.
    """
    if current is None:
        current = sizes.select("slot", F.lit(None).cast("int").alias("shard"))
    share = sizes.agg(F.sum("bytes") / shards * (1 + SLACK)).scalar()
    smallest_first = Window.partitionBy("shard").orderBy("bytes", "slot").rowsBetween(Window.unboundedPreceding, 0)
    stays = F.coalesce((F.col("shard") < shards) & (F.sum("bytes").over(smallest_first) <= share), F.lit(False))
    slots = sizes.join(current, "slot", "left").withColumn("stays", stays)

    loads = (sizes.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(slots.where("stays").groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("slots")),
                   "shard", "left").fillna(0, ["bytes", "slots"])
             .agg(F.array_sort(F.collect_list(F.struct("bytes", "slots", "shard")))).scalar())
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "slot")), asc=False)
    moved = (slots.where("not stays").agg(largest_first.alias("moving")).withColumn("loads", loads)
             .select(F.inline(F.expr(FILL_SHARDS))))
    return slots.where("stays").select("slot", "shard").unionByName(moved)


def publish_map(slot_map: DataFrame, path: str) -> int:
    """Store a slot map as the next version under ``path``; earlier versions stay."""
    version = max(map_versions(slot_map.sparkSession, path), default=0) + 1
    slot_map.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def map_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions that were written to the end."""
    found = [name for name in list_folder_names(spark, path) if name.startswith("version=")]
    return sorted(int(name.split("=")[1]) for name in found if hadoop_path_exists(spark, f"{path}/{name}/_SUCCESS"))


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the slot map, the latest by default."""
    return spark.read.parquet(f"{path}/version={version or map_versions(spark, path)[-1]}")


def in_shards(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Documents with their ``shard``, looked up in the map without a shuffle."""
    owners = slot_map.agg(F.array_sort(F.collect_list(F.struct("slot", "shard")))).scalar()
    return docs.withColumn("shard", F.element_at(owners, virtual_slot(slots) + 1)["shard"])


def shard_positions(docs: DataFrame, sizes: DataFrame, slot_map: DataFrame, slots: int = SLOTS, **facts: Column) -> DataFrame:
    """(doc_id, ``facts``, shard, position): where each document lies in its shard, counted from 0 without gaps.

    ``sizes`` are the :func:`slot_sizes` of the same documents.  A shard holds its slots one after
    another, so only documents of one slot have to be put in order.  No text is shuffled for it.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(slot_map, "slot").select("slot", "shard", F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("start"))
    places = starts.agg(F.array_sort(F.collect_list(F.struct("slot", "shard", "start")))).scalar()
    rows = docs.select("doc_id", virtual_slot(slots).alias("_slot"), F.xxhash64("text").alias("_text"),
                       *[fact.alias(name) for name, fact in facts.items()])
    in_slot = F.row_number().over(Window.partitionBy("_slot").orderBy("doc_id", "_text"))
    place = F.element_at(places, F.col("_slot") + 1)
    return rows.select("doc_id", *facts, place["shard"].alias("shard"), (place["start"] + in_slot - 1).alias("position"))


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write whole documents as Parquet, one folder a shard; large shards are written by several tasks."""
    in_shards(docs, slot_map, slots).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
