"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, many more than there are shards.
A small map says which shard holds each slot. It is made from the slots' sizes
in bytes, so shards come out nearly equal, and kept as a versioned table. When
shards are added or have grown apart, :func:`rebalance` edits the map: only slots
that are too much for their shard move, and records never need to be hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.storage import VersionedTable, fresh_folder, materialize

SLOTS = 8192
MAP_SCHEMA = "virtual_slot INT, shard INT"


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32`` and
    the virtual slot of every document. Null texts have no bytes."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    found = docs.select(
        docs["doc_id"].alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return found.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(found: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every virtual slot, empty ones included."""
    sizes = found.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = found.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(sizes, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def _least_loaded(state: Column, slot: Column) -> Column:
    """Give the next slot to the shard with the fewest bytes."""
    shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
    loads = F.transform(state["loads"], lambda load, number: F.when(number == shard, load + slot["bytes"]).otherwise(load))
    return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The shard of every slot after balancing ``current`` (none: all slots are free).

    Slots stay where they are while their shard holds no more than an equal
    share, larger slots first. The others go, from the largest down, to the shard
    with the fewest bytes. All this is about one row for each slot.
    """
    spark = sizes.sparkSession
    if current is None:
        current = sizes.where("false").select("virtual_slot", F.lit(None).cast("int").alias("shard"))
    placed = sizes.select("virtual_slot", "bytes").join(current, "virtual_slot", "left")
    share = sizes.agg((F.sum("bytes") / shards).alias("share"))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    stays = F.coalesce((F.col("shard") < shards) & (F.col("filled") <= F.col("share")), F.lit(False))
    placed = placed.withColumn("filled", filled).join(F.broadcast(share)).withColumn("stays", stays)

    loads = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    loads = loads.join(placed.where("stays").groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left")
    loads = loads.agg(F.sort_array(F.collect_list(F.struct("shard", F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes")))).alias("kept"))
    free = placed.where("NOT stays").agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("free")
    )
    start = F.struct(F.col("kept.bytes").alias("loads"), F.array().cast("array<int>").alias("shards"))
    given = F.aggregate("free", start, _least_loaded, lambda state: state["shards"])
    moved = free.join(F.broadcast(loads)).select(F.explode(F.arrays_zip(F.col("free.virtual_slot").alias("slot"), given.alias("shard"))).alias("x"))
    return placed.where("stays").select("virtual_slot", "shard").union(moved.select("x.slot", "x.shard"))


def shard_documents(docs: DataFrame, shards: int = 24, slot_map: VersionedTable | None = None, slots: int = SLOTS) -> DataFrame:
    """Every document's ``shard`` and its place there, ``slot``, gapless from 0;
    ``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` as in :func:`records`.

    The map's next version is written to ``slot_map`` (default: a new table in the
    checkpoint folder), starting from its latest one. Repeated rows and rows
    without a ``doc_id`` are placed like others.
    """
    spark = docs.sparkSession
    found = materialize(spark, records(docs, slots), "shard-records")
    sizes = materialize(spark, slot_sizes(found, slots), "slot-sizes")
    slot_map = slot_map or VersionedTable(spark, fresh_folder(spark, "slot-map"))
    version = slot_map.latest()
    current = None if version is None else slot_map.read(version, MAP_SCHEMA)
    version = 0 if version is None else version + 1
    slot_map.write(version, rebalance(sizes, shards, current))

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = slot_map.read(version, MAP_SCHEMA).join(sizes, "virtual_slot")
    bases = bases.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = found.withColumn("place", F.row_number().over(within) - 1)
    # One row for each virtual slot.
    placed = numbered.join(F.broadcast(bases), "virtual_slot")
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place")).cast("long").alias("slot"), "virtual_slot"
    )
