"""Sharding by fixed virtual slots.

Records hash into thousands of slots that never change. A small versioned table maps slots to
shards; balancing shards or adding one edits that table and moves whole slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage, scratch, table

SLOTS = 8192
SHARDS = 40

# Bytes that a record takes besides its text.
RECORD_BYTES = 16

# Copies of a repeated row that are written out together.
COPY_RUN = 10_000


def assign_slots(slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for every slot: heaviest slots first, each to the lightest shard so far."""
    loads = [(0, shard) for shard in range(shards)]
    mapping = {}
    for slot, size in sorted(slot_bytes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        mapping[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return mapping


def rebalance_slots(mapping: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for changed sizes or more shards; few slots move.

    Slots leave the heaviest shard for the lightest until loads differ by a slot at most.
    """
    edited = {slot: mapping.get(slot, 0) for slot in slot_bytes}
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in edited.items():
        members[shard][slot] = slot_bytes[slot]
    loads = [sum(m.values()) for m in members]
    while True:
        heavy, light = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[heavy] - loads[light]
        fitting = [(size, slot) for slot, size in members[heavy].items() if 0 < size < gap]
        if not fitting or gap <= max(members[heavy].values()):
            return edited
        size, slot = min(fitting, key=lambda item: (abs(gap / 2 - item[0]), item[1]))
        members[light][slot] = members[heavy].pop(slot)
        loads[heavy] -= size
        loads[light] += size
        edited[slot] = light


def save_slot_map(spark: SparkSession, folder: str, version: int, mapping: dict[int, int]) -> None:
    """Stores a map as one version in ``folder``; earlier versions stay readable."""
    rows = spark.createDataFrame(sorted(mapping.items()), "slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One stored version: ``slot`` and ``shard``."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def edit_slot_map(spark: SparkSession, folder: str, version: int, slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """Rebalances a stored version for new sizes or more shards and stores the result as the next one."""
    stored = {r["slot"]: r["shard"] for r in load_slot_map(spark, folder, version).collect()}
    edited = rebalance_slots(stored, slot_bytes, shards)
    save_slot_map(spark, folder, version + 1, edited)
    return edited


def slot_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every document.

    Document id and text decide the slot. Rows that agree in both are told apart by a copy
    number, so that they spread over the slots like different documents. They are counted first
    and written out again in runs of ``COPY_RUN``, which keeps them from filling one task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("record"),
    )
    named = ["doc_id", "size", "text_crc32", "record"]
    counted = cut_lineage(rows.groupBy(*named).agg(F.count(F.lit(1)).alias("n")))
    zero = F.lit(0).cast("long")
    runs = counted.where("n > 1").withColumn("first", F.explode(F.sequence(zero, F.col("n") - 1, F.lit(COPY_RUN).cast("long"))))
    runs = runs.repartition("record", "first")
    copies = runs.withColumn("copy", F.explode(F.sequence(F.col("first"), F.least(F.col("first") + COPY_RUN, "n") - 1)))
    records = counted.where("n = 1").select(*named, zero.alias("copy")).unionByName(copies.select(*named, "copy"))
    slot = F.pmod(F.when(F.col("copy") == 0, F.col("record")).otherwise(F.xxhash64("record", "copy")), F.lit(slots))
    return records.select("doc_id", "size", "text_crc32", slot.cast("int").alias("virtual_slot"))


def shard_documents(docs: DataFrame, map_folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The shard of every document and its position there, with shard sizes nearly equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``RECORD_BYTES``),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``, gapless from 0 in each shard.
    The bytes of the slots, at most ``slots`` numbers, decide the map, which is stored as
    version 0 in ``map_folder``. A null text counts as empty; repeated rows take a slot and a
    position each (see ``slot_records``); other columns are left out.
    """
    spark = docs.sparkSession
    records = cut_lineage(slot_records(docs, slots))
    filled = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    save_slot_map(spark, map_folder, 0, assign_slots({r["virtual_slot"]: r["bytes"] for r in filled}, shards))
    places = load_slot_map(spark, map_folder, 0)
    rows = spark.createDataFrame([(r["virtual_slot"], r["n"]) for r in filled], "slot int, n long")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = places.join(F.broadcast(rows), "slot").withColumn("__first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("__place", F.row_number().over(inside) - 1)
    placed = numbered.join(F.broadcast(places), F.col("virtual_slot") == F.col("slot"))
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("__first") + F.col("__place")).alias("position"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among ``SHARDS`` of nearly equal bytes."""
    placed = shard_documents(table(spark, tables_dir, "documents"), scratch(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
