"""Dealing a corpus into shards of near-equal size by way of virtual slots.

Records hash into a fixed number of slots, many more than there are shards.  Only
the slots' sizes decide which shard a slot belongs to, so the plan is a small
table however large the corpus is.  It is stored in versions: to rebalance, or to
add a shard, slots are moved in a new version, and all other records stay put.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import corpus
from tickwise.session import materialize, run_folder

SLOTS = 8192
SHARDS = 40
#: Bytes a record takes besides its text.
OVERHEAD = 16


def in_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``virtual_slot``, ``size`` and ``text_crc32`` of every record.

    The slot depends on doc_id alone, so that copies of one text spread evenly; a
    null doc_id hashes like any value.  A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def assign(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard: the largest slots first, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return owner


def rebalance(owner: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards that moves slots from overfull to underfull shards only."""
    loads, held = dict.fromkeys(range(shards), 0), {s: [] for s in range(shards)}
    for slot, shard in owner.items():
        loads[shard] += sizes.get(slot, 0)
        held[shard].append(slot)
    mean, edited = sum(loads.values()) / shards, dict(owner)
    for shard in sorted(loads, key=loads.get, reverse=True):
        for slot in sorted(held[shard], key=lambda s: (-sizes.get(s, 0), s)):
            to, size = min(loads, key=lambda s: (loads[s], s)), sizes.get(slot, 0)
            if size and loads[shard] - size >= mean and loads[to] + size <= mean:
                edited[slot] = to
                loads[shard] -= size
                loads[to] += size
    return edited


def write_map(spark: SparkSession, folder: str, version: int, owner: dict[int, int]) -> DataFrame:
    """Store version ``version`` of a slot-to-shard map under ``folder`` and return it."""
    path = f"{folder}/version={version}"
    spark.createDataFrame([*owner.items()], "virtual_slot int, shard int").coalesce(1).write.parquet(path)
    return spark.read.schema("virtual_slot int, shard int").parquet(path)


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes in each slot; as many entries as there are slots at most."""
    return {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's number within its shard, from 0.

    Records are numbered within their virtual slot, after those of the shard's earlier slots.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(slot_map, "virtual_slot")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n")
    starts = counts.select("virtual_slot", "shard", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("nth", within).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("before") + F.col("nth") - 1).drop("before", "nth"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of near-equal bytes."""
    records = materialize(in_slots(corpus.read(spark, data_dir, "documents")), "records")
    owner = assign(slot_sizes(records), SHARDS)
    placed = place(records, write_map(spark, run_folder(spark, "slot-map"), 1, owner))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
