"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint: a bit is set when more than half of the
hashes of its word shingles have it set.  Texts whose fingerprints differ in few
bits are linked, and linked texts form groups, however long the chain.

Fingerprints within ``radius`` bits of each other differ in at most ``radius`` of
their eight bytes, so they agree in the others: each fingerprint is filed once for
every choice of ``radius`` free bytes, and only those filed together are compared.
For two free bytes such a file has at most 65,536 distinct members, whatever the
size of the corpus or of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import arrow, components, corpus
from tickwise.session import materialize

SEED = 42
EVERY_EIGHTH = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprints of consecutive runs of ``hashes``, ``counts`` of them each; an empty run gives zero.

    Eight bits are counted at once, one in each byte of a word, over at most 255
    hashes, before the bytes are spread into counters of their own.
    """
    filled = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint64)
    if not len(filled):
        return out
    n = counts[filled]
    ends = np.cumsum(n)
    blocks = (n + 254) // 255
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    starts = np.repeat(ends - n, blocks) + 255 * within
    prints = np.zeros(len(filled), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & EVERY_EIGHTH, starts)
        totals = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block, axis=0)
        for byte in range(8):
            prints |= (2 * totals[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    out[filled] = prints
    return out


def fingerprints(texts: list[bytes], shingle: int) -> list[int]:
    """Signed 64-bit SimHash of each UTF-8 text over shingles of lower-cased words."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-1].tolist()]
        stops = (ends[shingle - 1:] - 1).tolist() or [len(line)]
        hashes += [digest(line[a:b], SEED) for a, b in zip(starts, stops)]
        counts[k] = len(stops)
    return majority(np.array(hashes, np.uint64), counts).view(np.int64).tolist()


def close_pairs(members: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs in the same group that differ in at most ``radius`` bits.

    ``members`` holds the fingerprints of consecutive groups of ``sizes``.  They are
    stored as 64 vertical bit planes, each a long integer with one bit per member.
    Shifting a plane by ``gap`` sets every member against the one ``gap`` places on,
    so that a handful of integer operations adds one bit to all distances at once.
    The counters, sliced into planes as well, start so high that exceeding the radius
    carries out of them; those pairs are given up, and once none is left so is the gap.
    """
    def plane(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    n = len(members)
    planes = [plane((members >> np.uint64(b)) & np.uint64(1) != 0) for b in range(64)]
    last = np.zeros(n, bool)
    last[np.cumsum(sizes) - 1] = True
    not_last = plane(~last)
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    together, gap, left, right = not_last, 1, [], []
    while together:
        alive = together
        counter = [alive if start >> k & 1 else 0 for k in range(width)]
        for p in planes:
            carry = (p ^ (p >> gap)) & alive
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            alive &= ~carry
            if not alive:
                break
        if alive:
            bits = np.frombuffer(alive.to_bytes((n + 7) // 8, "little"), np.uint8)
            found = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
            left.append(found)
            right.append(found + gap)
        together = not_last & (together >> 1)
        gap += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints from the distinct column ``fingerprint`` within ``radius`` bits."""
    choices = []
    for free in combinations(range(8), radius):
        mask = (1 << 64) - 1
        for byte in free:
            mask &= ~(0xFF << 8 * byte)
        choices.append(mask - (1 << 64) if mask >> 63 else mask)
    files = (prints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in choices))).alias("choice", "fixed"))
        .groupBy("choice", "fixed").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            sizes = np.diff(np.asarray(groups.offsets))
            members = np.asarray(groups.flatten()).view(np.uint64)
            a, b = close_pairs(members, sizes, radius)
            yield pa.RecordBatch.from_arrays([pa.array(members[a].view(np.int64)), pa.array(members[b].view(np.int64))], ["a", "b"])

    return files.mapInArrow(compare, "a bigint, b bigint").distinct()


def groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (signed 64-bit), ``component_id`` and ``root`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included.  Texts without words, null among them, have fingerprint zero and are
    linked like any other.  A text of fewer words than ``shingle`` is one shingle.
    Rows with a null doc_id get a component but never name one, unless all are null.
    ``root`` is one fingerprint of the group; it tells groups apart even where rows share a doc_id.
    """
    made = materialize(arrow.with_result(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), "text", "fingerprint", "bigint", pa.int64(),
        lambda: lambda texts: fingerprints(texts, shingle)).select("doc_id", "text_hash", "fingerprint"), "fingerprints")
    distinct = materialize(made.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components.components(links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "root", "first")
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    linked = grouped.join(least, "root").select("fingerprint", "least", "root")
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id"), F.coalesce("root", "fingerprint").alias("root"))
    return made.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, unchanged.

    A row with a null doc_id stays only where its group has no other.  Rows are told apart by doc_id and
    text, so different texts under one doc_id are judged each for itself, and a row that
    is there twice stays once.
    """
    grouped = materialize(groups(docs, shingle, radius), "near-copies")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = grouped.groupBy("root").agg(F.min(row).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = grouped.join(first, "root").where(row > F.col("first")).select("doc_id", "text_hash").distinct()
    repeated = grouped.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1").select("doc_id", "text_hash")
    text_hash = corpus.free_name(docs, "_text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))

    def among(rows: DataFrame, how: str, listed: DataFrame) -> DataFrame:
        listed = listed.toDF("_listed_id", "_listed_hash")
        return rows.join(listed, rows["doc_id"].eqNullSafe(listed["_listed_id"]) & (rows[text_hash] == listed["_listed_hash"]), how)

    left = among(hashed, "left_anti", copies)
    repeated = materialize(repeated, "repeated-documents")
    once = among(left, "left_anti", repeated)
    return once.unionByName(among(left, "left_semi", repeated).dropDuplicates(["doc_id", text_hash])).select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies for every document."""
    found = groups(corpus.read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
