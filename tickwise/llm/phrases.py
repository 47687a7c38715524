"""Phrases whose words stand together more often than their parts would lead one to expect.

Each shard of documents gets an FM-index over word numbers: the Burrows-Wheeler columns
of its text read forwards and backwards.  A phrase is an interval in both, and the
column beside the interval lists what stands before or behind the phrase.  So words are
extended to the left, and the pairs found to the right, all intervals of a shard at
once, and counts of all shards are added up.  Orders are sorted only as deep as
phrases are long.

A phrase is no more frequent than its parts.  A first pass adds up words and pairs by
hash, a second those triples whose pairs may reach the frequency asked for.  Only the
last pass returns texts, and only of phrases that may reach it themselves.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import arrow, corpus
from tickwise.session import materialize

UNKNOWN = "und"
#: Bytes of text in one language that are indexed together.
SHARD = 1_500_000
#: Ends of pieces, which phrases do not cross, become line feeds; ASCII letters lower case; tabs blanks.
MARKS = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Bits of a sieve of frequent phrases (16 MB).  A fuller sieve lets more through, and results stay the same.
SIEVE_BITS = 27
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Parts into which hashes are dealt for counting, by bits above the 32 that are then left to tell them apart.
PARTS = 1024
#: Hashes that a task holds to add up equal ones before it hands them on.
HELD = 2_000_000
#: Parts of a language that are ranked apart first, so that its final ranking sees few rows of each.
HEATS = 64


class Shard:
    """Word numbers of texts in one language, with 0 between pieces, and the intervals of its words."""

    def __init__(self, texts: list[bytes], language: str):
        blob = b"\n".join(texts).translate(MARKS).replace(b"\n", b" \n ")
        coded = pc.split_pattern(pa.array([blob], pa.large_binary()), " ").flatten().dictionary_encode()
        blank, ends = (pc.equal(coded.dictionary, pa.scalar(x, pa.large_binary())).to_numpy(False) for x in (b"", b"\n"))
        is_word = ~(blank | ends)
        number = np.where(is_word, np.cumsum(is_word), np.where(blank, -1, 0))
        tokens = number[coded.indices.to_numpy()]
        self.tokens = np.concatenate([[0], tokens[tokens >= 0], [0]])
        self.words = pa.concat_arrays([pa.array([b""], pa.large_binary()), coded.dictionary.filter(pa.array(is_word))])
        seed = xxhash.xxh32_intdigest(language)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words.to_numpy(False)), np.uint64, len(self.words))
        self.counts = np.bincount(self.tokens, minlength=len(self.words))
        self.counts[0] = 0

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word extended to the left: first and second word of all pairs, and their counts.

        In the order of pairs by second and first word, which is that of the text read
        backwards, so that running sums of the counts are the pairs' intervals there.
        """
        order = np.argsort(self.tokens[1:], kind="stable") + 1
        left = self.tokens[order - 1]
        found, counts = np.unique(self.tokens[order] * len(self.words) + left, return_counts=True)
        return found % len(self.words), found // len(self.words), counts

    def triples(self, wanted: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs that are ``wanted`` extended to the right: number of the pair, third word, and count."""
        order = np.argsort(self.tokens[1:] * len(self.words) + self.tokens[:-1], kind="stable") + 1
        pair = np.repeat(np.arange(len(counts)), counts)
        inside = wanted[pair]
        right = self.tokens[np.minimum(order[inside] + 1, len(self.tokens) - 1)]
        found, times = np.unique(pair[inside] * len(self.words) + right, return_counts=True)
        return found // len(self.words), found % len(self.words), times

    def phrase_hashes(self, *words: np.ndarray) -> np.ndarray:
        """Hashes of phrases, given the numbers of their first words, second words and so on."""
        mixed = self.hashes[words[0]]
        for following in words[1:]:
            mixed = (mixed * MIX ^ self.hashes[following]) * MIX
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def extended(self, sieve: bytes) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Pairs that pass ``sieve``, and triples of which both pairs do: arrays of first words and so on, then of counts."""
        first, second, counts = self.pairs()
        wanted = (first > 0) & (second > 0)
        wanted[wanted] = _passes(sieve, self.phrase_hashes(first[wanted], second[wanted]))
        pair, third, times = self.triples(wanted, counts)
        kept = third > 0
        kept[kept] = _passes(sieve, self.phrase_hashes(second[pair[kept]], third[kept]))
        pair = pair[kept]
        return [first[wanted], second[wanted], counts[wanted]], [first[pair], second[pair], third[kept], times[kept]]


def _passes(sieve: bytes, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << SIEVE_BITS) - 1)
    return np.frombuffer(sieve, np.uint8)[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 != 0


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """Shards of rows (lang, text), each of about ``SHARD`` bytes of text in one language, or what a batch has left of it.

    The fewer shards a language is spread over, the fewer of them repeat its phrases.
    """
    for batch, texts in arrow.chunks(batches, 1, sys.maxsize):
        groups: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for language, text in zip(batch.column(0).to_pylist(), texts):
            groups.setdefault(language, []).append(text)
            sizes[language] += len(text)
            if sizes[language] >= SHARD:
                yield language, Shard(groups.pop(language), language)
                del sizes[language]
                pa.default_memory_pool().release_unused()
        for language, members in groups.items():
            yield language, Shard(members, language)
        pa.default_memory_pool().release_unused()


def _words_and_pairs(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of all words and pairs."""
    first, second, counts = shard.pairs()
    real = (first > 0) & (second > 0)
    return (np.concatenate([shard.hashes[1:], shard.phrase_hashes(first[real], second[real])]),
            np.concatenate([shard.counts[1:], counts[real]]))


def _hashed(batches: Iterator[pa.RecordBatch], least: int,
            phrases: Callable[[Shard], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Hashes of the ``phrases`` of each shard, in one list for each part and count.

    Counts from ``least`` on are as good as ``least``, so the lists are few and long, and
    a hash takes little more than four bytes in the shuffle.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def lists() -> pa.RecordBatch:
        hashes, where = np.unique(np.concatenate([h for h, _ in held]) % np.uint64(PARTS << 32), return_inverse=True)
        counts = np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)
        row = (hashes >> np.uint64(32)).astype(np.int64) * (least + 1) + np.minimum(counts, least)
        order = np.argsort(row, kind="stable")
        rows, starts = np.unique(row[order], return_index=True)
        alike = pa.ListArray.from_arrays(
            pa.array(np.append(starts, len(order)), pa.int32()), pa.array(hashes[order].astype(np.uint32).view(np.int32)))
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(rows // (least + 1), pa.int32()), pa.array(rows % (least + 1)), alike], ["part", "n", "hashes"])

    for _, shard in _shards(batches):
        held.append(phrases(shard))
        if sum(len(n) for _, n in held) >= HELD:
            yield lists()
    if held:
        yield lists()


def _sieve(texts: DataFrame, least: int, phrases: Callable[[Shard], tuple[np.ndarray, np.ndarray]]) -> bytes:
    """One bit for each hash of ``phrases`` that occurs ``least`` times or more; others may share it.

    Lists are dealt out by part, and the hashes in them counted where they arrive.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = F.col("hash").bitwiseAND((1 << SIEVE_BITS) - 1)
    rows = (texts.mapInArrow(lambda batches: _hashed(batches, least, phrases), "part int, n bigint, hashes array<int>")
            .repartition(tasks, "part").select("part", "n", F.explode("hashes").alias("hash"))
            .groupBy("part", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.shiftright(bits, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, hash & 63)")).alias("bits"))
            .toArrow())
    sieve = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    sieve[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return sieve.astype("<i8").tobytes()


def count_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (1 to 3) and ``n`` of all phrases that occur ``least`` times or more in a language.

    A row with no words holds the number of all words of its language.  Words are
    separated by blanks and tabs, and phrases end at punctuation and line ends.  Null
    texts are empty, and a null ``lang`` is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(_sieve(texts, least, _words_and_pairs))

    def triples(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        *words, times = shard.extended(frequent.value)[1]
        return shard.phrase_hashes(*words), times

    frequent_triples = context.broadcast(_sieve(texts, least, triples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, shard in _shards(batches):
            single = np.flatnonzero(_passes(frequent.value, shard.hashes) & (shard.counts > 0))
            (*pairs, counts), (*triple, times) = shard.extended(frequent.value)
            kept = _passes(frequent_triples.value, shard.phrase_hashes(*triple))
            phrases = [[single], pairs, [w[kept] for w in triple]]
            texts = [reduce(lambda a, b: pc.binary_join_element_wise(a, b, pa.scalar(b" ", pa.large_binary())),
                            [shard.words.take(pa.array(w)) for w in words]) for words in phrases]
            sizes = [len(t) for t in texts]
            text = pa.concat_arrays([pa.array([b""], pa.large_binary()), *texts]).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(text)), text, pa.array(np.repeat(np.arange(4, dtype=np.int32), [1, *sizes])),
                 pa.array(np.concatenate([[shard.counts.sum()], shard.counts[single], counts, times[kept]]))],
                ["lang", "phrase", "words", "n"])

    return (texts.mapInArrow(run, "lang string, phrase string, words int, n bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, least: int = 10, part_of: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of two or three words in each language whose words belong together most.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, its frequency ``a``, ``l`` and ``r`` of the parts before
    and behind the cut that explains it best, the language's words ``n``, and ``score``,
    1,000,000 x a x a / (l x r), rounded down.  A phrase of which ``part_of`` percent or more
    of the occurrences lie in one longer phrase is left out for it.
    """
    counts = materialize(count_phrases(docs, least), "phrases")
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words")
    parts = phrases.where("words = 3").select("lang", "a", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    longer = parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < part_of * F.col("a"))))
    cuts = left.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    for part, words, name in (("before", "k", "l"), ("behind", "k - words", "r")):
        sizes = counts.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
        cuts = cuts.withColumn(part, F.expr(f"substring_index(phrase, ' ', {words})")).join(sizes, ["lang", part]).drop(part)
    score = F.expr("(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
                   " div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    first = scored
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(HEATS))], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        first = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sizes = counts.where("words = 0").select("lang", "n")
    return first.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that belong together most."""
    return collocations(corpus.read(spark, data_dir, "documents"))
