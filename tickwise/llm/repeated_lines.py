"""Removing lines that repeat an earlier line, exactly or but for one word.

A deletion neighbourhood finds lines one word apart: leaving out the changed or
extra word makes them equal.  Every line yields, as hashed keys, the results of
leaving out each of its words, and equal keys meet in a join.  One edit leaves
either the first or the last half of a line whole, so only lines that share a half
with another line yield keys at all, and only for words outside that half.  The
words of each pair found are compared before a line is dropped.

Only DataFrame functions are used, and texts are shuffled by doc_id alone.  What a
key's group holds is never gathered: its earliest line is found by an aggregate
that combines before the shuffle, and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import corpus
from tickwise.session import materialize

#: Lines of fewer words are compared by their characters: one word is a large part of them, and some scripts put no blanks between words.
MIN_WORDS = 5
#: Characters from which on such a line counts as a copy of an equal one, and of one that differs in a character.
MIN_CHARS, NEAR_CHARS = 15, 30
#: Words from which on a line's keys are made from its pairs of neighbouring words.
LONG = 1000


def _units(words: Column) -> Column:
    """What a line is compared by: its words, or the characters of a line with few; null if it is too short."""
    line = F.array_join(words, " ")
    return F.when(F.size(words) >= MIN_WORDS, words).when(F.char_length(line) >= MIN_CHARS, F.split(line, ""))


def _lines(docs: DataFrame) -> DataFrame:
    """Place, hash and length of every line long enough, with the hashes of its halves.

    An even line of n words has two kinds of half, n/2 and n/2 - 1 words, so that it
    shares one with lines of n - 1, n and n + 1 words.
    """
    w, n = F.col("words"), F.col("n")
    sizes = F.when(F.col("by_words") | (n >= NEAR_CHARS), F.array_distinct(
        F.array(F.floor(n / 2), F.floor((n - 1) / 2)).cast("array<int>"))).otherwise(F.array().cast("array<int>"))
    return (docs.select("doc_id", F.posexplode(F.transform(F.split("text", "\n"), corpus.words)).alias("pos", "words"))
            .select("doc_id", "pos", (F.size("words") >= MIN_WORDS).alias("by_words"), _units(w).alias("words"))
            .where("words is not null").withColumn("n", F.size("words"))
            .select("doc_id", "pos", "n", F.xxhash64("words").alias("hash"),
                    F.transform(sizes, lambda m: F.xxhash64(m, F.slice(w, F.lit(1), m))).alias("heads"),
                    F.transform(sizes, lambda m: F.xxhash64(F.lit("tail"), m, F.slice(w, n - m + 1, m))).alias("tails")))


def _sharing_a_half(first: DataFrame) -> DataFrame:
    """``doc_id``, ``pos`` and whether ``head`` or ``tail`` is shared, for lines that share a half with another."""
    halves = first.select("doc_id", "pos", F.explode(F.concat(
        F.transform("heads", lambda h: F.struct(h.alias("half"), F.lit(True).alias("head"))),
        F.transform("tails", lambda h: F.struct(h.alias("half"), F.lit(False).alias("head"))))).alias("x")).select(
            "doc_id", "pos", "x.half", "x.head")
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    return halves.join(shared, "half").groupBy("doc_id", "pos").agg(
        F.bool_or("head").alias("head"), F.bool_or(~F.col("head")).alias("tail"))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two different arrays of words are equal but for one changed, missing or extra word."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def rest(x: Column, y: Column) -> Column:
        return F.slice(x, differ + (F.size(x) >= F.size(y)).cast("int"), F.size(x))

    return (differ > 0) & (rest(a, b) == rest(b, a))


def _near_repeats(docs: DataFrame, first: DataFrame) -> DataFrame:
    """``doc_id`` and ``pos`` of the lines in ``first`` that are one word away from an earlier one.

    Lines that differ in one word share a key and the place of that word; a line with
    a word more than another has the other's whole key, which stands at place -1.
    The key of a line beyond ``LONG`` words is the exclusive or of the hashes of its
    neighbouring words, which changes in three places when a word goes, so that the
    work stays in proportion to its length.
    """
    wanted = _sharing_a_half(first).groupBy("doc_id").agg(F.collect_list(F.struct("pos", "head", "tail")).alias("wanted"))
    lines = materialize(
        docs.join(wanted, "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("x"))
        .select("doc_id", "x.pos", "x.head", "x.tail", corpus.words(F.get("lines", F.col("x.pos"))).alias("words"))
        .withColumn("words", _units(F.col("words"))), "lines")
    w, n = F.col("words"), F.size("words")

    def pair(i: Column, j: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, j))

    def less(i: Column) -> Column:
        pairs = F.col("pairs").bitwiseXOR(pair(i - 1, i)).bitwiseXOR(pair(i, i + 1)).bitwiseXOR(pair(i - 1, i + 1))
        return F.when(n > LONG, F.xxhash64(n - 1, pairs)).otherwise(
            F.xxhash64(n - 1, F.concat(F.slice(w, F.lit(1), i), F.slice(w, i + 2, n))))

    half = F.floor((n - 1) / 2).cast("int")
    begin, end = F.when(F.col("tail"), 0).otherwise(half), F.when(F.col("head"), n - 1).otherwise(n - 1 - half)
    pairs = F.when(n >= LONG, F.aggregate(
        F.transform(F.sequence(F.lit(0), n), lambda i: pair(i - 1, i)), F.lit(0).cast("bigint"), lambda x, y: x.bitwiseXOR(y)))
    whole = F.when(n >= LONG, F.xxhash64(n, "pairs")), F.when(n <= LONG, F.xxhash64(n, w))
    keys = materialize(lines.withColumn("pairs", pairs).select("doc_id", "pos", F.explode(F.concat(
        F.transform(F.array_compact(F.array(*whole)), lambda key: F.struct(F.lit(-1).alias("i"), key.alias("key"))),
        F.transform(F.sequence(begin, end), lambda i: F.struct(i.alias("i"), less(i).alias("key"))))).alias("x")
    ).select("doc_id", "pos", "x.i", "x.key"), "line-keys")

    me, place = F.struct("doc_id", "pos"), F.col("i")
    same_key = Window.partitionBy("key")
    earliest = keys.groupBy("key", "i").agg(F.min(me).alias("first")).select(
        "key", "i", F.when(place < 0, F.min(F.when(place >= 0, F.col("first"))).over(same_key)).otherwise(
            F.least("first", F.min(F.when(place < 0, F.col("first"))).over(same_key))).alias("other"))
    found = keys.join(earliest, ["key", "i"]).where(F.col("other") < me).select(
        "doc_id", "pos", F.col("other.doc_id").alias("doc_id_2"), F.col("other.pos").alias("pos_2")).distinct()
    theirs = lines.select(F.col("doc_id").alias("doc_id_2"), F.col("pos").alias("pos_2"), w.alias("words_2"))
    return (found.join(lines.select("doc_id", "pos", "words"), ["doc_id", "pos"]).join(theirs, ["doc_id_2", "pos_2"])
            .where(one_word_apart(F.col("words"), F.col("words_2"))).select("doc_id", "pos").distinct())


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``, the numbers (from 0) of a document's lines that repeat an earlier line.

    Lines end at line feeds and are compared by their words.  Earlier means a
    smaller doc_id, or the same document further up.  A line repeats another when
    all words are equal, or all but one, changed, missing or extra.  Lines of fewer
    than ``MIN_WORDS`` words must be equal from ``MIN_CHARS`` characters on, and may
    differ in one character from ``NEAR_CHARS`` on; shorter ones are left alone.
    Documents without doc_id or text take no part, and
    rows with the same doc_id count as one.  Documents without repeats are absent.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    lines = materialize(_lines(texts), "line-hashes")
    me = F.struct("doc_id", "pos")
    first = lines.groupBy("hash", "n").agg(
        F.min(me).alias("first"), F.any_value("heads").alias("heads"), F.any_value("tails").alias("tails"))
    copies = (lines.select("doc_id", "pos", "hash", "n").join(first.select("hash", "n", "first"), ["hash", "n"])
              .where(F.col("first") < me).select("doc_id", "pos"))
    near = _near_repeats(texts, first.select("first.doc_id", "first.pos", "heads", "tails"))
    return copies.unionByName(near).groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("repeats"))


def with_repeats(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column of each document's repeated lines (null: none), and that column's name."""
    name = corpus.free_name(docs, "repeats")
    return docs.join(find_repeats(docs).withColumnRenamed("repeats", name), "doc_id", "left"), name


def cut_repeats(found: DataFrame, repeats: str) -> DataFrame:
    """``found`` with the lines numbered in the column ``repeats`` taken out of ``text``."""
    lines = corpus.free_name(found, "_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeats)
    return found.withColumn(lines, F.when(F.col(repeats).isNotNull(), F.split("text", "\n"))).withColumn(
        "text", F.when(F.col(repeats).isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))).drop(lines)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that had nothing else."""
    found, name = with_repeats(docs)
    left = cut_repeats(found, name)
    left = left.where(F.col(name).isNull() | F.col("text").rlike("[^ \\t-\\r]"))
    return corpus.refresh_length(left.select(*docs.columns))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one, and the numbers of those lines."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    found, name = with_repeats(docs)
    return cut_repeats(found, name).select(
        "doc_id", F.coalesce(F.size(name), F.lit(0)).cast("long").alias("n_repeats"), name, "text")
