"""Ranked search over documents: the best of them for each of many queries.

The inverted index is a table with a row for each term of each block of documents: which
of them hold it, and its impact on their scores.  The rows of the corpus's most frequent
terms also keep a list of joint impacts, the highest that the term reaches together
with each other frequent one.  Search joins the queries' terms to the index and runs
MaxScore in each block: terms are taken in order of what they can add, and once the rest
together cannot lift a document among the best, only documents met so far are looked up
in it.  The rest is made up of frequent terms, whose maxima seldom fall on one document;
the joint impacts know that, and end the long lists earlier than the sum of the terms'
own maxima would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import arrow, corpus
from tickwise.llm.decontamination import WORD_BYTES, split_words
from tickwise.session import materialize

#: Most frequent terms of the corpus for whose pairs joint impacts are kept.
FREQUENT = 64
#: Queries that a task works on at once.
TOGETHER = 500
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
POSTINGS = "block bigint, term string, places array<int>, impacts array<bigint>, highest bigint, number int, joint array<bigint>"


@dataclass(frozen=True)
class Index:
    """Terms of each block of documents, the documents of each block, document counts of terms, and the corpus's size."""

    postings: DataFrame
    blocks: DataFrame
    terms: DataFrame
    documents: int


def _weight(documents: int, holding: Column) -> Column:
    return F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * holding + 1)))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def extent(docs: DataFrame) -> tuple[int, int]:
    """How many texts have terms, and how many terms they have together."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in arrow.chunks(batches, 0):
            lengths = [len(split_words(t)) for t in texts]
            yield pa.RecordBatch.from_pydict({"documents": [sum(n > 0 for n in lengths)], "length": [sum(lengths)]})

    sums = docs.select("text").mapInArrow(read, "documents bigint, length bigint").agg(F.sum("documents"), F.sum("length")).first()
    return sums[0] or 0, sums[1] or 0


def occurrences(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of texts in terms, their distinct terms, and how many texts hold each: which, and how often."""
    lists = pc.split_pattern(pa.array([t.translate(WORD_BYTES) for t in texts], pa.binary()), " ")
    coded = lists.flatten().dictionary_encode()
    terms, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    place = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    full = pc.binary_length(terms).to_numpy() > 0
    codes, place = codes[full[codes]], place[full[codes]]
    both, times = np.unique(codes * len(texts) + place, return_counts=True)
    holding = np.bincount(both // len(texts), minlength=len(terms))
    return (np.bincount(place, minlength=len(texts)), terms.filter(pa.array(full)).cast(pa.string()), holding[full],
            both % len(texts), times)


def pair_up(postings: pa.Table, weights: dict[str, int]) -> pa.Table:
    """One block's rows of frequent terms with the highest joint impact of each two, weighted, alone or together."""
    number = {term: k for k, term in enumerate(weights)}
    rows = [number[t] for t in postings["term"].to_pylist()]
    places = [x.values.to_numpy() for x in postings["places"]]
    table = np.zeros((len(weights), 1 + max(int(p[-1]) for p in places)), np.int64)
    for k, place, impacts in zip(rows, places, postings["impacts"]):
        table[k, place] = weights[[*weights][k]] * impacts.values.to_numpy()
    joint = [(table + table[k]).max(axis=1) for k in rows]
    return postings.append_column("number", pa.array(rows, pa.int32())).append_column("joint", pa.array(joint, pa.list_(pa.int64())))


def build_index(docs: DataFrame) -> Index:
    """An index of all rows of ``docs`` by the terms of ``text``, written to the session's shared folder.

    Terms are runs of ASCII letters (in lower case), digits and characters beyond
    ASCII.  Null and empty texts have none and are never found.  Equal rows are
    documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    documents, length = extent(docs)
    names = ["block", "term", "places", "impacts", "highest", "holding", "doc_ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch, texts in arrow.chunks(batches, 1):
            order = pc.sort_indices(batch.column(0))
            lengths, terms, holding, places, times = occurrences([texts[i] for i in order.to_pylist()])
            impacts = 10**9 * times // (1000 * times + 12 * (75 + 25 * lengths[places] * documents // max(length, 1)))
            highest = np.maximum.reduceat(impacts, np.cumsum(holding) - holding) if len(terms) else impacts
            doc_ids = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), batch.column(0).take(order))
            lists = [_lists(places.astype(np.int32), holding), _lists(impacts, holding)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(terms), pa.int64()), terms, *lists, pa.array(highest), pa.array(holding), pa.nulls(len(terms), doc_ids.type)],
                names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([None], pa.string()), *(pa.nulls(1, x.type) for x in lists),
                 pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), doc_ids], names)
            block += 1

    written = materialize(docs.select("doc_id", "text").mapInArrow(read, (
        "block bigint, term string, places array<int>, impacts array<bigint>, highest bigint, "
        f"holding bigint, doc_ids array<{kind}>")), "postings")
    rated = written.where("term is not null").drop("holding", "doc_ids")
    terms = materialize(written.where("term is not null").groupBy("term").agg(F.sum("holding").alias("holding")), "terms")
    weights = {r[0]: r[1] for r in terms.orderBy(F.desc("holding"), "term").limit(FREQUENT)
               .select("term", _weight(documents, F.col("holding"))).collect()}

    common = F.col("term").isin(*weights)
    pairs = materialize(rated.where(common).groupBy("block").applyInArrow(lambda rows: pair_up(rows, weights), POSTINGS), "pairs")
    postings = rated.where(~common).withColumns({"number": F.lit(None).cast("int"), "joint": F.lit(None).cast("array<bigint>")})
    return Index(postings.unionByName(pairs), written.where("term is null").select("block", "doc_ids"), terms, documents)


class Postings:
    """The rows of one block that some queries ask for."""

    def __init__(self, rows: pa.Table):
        places, impacts, joint = (rows[c].combine_chunks() for c in ("places", "impacts", "joint"))
        self.ends = np.cumsum(places.value_lengths().to_numpy())
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.places, self.impacts, self.highest = places.flatten().to_numpy(), impacts.flatten().to_numpy(), rows["highest"].to_numpy()
        self.size = int(self.places.max()) + 1
        self.number = rows["number"].to_pylist()
        self.joint = {k: joint[row].values for row, k in enumerate(self.number) if k is not None}

    def bounds(self, rows: list[int], weights: list[int], times: list[int]) -> list[int]:
        """What the terms from each place on can add to a score at most, alone or in neighbouring pairs."""
        rest = [0] * (len(rows) + 1)
        for i in reversed(range(len(rows))):
            rest[i] = rest[i + 1] + weights[i] * times[i] * int(self.highest[rows[i]])
            if i + 1 < len(rows):
                a, b = (self.number[r] for r in rows[i:i + 2])
                if a is not None and b is not None:
                    rest[i] = min(rest[i], rest[i + 2] + max(times[i:i + 2]) * self.joint[a][b].as_py())
        return rest

    def best(self, rows: np.ndarray, weights: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, highest first, equal ones in order of place."""
        order = np.argsort(-weights * times * self.highest[rows], kind="stable")
        rows, weights, times = (x[order].tolist() for x in (rows, weights, times))
        rest = self.bounds(rows, weights, times)
        scores, met, floor = np.zeros(self.size, np.int64), None, 1
        for i, (row, weight, n) in enumerate(zip(rows, weights, times)):
            places, impacts = (x[self.starts[row]:self.ends[row]] for x in (self.places, self.impacts))
            if met is None and rest[i] < floor:
                met = np.flatnonzero(scores)
            if met is None:
                scores[places] += weight * n * impacts
                if self.size > k:
                    floor = max(floor, int(np.partition(scores, -k)[-k]))
                continue
            met = met[scores[met] + rest[i] >= floor]
            at = np.minimum(np.searchsorted(places, met), len(places) - 1)
            same = places[at] == met
            scores[met[same]] += weight * n * impacts[at[same]]
        met = np.flatnonzero(scores >= floor) if met is None else met[scores[met] >= floor]
        met = met[np.lexsort((met, -scores[met]))][:k]
        return met, scores[met]


def _queries(items: DataFrame, index: Index) -> DataFrame:
    """Terms of the queries with the items that ask for them, in parts of about ``TOGETHER`` items."""
    runs = F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = (items.select("item_id", "text").distinct().select("item_id", F.explode(runs).alias("term")).where("term != ''")
             .groupBy("item_id", "term").agg(F.count("*").alias("times")))
    parts = items.count() // TOGETHER + 1
    return materialize(terms.join(index.terms, "term").groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"), "term").agg(
        F.collect_list(F.struct("item_id", _weight(index.documents, F.col("holding")).alias("weight"), "times")).alias("asked")), "queries")


def search(index: Index, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item's ``text``.

    Equal scores rank by doc_id, a null one last.  Only scores above 0 count, so items
    without known terms, null and empty ones among them, are absent.  Repeated items
    count once; different texts under one item_id are one query.
    """
    def best(rows: pa.Table) -> pa.Table:
        postings, asked = Postings(rows), rows["asked"].combine_chunks()
        row = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
        asked = asked.flatten()
        ids = asked.field("item_id").dictionary_encode("encode")
        weights, times = (asked.field(f).to_numpy() for f in ("weight", "times"))
        order = np.argsort(ids.indices.to_numpy(), kind="stable")
        ends = np.cumsum(np.bincount(ids.indices.to_numpy()))
        found = [postings.best(row[part], weights[part], times[part], k) for part in np.split(order, ends[:-1])]
        item = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
        return pa.table({"item_id": ids.dictionary.take(pa.array(item)), "block": pa.array([rows["block"][0].as_py()] * len(item), pa.int64()),
                         "place": np.concatenate([at for at, _ in found]).astype(np.int32), "score": np.concatenate([x for _, x in found])})

    kind = items.schema["item_id"].dataType.simpleString()
    found = (index.postings.join(_queries(items, index), "term").groupBy("block", "part")
             .applyInArrow(best, f"item_id {kind}, block bigint, place int, score bigint"))
    scores = Window.partitionBy("item_id").orderBy(F.desc("score"))
    found = found.withColumn("rank", F.rank().over(scores)).where(F.col("rank") <= k).drop("rank")
    named = found.join(index.blocks, "block").select("item_id", "score", F.get("doc_ids", F.col("place")).alias("doc_id"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(corpus.read(spark, data_dir, "documents")), corpus.read(spark, data_dir, "benchmark"))
