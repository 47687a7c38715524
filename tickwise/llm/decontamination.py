"""Removing benchmark passages from training text.

The words of all benchmark items form one generalised suffix automaton.  A text's
words are streamed through it, which yields at every word the longest passage
ending there that some item holds.  Passages of at least ``window`` words, and
items shorter than that found whole, count as leaked.  They are cut from the text,
and a text that consists of them for the most part goes altogether.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import arrow, corpus

#: ASCII letters (lower-cased), digits and all characters beyond ASCII make words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: UTF-8 bytes of benchmark items whose automaton a task builds at once; a larger benchmark takes more passes.
BLOCK_BYTES = 2_000_000


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Passages:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)])
                 for name, text in items]
        for _, tokens in texts:
            state = 0
            for token in tokens:
                state = self._extend(state, token)
        self.owners: list[set[str]] = [set() for _ in self.next]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        self.shortest = window
        for name, tokens in texts:
            state = 0
            for token in tokens:
                state = up = self.next[state][token]
                while up > 0 and name not in self.owners[up]:
                    self.owners[up].add(name)
                    up = self.link[up]
            if 0 < len(tokens) < window:
                while self.length[self.link[state]] >= len(tokens):
                    state = self.link[state]
                self.whole.setdefault(state, []).append((len(tokens), name))
                self.shortest = min(self.shortest, len(tokens))

    def _extend(self, last: int, token: int) -> int:
        """Add one word after the state ``last`` and return the state of the longer text."""
        if token in self.next[last]:
            known = self.next[last][token]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, token, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][token]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, token, known)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, token: int, known: int) -> int:
        """Give the shorter texts of the state ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(token) == known:
            self.next[last][token] = copy
            last = self.link[last]
        return copy

    def stream(self, tokens: list[int], at: int, spans: list[list[int]], found: set[str]) -> None:
        """Add what ``tokens``, standing at word ``at`` of a text, share with the items to ``spans`` and ``found``."""
        state = length = 0

        def hit(size: int, end: int) -> None:
            while spans and spans[-1][0] >= end - size:
                spans.pop()
            if spans and spans[-1][1] >= end - size:
                spans[-1][1] = end
            else:
                spans.append([end - size, end])

        for end, token in enumerate(tokens, at + 1):
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token not in self.next[state]:
                continue
            state, length = self.next[state][token], length + 1
            if length >= self.window:
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                length = min(length, self.length[state])
                found |= self.owners[state]
                hit(self.window, end)
            if self.whole:
                up = state
                while up > 0:
                    for size, name in self.whole.get(up, ()):
                        if size <= length:
                            found.add(name)
                            hit(size, end)
                    up = self.link[up]

    def search(self, text: bytes) -> dict:
        """Word count, leaked word spans and the items they come from.

        Only runs of benchmark vocabulary, long enough to hold a passage, are streamed.
        """
        words = split_words(text)
        spans: list[list[int]] = []
        found: set[str] = set()
        tokens = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(tokens != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            self.stream(tokens[a:b].tolist(), a, spans, found)
        return {"n_words": len(words), "spans": spans, "items": sorted(found)}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items as (id, text), in blocks of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        text = (row[1] or "").encode()
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0] or "", text))
        size += len(text)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and that column's name.

    The column is a struct: ``n_words``, ``spans`` (first word and word after the last of each leaked
    passage, in order and apart from each other) and ``items``, the ids of the items found.  Null texts and
    null items have no words.  A benchmark beyond one block is searched for block by
    block, each in a pass over the texts of the one before; nothing is shuffled.
    """
    name = corpus.free_name(docs, "leaks")
    kind = "struct<n_words: bigint, spans: array<array<bigint>>, items: array<string>>"
    result = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])
    columns, passes, df = docs.columns, [], docs
    for block in _blocks(benchmark):
        passes.append(corpus.free_name(df, name))

        def make(block=block):
            passages = Passages(block, window)
            return lambda texts: [passages.search(t) for t in texts]

        df = arrow.with_result(df, "text", passes[-1], kind, result, make)
    if len(passes) == 1:
        return df, name
    spans = F.array_sort(F.flatten(F.array(*(F.col(p).spans for p in passes))))
    merged = F.aggregate(spans, F.expr("cast(array() as array<array<bigint>>)"), lambda acc, x: F.when(
        (F.size(acc) > 0) & (F.get(F.get(acc, F.size(acc) - 1), F.lit(1)) >= x[0]),
        F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(F.array(
            F.get(F.get(acc, F.size(acc) - 1), F.lit(0)),
            F.greatest(F.get(F.get(acc, F.size(acc) - 1), F.lit(1)), x[1]))))).otherwise(F.concat(acc, F.array(x))))
    items = F.sort_array(F.array_distinct(F.flatten(F.array(*(F.col(p)["items"] for p in passes)))))
    return df.select(*columns, F.struct(
        F.col(passes[0]).n_words.alias("n_words"), merged.alias("spans"), items.alias("items")).alias(name)), name


def cut(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` with leaked passages cut out, less the texts of which over ``max_share`` of the words leaked.

    Texts without a leak, null and empty ones included, stay as they are.
    """
    found, name = find_leaks(docs, benchmark, window)
    leaks = F.col(name)
    leaked = F.aggregate(leaks.spans, F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    left = found.where(leaked <= max_share * leaks.n_words)
    both, clean = corpus.free_name(left, "_both"), corpus.free_name(left, "clean")
    left = left.withColumn(both, F.when(F.size(leaks.spans) > 0, F.struct("text", leaks.spans.alias("spans"))))
    at = left.columns.index(both)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in left.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x and cut(x["text"].encode(), x["spans"]).decode() for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, clean])

    done = left.mapInArrow(run, f"{schema}, `{clean}` string")
    return corpus.refresh_length(done.withColumn("text", F.coalesce(clean, "text")).select(*docs.columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items."""
    found, name = find_leaks(corpus.read(spark, data_dir, "documents").select("doc_id", "text"),
                             corpus.read(spark, data_dir, "benchmark"))
    leaks = F.col(name)
    hit = F.aggregate(leaks.spans, F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return found.select(
        "doc_id", leaks.n_words.alias("n_words"), hit.alias("n_hit"), F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        leaks["items"].alias("items"), leaks.spans.alias("spans"))
