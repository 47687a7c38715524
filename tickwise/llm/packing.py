"""Packing tokenized documents into as few training sequences as possible.

Best-fit decreasing: pieces go longest first, each into the open sequence with the
least room that still takes it.  That choice depends on lengths alone, so it is
made for all pieces of one length at once, on the count of pieces per length and
the count of open sequences per room left, and a segment tree over the possible
rooms finds the tightest.  The plan's size is bounded by the sequence length, not by
the corpus, and every piece then looks up its place from its length and its rank
among the pieces of that length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import arrow, corpus
from tickwise.session import materialize

SEQUENCE = 2048
#: The id that ends each document.
END = 0
#: Words whose ids a task remembers.
REMEMBERED = 500_000


class WordIds:
    """Token ids of texts under a vocabulary that never joins letters across white space.

    Each distinct word is encoded once and then looked up.  The vocabulary's special
    tokens are words of their own wherever they stand.  Words of ASCII and
    Western European letters, nearly all of them, are merged by ``tiktoken`` from
    the vocabulary's own ranks, with a zero byte for the end of a word; all other
    words go through the tokenizer itself.
    """

    LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = {t.content.encode(): t_id for t_id, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = re.compile(b"|".join(map(re.escape, self.special)) or b"(?!)")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            bare = token.removesuffix("</w>")
            ranks[bytes(letters[c] for c in bare) + b"\0" * (bare != token)] = rank
        self.merger = tiktoken.Encoding("words", pat_str="\n|[^\0\n]+\0", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        texts = [w.decode() for w in words]
        latin = [bool(self.LATIN.fullmatch(t)) for t in texts]
        lines = "\n".join(t for t, simple in zip(texts, latin) if simple).lower() + "\n"
        ids = self.merger.encode_to_numpy(self.PARTS.sub("\\g<0>\0", lines)).astype("<u4")
        ends = (np.flatnonzero(ids == self.line_end) * 4).tolist()
        data, start = ids.tobytes(), 0
        for word, end in zip((w for w, simple in zip(words, latin) if simple), ends):
            self.known[word] = data[start:end]
            start = end + 4
        for word, text, simple in zip(words, texts, latin):
            if word in self.special:
                self.known[word] = self.special[word].to_bytes(4, "little")
            elif not simple:
                self.known[word] = np.array(
                    self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, each as an unsigned little-endian 32-bit number."""
        split = [self.marks.sub(b" \\g<0> ", t).split() if b"<|" in t else t.split() for t in texts]
        words = [w for text in split for w in text]
        ids = [*map(self.known.get, words)]
        missing = [i for i, x in enumerate(ids) if x is None]
        if missing:
            self._learn([*{words[i] for i in missing}])
            for i in missing:
                ids[i] = self.known[words[i]]
        out, at = [], 0
        for text in split:
            out.append(b"".join(ids[at:at + len(text)]))
            at += len(text)
        return out


def pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE) -> DataFrame:
    """The documents' token ids in pieces of at most ``size``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), and ``part`` and ``nth``: the piece is number
    ``nth`` of its length within task ``part``.  Write the result before using these
    two.  A null or empty text is the end id alone.  ``vocabulary`` is the tokenizer's
    JSON file as text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = END.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordIds(shared.value), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch, texts in arrow.chunks(batches, 1):
            rows, number, start, length, nth, ids = [], [], [], [], [], []
            for row, tokens in enumerate(encoder.encode(texts)):
                tokens += end
                for k, at in enumerate(range(0, len(tokens), 4 * size)):
                    ids.append(tokens[at:at + 4 * size])
                    n = len(ids[-1]) // 4
                    rows.append(row)
                    number.append(k)
                    start.append(at // 4)
                    length.append(n)
                    nth.append(seen[n])
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), pa.array(nth, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, part int, nth bigint")


class Rooms:
    """A segment tree over the rooms 0 to ``size``: which is the least of at least some length with an open sequence?"""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, filled: bool) -> None:
        at = room + self.leaves
        self.open[at] = filled
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        at = length + self.leaves
        while not self.open[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Returns runs (length, rank, sequence, each, offset): from ``rank`` on, pieces of
    that length fill sequences from ``sequence`` on, ``each`` in a row per sequence,
    from ``offset`` in it.
    """
    rooms, tree = {size: []}, Rooms(size)
    runs, made = [], 0

    def put(room: int, first: int, n: int) -> None:
        if n:
            rooms.setdefault(room, []).append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = size, made, -(-left // (size // length))
                made += n
            else:
                first, n = rooms[room].pop()
                tree.set(room, bool(rooms[room]))
            each = room // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, first, each, size - room))
                put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:
                runs.append((length, rank, first + full, left, size - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, n - full)
    return runs


def place(cut: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``cut``, a written table of pieces, with ``sequence_id`` and ``offset`` in place of ``part`` and ``nth``."""
    counts = materialize(cut.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    totals = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    lengths, ranks, firsts, each, offsets = np.array(plan(totals, size), np.int64).reshape(-1, 5).T
    span = max(totals.values(), default=0) + 1
    keys = lengths * span + ranks
    order = np.argsort(keys)
    keys, ranks, firsts, each, offsets = (x[order] for x in (keys, ranks, firsts, each, offsets))
    ranked = cut.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    ranked = ranked.select(*(c for c in cut.columns if c not in ("part", "nth")), (F.col("before") + F.col("nth")).alias("rank"))
    columns = ranked.columns[:-1]
    at = columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, len(columns)))
            k = np.searchsorted(keys, length * span + rank, "right") - 1
            nth = rank - ranks[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(firsts[k] + nth // each[k]), pa.array(offsets[k] + nth % each[k] * length)],
                [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema[:-1])
    return ranked.mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and the joined ``ids`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda acc, x: F.concat(acc, x["ids"])).alias("ids"))


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file ``word_bpe_49k.json`` of ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids instead of the ids."""
    cut = pieces(docs, vocabulary, size)
    return place(materialize(cut.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth"), "pieces"), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return pack(corpus.read(spark, data_dir, "documents"), read_vocabulary())
