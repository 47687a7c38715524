"""Finding license texts and notices in documents.

The templates' word windows are winnowed: of every few neighbouring windows the one
with the smallest hash enters an inverted index (of short notices, all).  A document's windows are looked up
there, and where several lie about as far apart as in a template, a banded alignment
of the template with that part of the document tells how much of it is there and
where.  Changed holders, dates and lost words cost coverage, not the match, but the
license's own name and version must be there.  Of templates that name a license at
the same place, the one with most words found counts.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from importlib import resources
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import arrow, corpus

#: Words in a window, and neighbouring windows of which one is indexed.
WINDOW, NEIGHBOURS = 3, 3
#: Words by which a copy may shift against its template.
BAND = 12
#: Share of a template's words that must be found, and of a notice's, whose name must be whole and follow "under".
COVERAGE, NOTICE_COVERAGE = 0.8, 0.6
#: Templates of at most so many words are notices: what follows "under" is the license's name.
NOTICE = 20
#: Words that may be missing or added in a name.
FILLERS = (b"a", b"the", b"license", b"licence", b"version", b"v")
#: What names the license or its version in longer templates.
NAMED = re.compile(rb"gnu (?:\w+ )?general public|(?<=version )\d+(?: \d+)?|(?<= v )\d+(?: \d+)?")
#: ASCII letters (lower-cased), digits and all characters beyond ASCII make words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def templates() -> dict[str, str]:
    """Names and texts of the known licenses and notices."""
    return json.loads(resources.files(__package__).joinpath("license_templates.json").read_text("utf-8"))


def align(template: list[int], words: list[int], band: int) -> tuple[int, int, int]:
    """How many template words stand in ``words`` in order, and where the first and the last of them are.

    Word ``i`` of the template may stand at places ``i`` to ``i`` + 2 x ``band``.  Of
    equally good alignments the one that starts last and ends first counts.
    """
    above = [(0, 0, 0)] * (2 * band + 2)
    for i, token in enumerate(template):
        row, best = [], (0, 0, 0)
        for k in range(2 * band + 1):
            best, at = max(best, above[k + 1]), i + k
            if at < len(words) and words[at] == token:
                found, first, _ = above[k]
                best = max(best, (found + 1, first if found else at, -at))
            row.append(best)
        above = [*row, (0, 0, 0)]
    found, first, last = max(above)
    return found, first, -last


class Index:
    """An inverted index of the templates' winnowed word windows."""

    def __init__(self, texts: dict[str, str]):
        self.vocabulary: dict[bytes, int] = {}
        self.texts = {name: [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in self.split(text.encode())]
                      for name, text in texts.items()}
        self.base = len(self.vocabulary) + 1
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        self.least: dict[str, int] = {}
        self.fillers = {self.vocabulary[w] for w in FILLERS if w in self.vocabulary}
        self.names = {name: self.named(self.split(text.encode())) for name, text in texts.items()}
        for name, tokens in self.texts.items():
            windows = self.windows(np.array(tokens, np.int64)).tolist()
            order = [zlib.crc32(str(w).encode()) for w in windows]
            near = NEIGHBOURS if len(order) > 4 * NEIGHBOURS else 1
            chosen = {min(range(k, k + near), key=order.__getitem__) for k in range(len(order) - near + 1)}
            if self.is_notice(name):
                telling = set(self.names[name][0])
                chosen = {k for k in chosen if telling & set(tokens[k:k + WINDOW])}
            for at in chosen:
                self.places[windows[at]].append((name, at))
            self.least[name] = max(1, len(chosen) // 10)
        self.keys = np.array(sorted(self.places), np.int64)

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        return text.translate(WORD_BYTES).split()

    def named(self, words: list[bytes]) -> list[list[int]]:
        """The phrases of a template that tell it from others, without fillers."""
        if len(words) <= NOTICE and b"under" in words:
            phrases = [words[words.index(b"under") + 1:]]
        else:
            phrases = [m.split() for m in NAMED.findall(b" ".join(words))]
        return [[t for w in phrase if (t := self.vocabulary[w]) not in self.fillers] for phrase in phrases]

    def is_notice(self, name: str) -> bool:
        return len(self.texts[name]) <= NOTICE and len(self.names[name]) == 1

    def name_place(self, name: str, part: list[int]) -> tuple[int, int] | None:
        """Where a notice's name stands in ``part`` (longer templates: all of it); None if a name is not there."""
        places = [k for k, t in enumerate(part) if t not in self.fillers]
        kept, span = [part[k] for k in places], (0, len(part))
        for phrase in self.names[name]:
            at = next((k for k in range(len(kept) - len(phrase) + 1) if kept[k:k + len(phrase)] == phrase), None)
            if at is None:
                return None
            if self.is_notice(name):
                span = places[at], places[at + len(phrase) - 1] + 1
                if self.vocabulary[b"under"] not in part[:span[0]]:
                    return None
        return span

    def windows(self, tokens: np.ndarray) -> np.ndarray:
        """One number for each window of words; windows with a word that no template has give none of the index."""
        n = max(0, len(tokens) - WINDOW + 1)
        out, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(WINDOW):
            out = out * self.base + tokens[k:k + n]
            known &= tokens[k:k + n] > 0
        return np.where(known, out, -1)

    def search(self, text: bytes) -> list[dict]:
        """Templates found in one text with coverage and place in code points; one for each place that names a license."""
        words = self.split(text)
        tokens = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        windows = self.windows(tokens)
        shifts = defaultdict(list)
        for at in np.flatnonzero(np.isin(windows, self.keys)).tolist():
            for name, place in self.places[int(windows[at])]:
                shifts[name].append(at - place)
        found = []
        for name, near in shifts.items():
            near.sort()
            template, start = self.texts[name], 0
            for end in range(1, len(near) + 1):
                if end < len(near) and near[end] - near[start] <= BAND:
                    continue
                if end - start >= self.least[name]:
                    begin = near[start] - BAND // 2
                    part = [0] * -begin + tokens[max(0, begin):max(0, begin + len(template) + 2 * BAND)].tolist()
                    n, first, last = align(template, part, BAND)
                    least = NOTICE_COVERAGE if self.is_notice(name) else COVERAGE
                    if n >= least * len(template) and (named := self.name_place(name, part[first:last + 1])):
                        found.append((-n, -n / len(template), begin + first, begin + last + 1, name, *(begin + first + k for k in named)))
                start = end
        if not found:
            return []
        places = [m.span() for m in WORD.finditer(text)]
        best: list[tuple] = []
        taken: list[tuple[int, int]] = []
        for x in sorted(found):
            at = bisect_left(taken, x[5:7])
            if (at == 0 or taken[at - 1][1] <= x[5]) and (at == len(taken) or taken[at][0] >= x[6]):
                taken.insert(at, x[5:7])
                best.append(x)
        best.sort(key=lambda x: x[2:4])
        starts = arrow.code_points(text, [places[x[2]][0] for x in best])
        ends = arrow.code_points(text, [places[x[3] - 1][1] for x in best])
        return [{"license": x[4], "coverage": -x[1], "start": start, "end": end} for x, start, end in zip(best, starts, ends)]


def find_licenses(docs: DataFrame, texts: dict[str, str] | None = None) -> tuple[DataFrame, str]:
    """``docs`` with a column of license matches, and that column's name.

    Each match has the template's name (``texts``: name to text; default: the known
    ones), the share of its words found, and where they stand in code points.  Null
    and empty texts have none.
    """
    name, texts = corpus.free_name(docs, "licenses"), texts or templates()
    match = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    return arrow.with_result(docs, "text", name, "array<struct<license: string, coverage: double, start: bigint, end: bigint>>",
                             pa.list_(match), lambda: (lambda index: lambda found: [index.search(t) for t in found])(Index(texts))), name


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license text or notice found in a document, with its coverage and place."""
    found, name = find_licenses(corpus.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode(name).alias("match")).select("doc_id", "match.*")
