"""Finding credentials in texts.

One Aho-Corasick pass over the text finds the words that credentials start with or
stand behind, and regular expressions are tried at those places only.  Tokens that
carry a checksum are reported when it is right, whatever stands around them.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import arrow, corpus

#: Kinds of span, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "checked"]
#: What each keyword, in lower case, may be the start of.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked",
    "npm_": "checked",
}
SHAPES = {
    "assign": re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
    "access": re.compile(rb"(AKIA[A-Z0-9]+)"),
    "checked": re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
#: Fewest characters of the part in brackets.
LEAST = {"assign": 6, "access": 20, "checked": 36}
HEX_LEAST = 24
HEX_MARKS = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def right_checksum(body: bytes) -> bool:
    """Whether the last six of 36 characters are the CRC-32 of the first thirty in base 62."""
    value, digits = zlib.crc32(body[:-6]), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.encode() == body[-6:]


def keyword_search() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def search(text: bytes, keywords: ahocorasick.Automaton) -> list[dict]:
    """Spans of one UTF-8 text in code points, by start and kind.

    Matches of one kind do not overlap, the leftmost counts, and one that turns out
    too short still covers its characters.
    """
    found, free = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in keywords.iter(text.lower().decode("latin-1")))
    for start, kind in hits:
        if start >= free[kind] and (match := SHAPES[kind].match(text, start)):
            free[kind] = match.end()
            if len(match[1]) >= LEAST[kind] and (kind != "checked" or right_checksum(match[1])):
                found.append((start, KINDS.index(kind), match.end()))
    marks = text.translate(HEX_MARKS)
    start = marks.find(b"0" * HEX_LEAST)
    while start >= 0:
        end = marks.find(b" ", start)
        end = len(text) if end < 0 else end
        found.append((start, KINDS.index("hex"), end))
        start = marks.find(b"0" * HEX_LEAST, end)
    found.sort()
    starts, ends = (arrow.code_points(text, [x[i] for x in found]) for i in (0, 2))
    return [{"kind": KINDS[k], "start": start, "end": end} for (_, k, _), start, end in zip(found, starts, ends)]


def find_secrets(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column of spans (kind, start, end in code points), and that column's name.

    Null and empty texts have none.  Other columns stay as they are.
    """
    name = corpus.free_name(docs, "secrets")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make():
        keywords = keyword_search()
        return lambda texts: [search(t, keywords) for t in texts]

    return arrow.with_result(docs, "text", name, "array<struct<kind: string, start: bigint, end: bigint>>",
                             pa.list_(span), make), name


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: how many of each kind, and where."""
    found, name = find_secrets(corpus.read(spark, data_dir, "documents").select("doc_id", "text"))
    return corpus.span_report(found, name, KINDS[:3])
