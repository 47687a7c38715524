"""The language of each text: its family first, then the language within it.

Languages of one family share many letter sequences, so one decision among all
languages is hardest where it matters most.  Here linear support vector machines
first settle the family, one for each two families, and then only machines that were
trained on two languages of that family decide between those.  They see how often
each sequence of three bytes occurs in a text, and learn from a bounded sample of the
documents whose language is known.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import arrow, corpus
from tickwise.session import materialize

#: Language codes by family.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms tl",
}
UNKNOWN = "und"
#: About so many documents of each language are learned from.
SAMPLE = 1500
#: Tasks that each step of training takes; the sample is small, and there are many steps.
TASKS = 4
#: Bits of a byte sequence's number, and bytes of a text that are counted at once.
BITS, SLICE = 14, 1_000_000
#: ASCII letters in lower case, other ASCII characters as blanks; the rest as it is.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def family(language: str) -> str:
    """The family of a language code, which may name a region as well (``pt-BR``)."""
    code = language.replace("_", "-").split("-")[0].lower()
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def sequences(text: bytes) -> np.ndarray:
    """How often each (hashed) sequence of three bytes occurs in the words of a text, as shares."""
    words = b" " + b" ".join(text.translate(LETTERS).split()) + b" "
    counts = np.zeros(1 << BITS)
    for start in range(0, len(words) - 2, SLICE):
        b = np.frombuffer(words[start:start + SLICE + 2], np.uint8).astype(np.uint32)
        codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        counts += np.bincount(codes, minlength=1 << BITS)
    return counts / max(counts.sum(), 1)


def has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode()))


@F.udf(VectorUDT())
def _vector(text: str) -> SparseVector:
    shares = sequences(text.encode())
    at = np.flatnonzero(shares)
    return Vectors.sparse(len(shares), at, shares[at])


class Duels:
    """Classes told apart by one linear machine for each two of them."""

    def __init__(self, rows: DataFrame, name: Column, classes: list[str]):
        self.classes, self.pairs = classes, [*combinations(range(len(classes)), 2)]
        self.weights, self.bias = np.zeros((len(self.pairs), 1 << BITS)), np.zeros(len(self.pairs))
        for k, (i, j) in enumerate(self.pairs):
            two = rows.where(name.isin(classes[i], classes[j])).select("features", (name == classes[i]).cast("double").alias("label"))
            model = LinearSVC(maxIter=20, tol=1e-3, regParam=0.01).fit(two)
            self.weights[k], self.bias[k] = model.coefficients.toArray(), model.intercept

    def winner(self, shares: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels, and how clearly, from 0 to 1."""
        if not self.pairs:
            return self.classes[0], 1.0
        first = 1 / (1 + np.exp(-2 * (self.weights @ shares + self.bias)))
        won, sure = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (i, j), p in zip(self.pairs, first):
            won[i if p >= 0.5 else j] += 1
            sure[i] += p
            sure[j] += 1 - p
        best = int(np.lexsort((-sure, -won))[0])
        return self.classes[best], float(sure[best] / (len(self.classes) - 1))


class Languages:
    """Families, and the languages of each."""

    def __init__(self, known: DataFrame):
        names = sorted(r[0] for r in known.select("lang").distinct().collect())
        groups: dict[str, list[str]] = {}
        for name in names:
            groups.setdefault(family(name), []).append(name)
        family_of = F.lit(None)
        for group, members in groups.items():
            family_of = F.when(F.col("lang").isin(members), group).otherwise(family_of)
        self.families = Duels(known, family_of, [*groups]) if groups else None
        self.within = {group: Duels(known, F.col("lang"), members) for group, members in groups.items()}

    def predict(self, text: bytes) -> dict:
        if self.families is None or not has_letter(text):
            return {"lang": UNKNOWN, "score": 0.0}
        shares = sequences(text)
        group, sure = self.families.winner(shares)
        language, surer = self.within[group].winner(shares)
        return {"lang": language, "score": sure * surer}


def learn(known: DataFrame, sample: int = SAMPLE) -> Languages:
    """Train on the columns ``text`` and ``lang`` of ``known``, on about ``sample`` rows of each language.

    Rows are chosen by a hash of their text, so that copies count alike in every
    run.  Rows without text or language teach nothing.
    """
    rows = known.select("text", "lang").where("text is not null and lang is not null")
    share = rows.groupBy("lang").agg((sample / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * F.col("share"))
    return Languages(materialize(chosen.select("lang", _vector("text").alias("features")).repartition(TASKS), "languages"))


def find_languages(docs: DataFrame, languages: Languages) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of ``lang`` and ``score`` (0 to 1), and that column's name.

    Only ``text`` is looked at.  Texts without a letter, null and empty ones among
    them, are ``und`` with score 0.
    """
    name = corpus.free_name(docs, "language")
    return arrow.with_result(
        docs, "text", name, "struct<lang: string, score: double>", pa.struct([("lang", pa.string()), ("score", pa.float64())]),
        lambda: lambda texts: [languages.predict(t) for t in texts]), name


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents; the rest shows how well."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found, name = find_languages(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col(name).lang.alias("lang_pred"), F.col(name).score.alias("score"))
