"""Document quality by weak supervision instead of all-must-pass filters.

Rules look at counts of a text and vote that it is prose, vote that it is not, or
abstain.  ``voting`` estimates how far each rule can be trusted on this corpus,
and a document is kept when its probability of being prose is at least a half.
Two plain conditions stand before the vote: a text needs 50 words, and at most
half of them may lie in repeated three-word windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import corpus, voting
from tickwise.session import materialize

LETTER = "[\\p{L}\\p{M}]"
#: Low bits of a window's number that hold its place in the text; longer texts keep the two apart.
PLACE_BITS = 24
#: Counts of a text, in the order in which they are returned.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _rules(c: Column) -> dict[str, Column]:
    """Votes from the struct of counts ``c``: 1 for prose, 0 against, null for no opinion."""
    n, lines = F.greatest(c.n_words, F.lit(1)), F.greatest(c.n_lines, F.lit(1))
    length = c.word_chars / n
    against = lambda condition: F.when(condition, 0)
    return {
        "plain_words": F.when(c.n_plain >= 0.85 * n, 1).when(c.n_plain < 0.65 * n, 0),
        "function_words": F.when(c.n_short >= 0.15 * n, 1).when(c.n_short < 0.05 * n, 0),
        "symbols": against(c.n_symbols > 0.1 * n),
        "capitals": against(c.n_capitals > 0.3 * c.word_chars),
        "word_length": against((length < 2.5) | (length > 12)),
        "repeated_lines": against(c.n_dup_lines > 0.3 * lines),
        "repeated_words": against(c.n_repeat_words > 0.3 * n),
    }


def with_counts(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of counts of the whole text.

    All work is on arrays within the row.  Each three-word window becomes one
    number, 40 bits of its hash above 24 bits of its place; once sorted, equal
    windows are neighbours (their words are compared, so that a collision does not
    count), and one pass over their places counts the words they cover.  Texts with
    more places than that sort pairs of hash and place, which take more memory.  Null
    counts as the empty text.
    """
    text = F.coalesce("text", F.lit(""))
    w, lines, windows, wide, repeats = (
        corpus.free_name(docs, f"_{x}") for x in ("w", "lines", "windows", "wide_windows", "repeats"))
    places = (1 << PLACE_BITS) - 1
    df = docs.withColumns({
        w: corpus.words("text"),
        lines: F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""),
    })
    n, starts = F.size(w), F.sequence(F.lit(0), F.size(w) - 3)

    def hashed(i: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    df = df.withColumns({
        windows: F.when((n > 3) & (n <= places + 1), F.sort_array(F.transform(
            starts, lambda i: hashed(i).bitwiseAND(~places).bitwiseOR(i)))),
        wide: F.when(n > places + 1, F.sort_array(F.transform(
            starts, lambda i: F.struct(hashed(i).alias("hash"), i.alias("at"))))),
    })

    def repeated(name: str, hash_of: Callable[[Column], Column], place: Callable[[Column], Column]) -> Column:
        """Places of the sorted windows in the column ``name`` that have an equal neighbour."""
        def same(x: Column, y: Column) -> Column:
            alike = hash_of(x) == hash_of(y)
            for k in range(3):
                alike = alike & (F.get(w, place(x) + k) == F.get(w, place(y) + k))
            return alike

        return F.sort_array(F.transform(F.filter(
            name, lambda x, k: same(x, F.get(name, k + 1)) | same(x, F.get(name, k - 1))), place))

    df = df.withColumn(repeats, F.coalesce(
        repeated(windows, lambda x: F.shiftright(x, PLACE_BITS), lambda x: x.bitwiseAND(places).cast("int")),
        repeated(wide, lambda x: x["hash"], lambda x: x["at"])))
    covered = F.aggregate(
        repeats, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc.n + F.least(F.lit(3), at - acc["last"])).alias("n")),
        lambda acc: acc.n)
    count = {
        "n_words": F.size(w),
        "word_chars": F.char_length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit("[A-ZÀ-ÖØ-Þ]")),
        "n_plain": F.regexp_count(text, F.lit(f"(?<![^\\s]){LETTER}++[.,;:?!]?(?![^\\s])")),
        "n_short": F.regexp_count(text, F.lit(f" {LETTER}{{1,3}}+(?= )")),
    }
    return df.select(*docs.columns, F.struct(*(v.cast("long").alias(k) for k, v in count.items())).alias(name))


def judge(docs: DataFrame, carry: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns ``carry`` (default: all) of ``docs`` with one more, and that column's name.

    The column is a struct of the counts, ``base_failed``, ``kept`` and the posterior
    ``probability``.  The table is written once to the shared
    folder, because the rules' reliabilities come from all of its rows.  Null and
    empty texts fail; equal texts get equal verdicts; other columns stay as they are.
    """
    name = corpus.free_name(docs, "quality")
    columns = docs.columns if carry is None else carry
    counted = materialize(with_counts(docs, name).select(*columns, name), "quality")
    c = F.col(name)
    rules = _rules(c)
    failed = (c.n_words < 50) | (100 * c.n_repeat_words > 50 * c.n_words)
    model = voting.estimate(counted.where(~failed).select(*(v.alias(k) for k, v in rules.items())), list(rules))
    probability = model.probability(rules)
    return counted.withColumn(name, F.struct(
        *(c[k].alias(k) for k in COUNTS), failed.alias("base_failed"),
        (~failed & (probability >= 0.5)).alias("kept"), probability.alias("probability"))), name


def keep_prose(docs: DataFrame) -> DataFrame:
    """The documents judged worth training on, unchanged."""
    judged, name = judge(docs)
    return judged.where(F.col(name).kept).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document: should it be trained on?"""
    judged, name = judge(corpus.read(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", *(f"{name}.{k}" for k in [*COUNTS, "base_failed", "kept", "probability"]))
