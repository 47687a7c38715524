"""Finding personal data in texts with DataFrame functions alone.

Strict patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers.  Looser ones propose more: national phone numbers, social security
numbers and e-mail addresses written out.  Labelers that know shapes, lists of known
prefixes and endings, and the words around a span vote on all of these;
``voting`` estimates how reliable the labelers are, and a naive Bayes classifier,
trained on the resulting probabilities, decides which proposals count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import corpus, voting
from tickwise.session import materialize

#: Kinds of span, in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "proposed"]
#: A match may start behind another match, or where no character of its first part stands before it; without
#: this, long runs of such characters would be tried from each of their characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "proposed": r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
                r"|(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
                r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,64}+"
                r" ?(?:[(\[] ?dot ?[)\]]|\.) ?[A-Za-z]{2,12}",
}
#: What a text with a match holds at least.  Most texts hold none of it, and these are found much faster than the patterns fail.
SIGNS = {
    "email": r"@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "phone": r"\+[0-9]",
    "proposed": r"[0-9]{2}[ .-][0-9]{4}|[(\[] ?at ?[)\]]",
}
#: Known endings of mail domains, first digits of cards, and networks and area codes that belong to no person.
MAIL_ENDINGS = r"\b(?:com|org|net|edu|info|io|eu|de|fr|es|it|nl|pl|uk|us|ca|au|ch|at|be)$"
CARD_STARTS = "^[3-6]"
SHARED_NETWORKS = r"^(?:0|10|127|255|192\.168|169\.254)\."
SHARED_AREAS = r"^\+?1?[ (.-]*(?:800|888|877|866|900)"
#: Words before a span that speak for and against personal data.
FOR = r"(?i)\b(?:phone|tel|telephone|telefon|call|mobile|fax|mail|e-mail|contact|contacto|kontakt|ssn|card|address|adresse)\b"
AGAINST = r"(?i)\b(?:order|invoice|version|isbn|issn|doi|figure|table|part|model|serial|total|price)\b"
#: Characters before a span in which these words are looked for.
NEAR = 40
LABELERS = ["shape", "known", "context"]
FEATURES = ["form", "left", "right"]


def _totals(lengths: Column) -> Column:
    """Running totals of an array, by carrying the array of those so far."""
    none = F.expr("cast(array() as array<int>)")
    return F.aggregate(lengths, none, lambda sums, x: F.concat(sums, F.array(x + F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)))))


def _running(lengths: Column) -> Column:
    """Running totals of a long array: first within blocks of about as many numbers as there are blocks.

    Carrying all totals would copy the square of their number; blocks are short to copy.
    """
    def joined(blocks: Column) -> Column:
        before = _totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b, lambda x: x + F.when(i > 0, F.get(before, i - 1)).otherwise(0))))

    size = F.ceil(F.sqrt(F.size(lengths))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), size), lambda start: _totals(F.slice(lengths, start, size)))
    return F.when(F.size(lengths) <= 1, lengths).otherwise(F.get(F.transform(F.array(blocks), joined), F.lit(0)))


def _spans(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern with their places and surroundings.

    Each is a struct of ``start``, ``end`` (code points), ``match``, ``before`` (up to ``NEAR``
    characters, no further back than the match before this one) and ``after`` (one
    character).  The pieces between the matches give the places: both are laid end to end.
    """
    pattern = PATTERNS[kind]
    empty = F.expr("cast(array() as array<struct<start: int, end: int, match: string, before: string, after: string>>)")

    def placed(x: Column) -> Column:
        lengths = F.zip_with(F.slice(x["gaps"], F.lit(1), F.size(x["found"])), x["found"],
                             lambda gap, match: F.char_length(gap) + F.char_length(match))
        ends = F.get(F.transform(F.array(lengths), _running), F.lit(0))

        def span(end: Column, i: Column) -> Column:
            match, behind = F.get(x["found"], i), F.get(x["gaps"], i + 1)
            before = F.concat(F.when(i > 0, F.get(x["found"], i - 1)).otherwise(""), F.get(x["gaps"], i))
            after = F.when(behind != "", behind).otherwise(F.coalesce(F.get(x["found"], i + 1), F.lit("")))
            return F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("match"),
                            F.right(before, F.lit(NEAR)).alias("before"), F.left(after, F.lit(1)).alias("after"))

        return F.transform(ends, span)

    parts = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found")))
    spans = F.get(F.transform(parts, placed), F.lit(0))
    return F.when(text.rlike(SIGNS[kind]), F.filter(spans, lambda s: _holds(kind, s["match"]))).otherwise(empty)


def _holds(kind: str, match: Column) -> Column:
    """Whether a match passes its kind's check of numbers."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    if kind == "card":
        def doubled(digit: Column, i: Column) -> Column:
            value = digit.cast("int")
            return F.when(i % 2 == 0, value).otherwise(2 * value - F.when(value > 4, 9).otherwise(0))

        luhn = F.aggregate(F.transform(F.split(F.reverse(digits), ""), doubled), F.lit(0), lambda x, y: x + y)
        return F.when(F.char_length(digits).between(14, 19), luhn % 10 == 0).otherwise(False)
    return F.lit(True)


def _described(kind: str, span: Column) -> Column:
    """A span with the labelers' votes on it and its features for the classifier."""
    match, start, end, before = span["match"], span["start"], span["end"], span["before"]
    mail, card = F.lit(kind == "email") | match.rlike("[A-Za-z]"), F.lit(kind == "card")
    shape = F.lit(1) if kind != "proposed" else F.when(
        match.rlike("[A-Za-z]") | match.rlike(r"^\(?[2-9][0-9]{2}\)?[ .-]*[2-9][0-9]{2}[ .-]")
        | match.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"), 1).otherwise(0)
    known = (F.when(mail, match.rlike(MAIL_ENDINGS)).when(card, match.rlike(CARD_STARTS))
             .when(F.lit(kind == "ip"), ~match.rlike(SHARED_NETWORKS)).otherwise(~match.rlike(SHARED_AREAS)).cast("int"))
    context = F.when(before.rlike(FOR), 1).when(before.rlike(AGAINST), 0)

    def side(char: Column) -> Column:
        return (F.when(char.rlike(r"[\p{L}]"), "letter").when(char.rlike("[0-9]"), "digit")
                .when(char.rlike(r"\S"), "mark").otherwise("blank"))

    form = F.lit(kind) if kind != "proposed" else F.when(match.rlike("[A-Za-z]"), "mail").when(
        match.rlike("^[0-9]{3}-[0-9]{2}-"), "social").otherwise("national")
    return F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), shape.alias("shape"), known.alias("known"),
        context.alias("context"), form.alias("form"), side(F.right(before, F.lit(1))).alias("left"),
        side(span["after"]).alias("right"))


def _odds(spans: DataFrame) -> dict[tuple[str, str], float]:
    """Log odds of personal data for each value of each feature, from the spans' probabilities; 11 values at most."""
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES)))
    rows = spans.select("p", values.alias("x")).groupBy("x.feature", "x.value").agg(F.sum("p"), F.sum(1 - F.col("p"))).collect()
    true, false = (sum(r[i] for r in rows) / len(FEATURES) + 1 for i in (2, 3))
    prior = math.log(true / false)
    return {("prior", ""): prior} | {(f, v): math.log((p + 1) / (q + 1)) - prior for f, v, p, q in rows}


def find_personal_data(docs: DataFrame, carry: list[str]) -> tuple[DataFrame, str]:
    """The columns ``carry`` of ``docs`` with one of spans (kind, start, end in code points), and that column's name.

    Matches of one kind do not overlap, and the leftmost counts.  Proposals that
    overlap a strict match are dropped.  Null and empty texts have no spans.
    """
    name, text = corpus.free_name(docs, "personal"), F.coalesce("text", F.lit(""))
    raw = {kind: corpus.free_name(docs, f"_{kind}") for kind in KINDS}

    def described(kind: str) -> Column:
        return F.transform(raw[kind], lambda s: _described(kind, s))

    marked = docs.withColumns({column: _spans(text, kind) for kind, column in raw.items()})
    found = materialize(marked.select(*carry, F.concat(*map(described, KINDS)).alias(name)), "personal-data")
    spans = found.select(F.explode(name).alias("s")).select("s.*")
    model = voting.estimate(spans.select(*LABELERS), LABELERS)
    odds = _odds(spans.withColumn("p", model.probability({v: F.col(v) for v in LABELERS})))

    def personal(span: Column) -> Column:
        score = F.lit(odds["prior", ""])
        for feature in FEATURES:
            weight = F.lit(0.0)
            for (f, value), w in odds.items():
                if f == feature:
                    weight = F.when(span[feature] == value, w).otherwise(weight)
            score = score + weight
        return score >= 0

    strict = corpus.free_name(found, "_strict")
    df = found.withColumn(strict, F.filter(name, lambda s: s["kind"] != "proposed"))
    kept = F.filter(name, lambda s: (s["kind"] == "proposed") & personal(s) & ~F.exists(
        strict, lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])))
    ranks = F.array(*map(F.lit, KINDS))
    ordered = F.sort_array(F.transform(F.concat(strict, kept), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return df.select(*carry, F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias(name)), name


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: how much of each kind, and where."""
    found, name = find_personal_data(corpus.read(spark, data_dir, "documents"), ["doc_id"])
    return corpus.span_report(found, name, KINDS[:4])
