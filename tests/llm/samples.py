"""Made-up documents for the tests of corpus operators."""

import random

SCHEMA = "doc_id long, text string, source string, n_chars long, quality int, leaks string, repeats string, secrets string"


def prose(seed: int, words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "a", "to", "in", "is", "it", "for", "on"]
    out = []
    for i in range(words):
        word = rng.choice(common) if rng.random() < 0.45 else "".join(rng.choice(["ta", "ren", "lo", "mis", "ke", "vu"]) for _ in range(3))
        out.append(word + ("." if i % 11 == 10 else "") + ("\n" if i % 44 == 43 else ""))
    return " ".join(out).replace("\n ", "\n")


def table(spark, texts):
    """Documents numbered from 0, with columns whose names the operators like to use themselves."""
    rows = [(i, t, "src", None if t is None else len(t), i % 2, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd(spark):
    """Null, empty, blank, tiny, repeated and very long texts, a repeated row and a null doc_id."""
    long = prose(7, 60_000)
    docs = table(spark, [None, "", " \n\t ", "a", "é 😀", prose(1, 200), prose(1, 200), long, "word " * 3000])
    again = docs.where("doc_id = 5").unionByName(docs.where("doc_id = 3"))
    return docs.unionByName(again).unionByName(docs.where("doc_id = 5").selectExpr(
        "cast(null as long) as doc_id", *docs.columns[1:]))
