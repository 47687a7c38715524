"""Ranked search, languages and phrases against plain Python versions of what they promise."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tickwise.llm import languages, phrases, ranked_search

from .samples import prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts, items, k):
    docs = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
    n_docs, length = sum(map(bool, docs)), sum(c.total() for c in docs)
    holding = Counter(t for c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in items:
        query, found = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, c in enumerate(docs):
            mass = 75 + 25 * c.total() * n_docs // length
            score = sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * mass)) for t, times in query.items() if c[t])
            found += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("words", [12, 400])
def test_ranked_search(spark, monkeypatch, words):
    """Few words make all terms frequent, so that bounds of pairs decide; small chunks make many blocks."""
    monkeypatch.setattr("tickwise.llm.arrow.CHUNK", 3000)
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(words)]

    def text(most):
        return " ".join(vocabulary[min(int(rng.expovariate(6 / words)), words - 1)] for _ in range(rng.randint(0, most)))

    texts = [None, "", "Émile émile W0-w0"] + [text(90) for _ in range(400)]
    texts += texts[50:60]
    items = [(i, text(14)) for i in range(30)] + [(30, None), (31, "w1 W1 nowhere"), (32, "Émile")]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    index = ranked_search.build_index(docs)
    got = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(map(tuple, got)) == ranked(texts, items, 7)


def test_pairs_bound_tighter_than_single_terms(spark):
    """Two terms that never meet cannot add up to the sum of their maxima."""
    texts = ["a a a a b", "b b b b", "a", "c d"] * 3
    index = ranked_search.build_index(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1))
    rows = index.postings.where("term in ('a', 'b')").orderBy("term").toArrow()
    weights = [math.floor(1000 * math.log((2 * 12 + 2) / (2 * len(places) + 1))) for places in rows["places"]]
    alone = sum(w * highest for w, highest in zip(weights, rows["highest"].to_pylist()))
    assert 0 < ranked_search.Postings(rows).bounds([0, 1], weights, [1, 1])[0] < alone


def test_postings_are_written_once(spark, monkeypatch):
    """Only lists of frequent terms are written again, with their joint impacts."""
    written = []

    def materialize(df, job, write=ranked_search.materialize):
        written.append(write(df, job))
        return written[-1]

    monkeypatch.setattr(ranked_search, "materialize", materialize)
    monkeypatch.setattr(ranked_search, "FREQUENT", 2)
    texts = [f"The the of {i} {i % 7}x" for i in range(50)] + [None, "", " .\n", "Émile\x1cof"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    index = ranked_search.build_index(docs)
    lists = sum(t.where("places is not null").count() for t in written if "places" in t.columns)
    assert (index.documents, lists, index.postings.count()) == (51, 60 + 2, 60)
    assert index.postings.where("highest = array_max(impacts) and size(places) = size(impacts)").count() == 60
    assert ranked_search.extent(docs) == (51, 252)


#: Syllables of four made-up languages; the first two and the last two are alike.
SYLLABLES = {"de": "sch ung ein ver ge ich keit", "nl": "sch ing een ver ge ijk heid",
             "es": "ción mente ado ar os que la", "pt": "ção mente ado ar os que lha"}


def test_languages_on_texts_not_learned_from(spark):
    rng = random.Random(5)

    def text(language, words):
        return " ".join("".join(rng.choice(SYLLABLES[language].split()) for _ in range(rng.randint(1, 3))) for _ in range(words))

    known = [(text(language, 60), language) for language in SYLLABLES for _ in range(60)]
    known += [(None, "de"), ("12 34", "de"), (text("es", 30), None)]
    model = languages.learn(spark.createDataFrame(known, "text string, lang string"))
    new = [(language, text(language, rng.randint(15, 200))) for language in SYLLABLES for _ in range(50)]
    found, name = languages.find_languages(spark.createDataFrame(new, "truth string, text string"), model)
    rows = found.collect()
    assert sum(r[name].lang == r.truth for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r[name].score <= 1 for r in rows)


def test_families():
    assert languages.family("pt-BR") == languages.family("es") == "romance"
    assert languages.family("tlh") == "tlh"
    assert not languages.has_letter("12 — 3!".encode()) and languages.has_letter("3 字".encode())


def counted(rows):
    found, words = defaultdict(Counter), Counter()
    for language, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = [w for w in re.split("[ \t]+", piece) if w]
            words[language or "und"] += len(piece)
            for k in (1, 2, 3):
                found[language or "und"].update(tuple(piece[i:i + k]) for i in range(len(piece) - k + 1))
    return found, words


@pytest.mark.parametrize("sieve", [4, 27])
def test_collocations(spark, monkeypatch, sieve):
    """Also with a sieve so small that it stops nothing."""
    monkeypatch.setattr(phrases, "SIEVE_BITS", max(sieve, 6))
    monkeypatch.setattr(phrases, "SHARD", 20_000)
    rng = random.Random(6)
    rows = [(rng.choice(["en", "fr", None]), prose(rng.randint(0, 60), 150).replace("the of", "New\tYork  City!")) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", "a b"), ("xx", "\x1c é\xa0é, " * 12)]
    found, words = counted(rows)
    want = []
    for language, counts in found.items():
        longer, scored = Counter(), []
        for phrase, a in counts.items():
            if len(phrase) == 3 and a >= 10:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in counts.items():
            if len(phrase) > 1 and a >= 10 and not 100 * longer[phrase] >= 50 * a:
                score, k = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        want += [(language, rank, p.decode(), -a, left, right, words[language], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:40], 1)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, most=40).collect())) == sorted(want)


def test_shards_fill_up_with_one_language(monkeypatch):
    """Languages in turn need no more shards than each has text for."""
    monkeypatch.setattr(phrases, "SHARD", 1000)
    batch = pa.record_batch({"lang": ["en", "fr", "de"] * 50, "text": ["ten words " * 5, "mots " * 10, None] * 50})
    shards = [(language, int(shard.counts.sum())) for language, shard in phrases._shards(iter([batch]))]
    assert sorted(shards) == [("de", 0), ("en", 100), ("en", 200), ("en", 200), ("fr", 100), ("fr", 200), ("fr", 200)]


def test_phrase_counts_of_odd_rows(spark):
    """Repeated rows count each time; null, empty and blank texts have no phrases."""
    rows = [("en", "a  b\tc. A b"), (None, "a b"), ("en", None), ("fr", ""), ("de", " \t\n"), (None, None), ("en", ". ;")] * 3
    got = phrases.count_phrases(spark.createDataFrame(rows, "lang string, text string"), 3).collect()
    found, words = counted(rows)
    want = [(language, " ".join(p), len(p), n) for language, counts in found.items() for p, n in counts.items()]
    assert sorted(map(tuple, got)) == sorted(want + [(language, "", 0, n) for language, n in
                                                     {**dict.fromkeys(["en", "fr", "de", "und"], 0), **words}.items()])
