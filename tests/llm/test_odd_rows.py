"""Every operator copes with odd rows, empty tables and columns named like its own."""

import random

import pytest
from pyspark.sql import functions as F

from tickwise.llm import (
    decontamination,
    languages,
    licenses,
    near_copies,
    personal_data,
    phrases,
    quality,
    ranked_search,
    repeated_lines,
    secrets,
    sharding,
)

from .samples import odd, table

FILTERS = {
    "quality": lambda d, b: quality.keep_prose(d),
    "lines": lambda d, b: repeated_lines.remove_repeats(d),
    "near copies": lambda d, b: near_copies.keep_first(d),
    "leaks": lambda d, b: decontamination.remove_leaks(d, b),
}
FINDERS = {
    "secrets": lambda d: secrets.find_secrets(d)[0],
    "personal data": lambda d: personal_data.find_personal_data(d, d.columns)[0],
    "licenses": lambda d: licenses.find_licenses(d)[0],
    "groups": near_copies.groups,
    "slots": sharding.in_slots,
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None), (2, None), (None, "")], "item_id long, text string")


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(spark, items, name):
    docs = odd(spark)
    left = FILTERS[name](docs, items)
    assert left.dtypes == docs.dtypes
    assert 0 < left.count() <= docs.count()
    assert FILTERS[name](docs.limit(0), items).count() == 0


@pytest.mark.parametrize("name", FINDERS)
def test_finders_return_every_row(spark, name):
    docs = odd(spark)
    assert FINDERS[name](docs).count() == docs.count()
    assert FINDERS[name](docs.limit(0)).count() == 0


def test_search_languages_and_phrases(spark, items):
    docs = odd(spark).selectExpr("*", "if(doc_id = 5, null, 'en') as lang", "'x' as language")
    queries = items.unionByName(spark.createDataFrame([(3, "word word"), (3, "word"), (4, "the")], items.schema))
    index = ranked_search.build_index(docs)
    assert index.documents == docs.where("text rlike '[^\\\\s]'").count()
    best = [tuple(r) for r in ranked_search.search(index, queries).orderBy("item_id", "rank").collect()]
    assert [x[:3] for x in best if x[0] == 3] == [(3, 1, 8)]
    assert {x[2] for x in best if x[0] == 4} == {5, 6, 7, None}
    assert ranked_search.search(index, queries.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).count() == 0

    one = languages.learn(docs)
    found, name = languages.find_languages(docs, one)
    assert name == "language_" and found.count() == docs.count()
    assert {(r.text is None or not r.text.strip(), r[name].lang) for r in found.collect()} == {(True, "und"), (False, "en")}
    none, name = languages.find_languages(docs, languages.learn(docs.limit(0)))
    assert {r[name].lang for r in none.collect()} == {"und"}

    common = phrases.collocations(docs).collect()
    assert {r.lang for r in common} <= {"en", "und"} and ("word word word", 2998) in {(r.phrase, r.a) for r in common}
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", personal_data.KINDS)
def test_signs_of_personal_data_hide_none(spark, monkeypatch, kind):
    """Texts that are only looked through for signs have no spans, and signs alone make none.  All data is made up for the test."""
    rng = random.Random(kind)
    pieces = ["a.b+c@mail.example", "@x", "10.2.3.4", "1.2.3.", "4111 1111 1111 1111", "4111-1111-1111-1", "+49 30 1234567", "+1 (2", "555-010-1234",
              "(555) 010 1234", "123-45-6789", "12 3456", "ann (at) mail dot example", "ann [ at ] mail.example", "(at)", " ", "\n", ".", "é", "7", "w"]
    texts = [None, "", *pieces, *("".join(rng.choice(pieces) for _ in range(rng.randint(2, 6))) for _ in range(300))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    text = F.coalesce("text", F.lit(""))
    found = docs.select(personal_data._spans(text, kind)).collect()
    monkeypatch.setitem(personal_data.SIGNS, kind, "")
    assert found == docs.select(personal_data._spans(text, kind)).collect()
    assert any(r[0] for r in found) and not all(r[0] for r in found)
