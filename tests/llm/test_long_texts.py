"""Work on one text grows with its length, and places stay right in long ones."""

import random
import time

import pytest
from tokenizers import Tokenizer

from tickwise.llm import licenses, packing, personal_data, secrets


def made(kind, n):
    """Made-up secrets, notices or addresses between characters of two bytes, and the places of the last one."""
    part = {"secrets": "é password=hunter{:06d}", "licenses": "é{:06d}" + " word" * 20 + " Released under the MIT License.", "personal": "é u{:06d}@mail.com"}[kind]
    text = " ".join(part.format(i) for i in range(n))
    last = part.format(n - 1)
    return text, len(text) - len(last) + {"secrets": 2, "licenses": 108, "personal": 2}[kind]


@pytest.mark.parametrize("kind", ["secrets", "licenses"])
def test_ten_times_the_matches_take_about_ten_times_as_long(kind):
    search = ((lambda text, keywords=secrets.keyword_search(): secrets.search(text, keywords)) if kind == "secrets"
              else licenses.Index(licenses.templates()).search)
    took = []
    for n in (2000, 20_000):
        text, start = made(kind, n)
        begin = time.perf_counter()
        found = search(text.encode())
        took.append(time.perf_counter() - begin)
        assert len(found) == n and found[-1]["start"] == start
    assert took[1] < 30 * took[0]


def test_many_addresses_in_one_text(spark):
    text, start = made("personal", 20_000)
    found, name = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"])
    begin = time.perf_counter()
    spans = found.first()[name]
    assert len(spans) == 20_000 and spans[-1].start == start
    assert time.perf_counter() - begin < 60


def test_special_tokens_as_the_tokenizer_reads_them():
    vocabulary = packing.read_vocabulary()
    plain, ours, rng = Tokenizer.from_str(vocabulary), packing.WordIds(vocabulary), random.Random(8)
    parts = ["a", "B ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", "é", "字", "'s", "1", ".", "\n"]
    texts = ["a <|endoftext|> b", *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(500))]
    ids = [b"".join(i.to_bytes(4, "little") for i in plain.encode(t, add_special_tokens=False).ids) for t in texts]
    assert ours.encode([t.encode() for t in texts]) == ids
