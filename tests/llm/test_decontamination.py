"""Benchmark passages in documents against plain Python. All texts are made up for the test."""

import random
import re

import pytest

from farelake.llm import decontamination
from farelake.llm.decontamination import shared_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(10, len(w))
        windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(item_id)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 300])
def test_passages_equal_plain_python(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rnd = random.Random(4)
    vocabulary = "an Ör to of in Éa x9 the 漢字 on".split()

    def prose(n):
        return "".join(rnd.choice(vocabulary) + rnd.choice([" ", ", ", "\n", " - "]) for _ in range(n))

    items = [(str(k), prose(n)) for k, n in enumerate([0, 1, 3, 9, 10, 11, 25, 40, 40])]
    items += [("8", prose(12)), ("9", items[6][1]), ("10", "zz " * 12), ("11", None), ("12", "?!")]
    texts = [None, "", " \n\t!", "ZZ " * 300, "a" * 5000, prose(3000), prose(2), "\x00\x7f"]
    texts += [prose(rnd.randrange(60)) + rnd.choice(items[3:9])[1].upper() + prose(5) for _ in range(30)]
    texts += [items[7][1][:-12], items[7][1], items[7][1]]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, doc string, items int")
    found = shared_passages(docs.repartition(3), spark.createDataFrame(items, "item_id string, text string"))
    rows = {r.doc.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    # Letters beyond ASCII are compared as they are.
    assert rows == {k: expected(t, [i for i in items if i[1]]) for k, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:4] for r in shared_passages(docs, items).collect()] == [(2, 0, [])]
    assert shared_passages(docs.limit(0), items).collect() == []
