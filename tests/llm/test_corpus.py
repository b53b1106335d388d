"""Corpus operators against brute force, round trips and held-out texts.

All texts are made up for the tests, the credentials in them included.
"""

import os
import random
import re
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import (
    bpe, fertility, language_id, licenses, line_dedup, packing, secret_scan, sharding, simhash, topk,
)
from farelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, doc string, shard int, age long"
ODD = [None, "", " \n\t", "é́ ☃ 😀", "a" * 5000, "word " * 3000, "<|endoftext|> x", "\x00\x1c"]


def table(spark, texts, langs=None):
    """Documents with columns whose names the operators use themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(k, t, g, "d", 1, 2) for k, (t, g) in enumerate(zip(texts, langs))], SCHEMA)


@pytest.fixture(scope="module")
def vocabularies():
    return {n: Path(os.environ["TOKENIZER_DIR"], n).read_text() for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def prose(seed, n, words="the of and to in is that for with on was by this are from have not they".split()):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(words) + rnd.choice(["", "", "ing", "ed", "ly"]) for _ in range(n))


def test_bpe_equals_the_published_tokenizer(vocabularies):
    from tokenizers import Tokenizer

    text = vocabularies["byte_bpe_50k.json"]
    own, theirs = bpe.ByteBpe(text), Tokenizer.from_str(text)
    rnd = random.Random(3)
    texts = [t for t in ODD if t is not None] + ["".join(rnd.choices("ab \n\t1é'st<|>　", k=60)) for _ in range(500)]
    for t, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == theirs.encode(t, add_special_tokens=False).ids
        assert own.decode(ids) == t


def test_packing_keeps_every_token_once(spark, vocabularies):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_str(vocabularies["word_bpe_49k.json"])
    texts = [*ODD, "It's A-Z, done.", "It's A-Z, done."]
    pieces = packing.packed_sequences(table(spark, texts).repartition(3), vocabularies["word_bpe_49k.json"], 64).collect()
    for k, t in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*theirs.encode(t or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
    taken = sorted(p.sequence_id * 64 + p.offset + k for p in pieces for k in range(p.length))
    assert taken == list(range(len(taken)))
    assert packing.packed_sequences(table(spark, []), vocabularies["word_bpe_49k.json"]).count() == 0


@pytest.mark.parametrize("bits", [2, 3])
def test_near_links_join_what_brute_force_joins(spark, bits):
    rnd = random.Random(bits)
    prints = {rnd.getrandbits(64) for _ in range(12)}
    for p in list(prints):
        for _ in range(4):
            p ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 4)))
            prints.add(p)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.near_links(df, bits)).collect()}
    group = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            group[a] = min(group[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= bits)
    assert {p: got.get(p, p) for p in signed} == group


def test_near_duplicates_keep_one_of_each_group(spark):
    texts = [*ODD, prose(1, 300), prose(1, 300).upper(), prose(2, 300)]
    docs = table(spark, texts)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert {0, 8, 10} <= left and not {1, 2, 9} & left
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_secrets_are_found_where_they_stand_and_masked(spark):
    rnd = random.Random(5)
    key = "".join(rnd.choices(string.ascii_letters + string.digits, k=44))
    texts = [*ODD, "é😀 Password: 'abcdef1' x", "token: abc secret=qwertyu", f"use {key} here", "thisisonlyaverylongordinaryword"]
    texts.append("AKIA" + "Q7" * 9 + " 0123456789abcdef01234567")
    found = {r.doc.doc_id: r for r in secret_scan.scanned(table(spark, texts)).collect()}
    spans = {k: [(s.kind, texts[k][s.start : s.end]) for s in r.known + r.random] for k, r in found.items()}
    n = len(ODD)
    assert spans[n] == [("assign", "Password: 'abcdef1")]
    assert spans[n + 1] == [("assign", "secret=qwertyu")]
    assert spans[n + 2] == [("random", key)]
    assert spans[n + 3] == []
    assert [k for k, _ in spans[n + 4]] == ["access", "hex"]
    masked = {r.doc_id: r.text for r in secret_scan.redacted(table(spark, texts)).collect()}
    assert masked[n] == "é😀 [secret]' x" and masked[n + 2] == "use [secret] here" and masked[0] is None
    assert masked[n + 3] == texts[n + 3]


def test_shards_are_even_and_a_new_one_moves_few(spark):
    docs = table(spark, ["x"] * 1003)
    rows = sharding.sharded(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert sum(sizes.values()) == 1003 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    before = {r.doc_id: r.shard for r in sharding.sharded(docs, 7, slack=0.25).collect()}
    after = {r.doc_id: r.shard for r in sharding.sharded(docs, 8, slack=0.25).collect()}
    assert sum(before[k] != after[k] for k in before) < 450
    assert sharding.sharded(table(spark, []), 7).count() == 0


def test_noise_is_out_of_its_languages_band(spark):
    texts = [prose(k, 400) for k in range(40)] + [re.sub(" ", "### ", prose(99, 400)), *ODD]
    model = fertility.read_model(os.environ["TOKENIZER_DIR"])
    rows = {r.doc_id: r for r in fertility.judged(table(spark, texts, ["en"] * len(texts)), model).collect()}
    assert sum(rows[k].in_band for k in range(40)) >= 39
    assert not rows[40].in_band and not rows[41].in_band
    assert fertility.repeated_words("a b c d a b c".encode().split()) == 6


def test_long_texts_are_as_varied_as_their_parts():
    rnd = np.random.default_rng(4)
    none = np.zeros(5000, bool)
    parts = [(rnd.zipf(1.3, 500) % 5000).astype(np.uint32) for _ in range(300)]
    short, long = (fertility.token_measures(np.concatenate(parts[:n]), none, 1)[2] for n in (3, 300))
    assert abs(short - long) < 0.02
    assert fertility.token_measures(np.full(9000, 7, np.uint32), none, 1)[2] == 0
    assert fertility.token_measures(np.arange(2, dtype=np.uint32), none, 3) == (1.5, 0.0, 1.0)


def test_top_k_equals_all_scores(spark):
    rnd = np.random.default_rng(1)
    x = rnd.integers(-3, 4, (300, 5)) / 64
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(x)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    vectors = spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<double>")
    got = topk.top_k(vectors, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect()
    whole = np.round(x * 64).astype(int)
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), k) for k, v in enumerate(whole) if k != q)[:7]
        want += [(q, r, k, -s) for r, (s, k) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want
    assert topk.top_k(vectors.limit(0), F.lit(True), 7).count() == 0


def test_licence_expressions_follow_precedence():
    assert licenses.evaluate("MIT OR GPL-3.0-only AND GPL-2.0-only") == ({"mit", "gpl"}, True)
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND GPL-2.0-only") == ({"mit", "gpl"}, False)
    assert licenses.evaluate("Apache-2.0 WITH LLVM-exception */") == ({"apache"}, True)
    assert licenses.evaluate("MIT AND") == ({"mit"}, False)
    words, base, first, last, *labels = licenses.scan("The MIT, License! General-public license; mit license")
    assert (words, base, first, last, labels[0]) == (8, 3, 1, 6, "gpl,mit")


def test_licence_tags_name_known_licences_only():
    tag = "SPDX-License-Identifier: "
    labels, is_open = licenses.scan(tag + "see the LICENSE file")[5:7]
    assert (labels, is_open) == ("", False)
    assert licenses.scan(f"{tag}GPL-2.0-only\n{tag}MIT")[5:7] == ("gpl,mit", False)
    assert licenses.scan(f"{tag}MIT\n{tag}as stated\n{tag}BSD-3-Clause")[5:7] == ("bsd,mit", True)
    assert licenses.scan(f"{tag}LicenseRef-Acme OR ISC")[5:7] == ("isc,licenseref-acme", True)


def test_languages_are_told_apart_on_new_texts(spark):
    other = "der die und von zu mit sich auf für nicht".split()
    texts = [prose(k, 60) for k in range(30)] + [prose(k, 60, other) for k in range(30)]
    models = language_id.learn(table(spark, [*texts, None], ["en"] * 30 + ["de"] * 30 + ["en"]))
    new = [prose(100, 20), prose(101, 20, other), None, "123 !", "жщц йфя чъы " * 30]
    found = [r.p for r in table(spark, new).select("doc_id", language_id.language(F.col("text"), models).alias("p")).orderBy("doc_id").collect()]
    assert [p.lang for p in found[:4]] == ["en", "de", "und", "und"]
    assert [p.rejected for p in found] == [False, False, True, True, True]


def test_repeated_lines_equal_brute_force(spark):
    rnd = random.Random(11)
    pool = [[f"w{rnd.randint(0, 400)}" for _ in range(rnd.randint(5, 40))] for _ in range(60)]
    texts = list(ODD)
    for _ in range(120):
        lines = []
        for _ in range(3):
            line = list(rnd.choice(pool))
            for _ in range(rnd.randint(0, 1 + len(line) // 6)):
                line[rnd.randrange(len(line))] = f"n{rnd.randint(0, 10**6)}"
            lines.append(" ".join(line))
        lines.append(" ".join(rnd.choices("see also the notes below".split(), k=rnd.randint(0, 6))))
        texts.append("\n".join(lines))
    docs = table(spark, texts)
    seen, want = [], set()
    for k, t in enumerate(texts):
        for number, line in enumerate((t or "").split("\n")):
            words = set(line.encode().lower().split())
            if not words:
                continue
            if any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                want.add((k, number))
            seen.append(words)
    ids = docs.select("doc_id", line_dedup.identity().alias("key"))
    found = line_dedup.repeated_lines(docs).withColumnRenamed("doc", "key").join(ids, "key")
    assert {(r.doc_id, r.line) for r in found.collect()} == want and want
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} >= set(range(len(ODD)))


def test_lines_of_one_template_are_not_compared(spark):
    # Ten words, the eight commonest of them equal: no two lines match.
    texts = [f"a{k} b{k} dear guest your order is on its way" for k in range(30_000)]
    assert line_dedup.repeated_lines(table(spark, texts)).count() == 0
