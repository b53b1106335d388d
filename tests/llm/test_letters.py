"""Letters, marks and signs at the edge of what counts as a word. All texts are made up for the test."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from farelake.llm import language_id
from farelake.llm.packing import encode_between_blanks


def test_capitals_with_every_combining_mark_keep_their_tokens():
    from tokenizers import Tokenizer

    text = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    theirs = Tokenizer.from_str(text)
    cases = [f"{chr(c)}{chr(m)}b {chr(c)}x" for c in range(ord("A"), ord("Z") + 1) for m in range(0x300, 0x370)]
    for case, ids in zip(cases, encode_between_blanks(pa.array(cases), text)):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(case, add_special_tokens=False).ids, ascii(case)


def test_signs_are_no_letters():
    assert language_id.spelled("² ½ ① 12_3") == []
    assert language_id.spelled("5 m² Ève") == ["m", "ève"]


@pytest.mark.parametrize("langs, kept", [([None] * 3, 3), (["en", None, None], 2)])
def test_documents_stay_if_none_has_a_language(spark, langs, kept):
    texts = ["the cat sat on the mat and the dog", "a dog on the mat", None]
    docs = spark.createDataFrame([(k, t, g, "x", 1) for k, (t, g) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, `a.b` string, rejected int")
    assert corpus_pipeline.in_known_languages(spark, docs, "").count() == kept
