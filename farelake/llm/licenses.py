"""Licence statements in documents.

An Aho-Corasick automaton passes over each text once and finds licence phrases
and identifier tags by their words, whatever stands between the words. The
expression after an identifier tag, such as `(MIT OR Apache-2.0) AND GPL-2.0-only
WITH Classpath-exception-2.0`, is parsed with operator precedence and evaluated:
a choice is open if either side is, a combination only if both are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.texts import struct_array, struct_of, text_slices

# Phrases that name a licence.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further wording of licences and notices, and how sure it makes of the licence.
NOTICES = {
    "permission is hereby granted free of charge to any person": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.8),
    "eclipse public license": ("epl", 0.8),
    "boost software license": ("bsl", 0.8),
    "bsd license": ("bsd", 0.6),
    "licensed under cc by": ("cc-by", 0.8),
    "licensed under cc by sa": ("cc-by-sa", 0.8),
    "licensed under cc by nc": ("cc-by-nc", 0.8),
    "licensed under cc0": ("cc0", 0.8),
    "creative commons attribution": ("cc-by", 0.6),
    "released into the public domain": ("public-domain", 0.6),
}
NAME_WEIGHT, TAG_WEIGHT = 0.6, 0.95
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)", re.I)

# Licences whose terms leave use and redistribution open.
OPEN = frozenset({"mit", "apache", "bsd", "isc", "zlib", "bsl", "cc0", "cc-by", "unlicense", "0bsd"})

# Families of licences that identifiers name, without their versions.
FAMILIES = frozenset(
    """
    0bsd aal afl agpl apache apsl artistic beerware blueoak bsd bsl busl cc-by cc-by-nc cc-by-nc-nd
    cc-by-nc-sa cc-by-nd cc-by-sa cc-pddc cc0 cddl cecill cecill-b cecill-c cpal cpl curl ecl efl elastic epl
    etalab eudatagrid eupl fsfap fsful ftl gfdl gpl hpnd icu ijg imagemagick intel ipa ipl isc json lgpl libpng
    libtiff lpl lppl mit mit-cmu motosoto mpl ms-pl ms-rl mulanpsl naumen ncsa ngpl nokia npl ntp odbl odc-by
    ofl ogl-uk oldap openssl osl pddl php postgresql psf python qpl rpl rpsl ruby sgi-b sissl sleepycat spl
    sspl tcl unicode unicode-dfs unlicense upl vim vsl w3c watcom wtfpl x11 xnet zend zlib zpl
    """.split()
)
# Licences that a project defines itself are named with this in front.
OWN = "licenseref-"

LONG, STRING = T.LongType(), T.StringType()
FOUND = struct_of(
    n_words=LONG, n_base=LONG, first_word=LONG, last_word=LONG, base_labels=STRING, labels=STRING,
    is_open=T.BooleanType(), score=T.DoubleType(),
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")

# Bytes to words: small letters, digits and all bytes beyond ASCII; the rest are blanks.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def label_of(identifier: str) -> str:
    """The licence family of an identifier: its name without the version."""
    return re.split(r"-(?=\d)|\+$", identifier.lower())[0]


def evaluate(expression: str, is_open: Callable[[str], bool] = OPEN.__contains__) -> tuple[set[str], bool]:
    """The licences that an expression names, and whether its terms are open.

    Reads as much of the text as forms an expression. An exception after
    `with` leaves its licence as it is. A word that is no known identifier ends
    the expression. Text that is no expression is not open.
    """
    values: list[bool] = []
    waiting: list[str] = []
    labels: set[str] = set()
    operand = True  # whether a licence or "(" is due

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(left if operator == "with" else left or right if operator == "or" else left and right)

    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in PRECEDENCE and word != ")":
            exception = bool(waiting) and waiting[-1] == "with"
            label = label_of(word)
            if not exception and label not in FAMILIES and not label.startswith(OWN):
                break
            if not exception:
                labels.add(label)
            values.append(is_open(label))
            operand = False
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and word in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return labels, False
    while waiting:
        apply()
    return labels, values[0]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {**NAMES, **NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """The fields of `FOUND` for one text."""
    words = text.encode().translate(_WORD_BYTES).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    places: list[int] = []
    base: set[str] = set()
    more: set[str] = set()
    doubt, tagged = 1.0, False
    notices: dict[int, str] = {}
    at = word = 0
    for end, phrase in _automaton().iter(line):
        if phrase in NAMES:
            # Names end in order, but a longer one can begin before the last.
            begin = end - len(phrase) - 1
            word += line.count(" ", at, begin) if begin >= at else -line.count(" ", begin, at)
            at = begin
            places.append(word)
            if NAMES[phrase] not in base:
                doubt *= 1 - NAME_WEIGHT
            base.add(NAMES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            notices[end - len(phrase)] = phrase  # of those that begin alike, the longest comes last
    for label, weight in {NOTICES[phrase] for phrase in notices.values()}:
        doubt *= 1 - weight
        more.add(label)
    is_open = bool(base | more) and (base | more) <= OPEN
    if tagged:
        # Tags that name no licence say nothing; the others hold together.
        named = [(labels, terms) for labels, terms in map(evaluate, TAG_LINE.findall(text)) if labels]
        more = more.union(*(labels for labels, _ in named))
        is_open = all(terms for _, terms in named) if named else is_open
        doubt *= (1 - TAG_WEIGHT) ** len(named)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | more)), is_open, 1 - doubt,
    )


@F.arrow_udf(FOUND)
def license_statements(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Licence statements of a text, as a struct; null counts as empty.

    `n_words`; how often licence names occur (`n_base`) and the first and last
    word they begin at; the licences named (`base_labels`) and all licences
    found (`labels`), sorted and joined by commas; whether the terms are open;
    and how sure the evidence is (`score`).
    """
    for batch in texts:
        rows = [scan(t or "") for part in text_slices(batch) for t in part.to_pylist()]
        yield struct_array(rows, FOUND)
