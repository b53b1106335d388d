"""Language of a text, by character language models.

Each language has an interpolated Kneser-Ney model of the letters of its words,
kept as sorted arrays of hashed character sequences. A text belongs to the
language whose model gives it the lowest cross-entropy per letter, unless even
that is higher than texts of the language show.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.texts import WordMemo, stored, struct_array, struct_of, text_slices

ORDER = 4
UNDETERMINED = "und"

# Labelled documents that the models learn from; more would hardly add sequences.
LEARNING_DOCS = 100_000
# Learning documents scored to set the rejection limits.
CALIBRATION_DOCS = 5_000
# Distinct words that a task counts before it hands on their sequences.
COUNTED_WORDS = 1 << 18
# Words whose scores a worker remembers; there is one score for each language.
SCORED_WORDS = 1 << 18

LETTERS = re.compile(r"[^\W\d_]+")


def spelled(text: str) -> list[str]:
    """The runs of letters in a text, in lower case, accents joined to their letters."""
    words = LETTERS.findall(normalize("NFC", text.lower()))
    if all(map(str.isalpha, words)):
        return words
    # Signs such as a raised two or a half count as parts of words, but are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


START, END = "\x02", "\x03"
PREDICTION = struct_of(
    lang=T.StringType(), score=T.DoubleType(), cross_entropy=T.DoubleType(), letters=T.LongType(),
    rejected=T.BooleanType(),
)


def windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `ORDER` characters in each padded word, and the word it is from.

    A run ends at each letter and at the end of the word; the characters before
    a word are `START`.
    """
    pad = START * (ORDER - 1)
    codes = np.frombuffer("".join(pad + w + END for w in words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    ends = np.arange(len(word)) + (word + 1) * (ORDER - 1)
    return codes[ends[:, None] + np.arange(1 - ORDER, 1)], word


def hashed(runs: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of characters."""
    key = np.full(len(runs), runs.shape[1], np.uint64)
    for column in runs.T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, of = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(of, values, len(distinct))


class KneserNey:
    """One language's model, from its distinct runs of `ORDER` characters and their counts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, alphabet: int):
        self.levels = []
        self.unseen = 1.0 / alphabet
        for size in range(ORDER, 0, -1):
            keys, of = hashed(runs), counts.astype(float)
            order = np.argsort(keys)
            once, twice = (np.count_nonzero(counts == k) for k in (1, 2))
            discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
            context = hashed(runs[:, :-1])
            totals = _summed(context, of)
            followers = _summed(context, np.ones(len(runs)))[1]
            self.levels.append((keys[order], of[order], *totals, followers, discount))
            # A shorter run counts once for each character seen before it.
            shorter, first, counts = np.unique(hashed(runs[:, 1:]), return_index=True, return_counts=True)
            runs = runs[first, 1:]
        self.levels.reverse()

    def log_probability(self, runs: np.ndarray) -> np.ndarray:
        """Of each run's last character, given those before it."""
        p = np.full(len(runs), self.unseen)
        for size, (keys, counts, contexts, totals, followers, discount) in enumerate(self.levels, 1):
            own = runs[:, -size:]
            context = hashed(own[:, :-1])
            total = _lookup(contexts, totals, context)
            seen = np.maximum(_lookup(keys, counts, hashed(own)) - discount, 0)
            left = discount * _lookup(contexts, followers, context)
            p = np.where(total > 0, (seen + left * p) / np.maximum(total, 1), p)
        return np.log(p)


@dataclass
class LanguageModels:
    """The models of all learned languages, with their rejection limits.

    `most` is the cross-entropy up to which a long text belongs to a language;
    a text may lie above it by `spread` over the root of its letters.
    """

    names: list[str]
    models: list[KneserNey]
    most: np.ndarray
    spread: np.ndarray

    def __post_init__(self) -> None:
        self.memo = WordMemo(self._score_words, SCORED_WORDS)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "memo"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _score_words(self, chunks: list[str]) -> Iterator[bytes]:
        """For each piece of text: its log-probability by language, letters and characters scored."""
        found = [spelled(c) for c in chunks]
        words = [w for own in found for w in own]
        scores = np.zeros((len(chunks), len(self.names) + 2))
        if words:
            runs, word = windows(words)
            _, first, of = np.unique(hashed(runs), return_index=True, return_inverse=True)
            owner = np.repeat(np.arange(len(chunks)), [len(own) for own in found])[word]
            for k, model in enumerate(self.models):
                scores[:, k] = np.bincount(owner, model.log_probability(runs[first])[of], len(chunks))
            scores[:, -2] = np.bincount(owner, runs[:, -1] != ord(END), len(chunks))
            scores[:, -1] = np.bincount(owner, minlength=len(chunks))
        return map(bytes, scores.astype(np.float32))

    def predict(self, texts: list[str]) -> Iterator[tuple]:
        """The fields of `PREDICTION` for each text."""
        words = [t.split() for t in texts]
        self.memo.learn(w for text in words for w in text)
        for text in words:
            rows = np.frombuffer(b"".join(map(self.memo.__getitem__, text)), np.float32)
            *total, letters, scored = rows.reshape(-1, len(self.names) + 2).sum(axis=0, dtype=float)
            if not letters or not self.names:
                yield UNDETERMINED, 0.0, None, int(letters), True
                continue
            entropy = -np.array(total) / scored
            best = int(entropy.argmin())
            over = entropy[best] - self.most[best] - self.spread[best] / np.sqrt(letters)
            share = 1 / np.exp(entropy[best] - entropy).sum()
            yield self.names[best], float(share), float(entropy[best]), int(letters), bool(over > 0)


def count_sequences(docs: DataFrame) -> DataFrame:
    """How often each run of characters occurs in the words of each `lang`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, chunks in counted.items():
                weights = Counter()
                for chunk, n in chunks.items():
                    for word in spelled(chunk):
                        weights[word] += n
                if not weights:
                    continue
                runs, word = windows(list(weights))
                keys, first, of = np.unique(hashed(runs), return_index=True, return_inverse=True)
                total = np.bincount(of, np.fromiter(weights.values(), float, len(weights))[word], len(keys))
                text = runs[first].tobytes().decode("utf-32-le")
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(keys),
                     "run": [text[k : k + ORDER] for k in range(0, len(text), ORDER)],
                     "n": total.astype(np.int64)}
                )
            counted.clear()

        for batch in batches:
            langs, start = batch.column("lang").to_pylist(), 0
            for part in text_slices(batch.column("text")):
                for lang, text in zip(langs[start:], part.to_pylist()):
                    counted[lang].update(text.split())
                start += len(part)
                if sum(map(len, counted.values())) > COUNTED_WORDS:
                    yield from flush()
        yield from flush()

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    return known.mapInArrow(run, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _picked(docs: DataFrame, about: int) -> DataFrame:
    """About so many of the documents with a language, by a hash of their text."""
    known = docs.where("lang is not null and text is not null")
    share = min(1.0, about / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))


def learn(docs: DataFrame, learning_docs: int = LEARNING_DOCS, calibration_docs: int = CALIBRATION_DOCS) -> LanguageModels:
    """Models of every `lang`, from the words of about `learning_docs` documents.

    Their whole texts are used, and every sequence in them. Rows without a text or
    a language teach nothing; without any, the models are empty and every text is
    undetermined. The rejection limits come from about `calibration_docs` documents.
    """
    counts = stored(count_sequences(_picked(docs, learning_docs)), "sequences")
    table = counts.toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    joined = "".join(table["run"].to_pylist()).encode("utf-32-le")
    runs = np.frombuffer(joined, np.uint32).reshape(-1, ORDER)
    n = table["n"].to_numpy()
    names = sorted(set(langs))
    alphabet = len(np.unique(runs)) + 1
    models = [KneserNey(runs[langs == name], n[langs == name], alphabet) for name in names]
    none = np.zeros(len(names))
    found = LanguageModels(names, models, none, none)
    return calibrated(found, docs, calibration_docs) if names else found


def calibrated(models: LanguageModels, docs: DataFrame, sample: int) -> LanguageModels:
    """`models` with limits that hardly any document of their own language passes.

    A text is rejected once it is closer to letters at random than to what texts
    of the language show; short texts get as much room as known ones need.
    """
    picked = _picked(docs, sample)
    scored = picked.select(F.col("lang").alias("own"), language(F.col("text"), models).alias("p"))
    rows = scored.where("p.lang = own").select("own", "p.cross_entropy", "p.letters").collect()
    most, spread = np.full(len(models.names), np.inf), np.zeros(len(models.names))
    for k, (name, model) in enumerate(zip(models.names, models.models)):
        own = np.array([(r.cross_entropy, r.letters) for r in rows if r.own == name]).reshape(-1, 2)
        if len(own):
            usual = float(np.median(own[:, 0]))
            most[k] = (usual - np.log(model.unseen)) / 2
            spread[k] = max(0.0, float(((own[:, 0] - usual) * np.sqrt(own[:, 1])).max()))
    return LanguageModels(models.names, models.models, most, spread)


def language(text: Column, models: LanguageModels) -> Column:
    """The language of a text, as a struct of type `PREDICTION`.

    `score` is the language's share among all learned ones, from their
    cross-entropies. A null text, or one without a letter, is undetermined and
    rejected.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf(PREDICTION)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [
                row
                for part in text_slices(batch)
                for row in shared.value.predict([t or "" for t in part.to_pylist()])
            ]
            yield struct_array(rows, PREDICTION)
        shared.value.memo.forget()

    return run(text)
