"""Repeated and nearly repeated lines across documents, by an exact set-similarity join.

A line is the set of its words. Two lines match if the words that they share are
at least 80 % of all words in either. The words of each line are put in order of
rarity; lines that match then share one of their first few words. Lines that
meet at such a word are compared by size, position and a short signature before
their words are. Of matching lines the later ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.texts import held, stored, text_slices
from farelake.llm.words import HASHED_BYTES, MIX, range_hashes

SIMILARITY = 0.8

# Words are counted in so many buckets, whose table every task receives.
BUCKETS = 1 << 22
# Counts below this are not handed on by a task. They only affect the order of
# words, and any order finds the same matches.
COUNTED = 4
# Earlier lines that a line proposes at each of its leading words, at first.
PROPOSED = 2

# Up to this many rows of one or two numbers are sent whole to every task.
BROADCAST_ROWS = 1_000_000

_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# A line's signature: in each of 256 bits, whether an odd number of its words fall there.
SIGNATURE = ["bits0", "bits1", "bits2", "bits3"]

LINES = (
    "doc long, doc_id long, line int, words_hash long, "
    + "".join(f"{c} long, " for c in SIGNATURE)
    + "size long, words array<long>"
)
CANDIDATES = "later long, earlier long, differ long, more boolean"


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, A-Z in lower case, and the line it is in.

    Lines are numbered through all texts.
    """
    data = np.frombuffer(("\n".join(texts) + "\n").encode().lower(), np.uint8)
    edge = np.flatnonzero(np.diff(_BLANK[data], prepend=True))
    start, end = edge[::2], edge[1::2]
    return range_hashes(data, start, end), np.cumsum(data == 10, dtype=np.int32)[start]


def count_words(docs: DataFrame) -> np.ndarray:
    """How common the words of each bucket are: 0 for rare ones, then powers of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text"), HASHED_BYTES):
                keys, _ = word_hashes([t or "" for t in part.to_pylist()])
                np.add.at(counts, (keys % np.uint64(BUCKETS)).astype(np.int64), 1)
        bucket = np.flatnonzero(counts >= COUNTED)
        yield pa.RecordBatch.from_pydict({"bucket": bucket, "n": counts[bucket]})

    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = found.select("bucket", F.log2("n").cast("int").alias("level")).toArrow()
    common = np.zeros(BUCKETS, np.uint8)
    common[table["bucket"].to_numpy()] = table["level"].to_numpy()
    return common


def leading(size: np.ndarray) -> np.ndarray:
    """How many of a line's rarest words a matching line must share one of."""
    return size - np.ceil(size * SIMILARITY - 1e-9).astype(np.int64) + 1


def lines_of(docs: DataFrame, common: np.ndarray, wanted: np.ndarray | None = None) -> DataFrame:
    """Every line that has a word, with its leading words from the rarest on.

    With `wanted`, which marks buckets of documents and of `words_hash`, only the
    lines of those buckets, with all their words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, wanted = shared.value
        for batch in batches:
            at = 0
            if wanted is not None:
                doc = batch.column("doc").to_numpy().view(np.uint64)
                batch = batch.filter(pa.array(wanted[0][doc % np.uint64(BUCKETS)]))
            for part in text_slices(batch.column("text"), HASHED_BYTES):
                texts = [t or "" for t in part.to_pylist()]
                key, line = word_hashes(texts)
                # The commonness leads, so the order of the numbers is that of rarity.
                word = (level[key % np.uint64(BUCKETS)].astype(np.uint64) << np.uint64(56)) | (key >> np.uint64(8))
                order = np.lexsort((word, line))
                word, line, key = word[order], line[order], key[order]
                new = (np.diff(word, prepend=~word[:1]) != 0) | (np.diff(line, prepend=-1) != 0)
                word, line, key = word[new], line[new], key[new]
                start = np.flatnonzero(np.diff(line, prepend=-1))
                size = np.diff(start, append=len(line))
                if len(start):
                    total = np.add.reduceat(key * MIX ^ (key >> np.uint64(7)), start)
                    bit, part = np.uint64(1) << (key >> np.uint64(58)), (key >> np.uint64(56)) & np.uint64(3)
                    signature = [np.bitwise_xor.reduceat(np.where(part == k, bit, 0), start) for k in range(4)]
                    keep = np.ones(len(size), bool) if wanted is None else wanted[1][total % np.uint64(BUCKETS)]
                    taken = np.where(keep, leading(size) if wanted is None else size, 0)
                    inside = np.arange(len(word)) - np.repeat(start, size) < np.repeat(taken, size)
                    first = np.cumsum([0, *(t.count("\n") + 1 for t in texts)])
                    number = line[start[keep]]
                    row = np.searchsorted(first, number, side="right") - 1
                    origin = pa.array(at + row)
                    offsets = np.concatenate([[0], np.cumsum(taken[keep])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc").take(origin), batch.column("doc_id").take(origin),
                         pa.array((number - first[row]).astype(np.int32)), pa.array(total[keep].view(np.int64)),
                         *(pa.array(s[keep].view(np.int64)) for s in signature), pa.array(size[keep]),
                         pa.ListArray.from_arrays(offsets, word[inside].view(np.int64))],
                        names=["doc", "doc_id", "line", "words_hash", *SIGNATURE, "size", "words"],
                    )
                at += len(texts)

    return docs.select(identity().alias("doc"), F.col("doc_id").cast("long"), "text").mapInArrow(run, LINES)


def identity() -> Column:
    """Tells documents apart, also where a doc_id is null or repeats with another text."""
    return F.xxhash64("doc_id", "text")


def _partnered(word: np.ndarray, size: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which lines meet one at the same word whose size lets the two match.

    The words from `place` on must suffice for what both share, so a line that
    first meets others at a late word needs smaller ones. Lines made from one
    template are of one size and meet late: none of them is compared.
    """
    group = np.cumsum(np.diff(word, prepend=~word[:1]) != 0) << 32
    least = np.ceil(size * SIMILARITY - 1e-6).astype(np.int64)
    most = np.floor((size - place) * (1 + SIMILARITY) / SIMILARITY - size + 1e-6).astype(np.int64)
    sizes = np.sort(group + size)
    fit = np.searchsorted(sizes, group + most, side="right") - np.searchsorted(sizes, group + least)
    return fit > (most >= size)  # the line itself fits as well


def _propose(postings: pa.Table, most: int | None) -> pa.RecordBatch:
    """Pairs of lines at the same word that may match, from postings in order of word and age.

    Each line looks back over the earlier ones until it has `most` to propose.
    Lines that do not ask look for nothing.
    """
    word, line, signature, packed = (postings[c].to_numpy() for c in postings.column_names)
    signature = signature.view(np.uint64)
    size, place, asks = packed >> 32, (packed >> 1) & 0x7FFFFFFF, packed & 1 == 1
    fit = _partnered(word, size, place)
    word, line, signature, size, place, asks = (x[fit] for x in (word, line, signature, size, place, asks))
    start = np.flatnonzero(np.diff(word, prepend=~word[:1]))
    before = np.arange(len(word)) - np.repeat(start, np.diff(start, append=len(word)))
    open_ = np.flatnonzero((before > 0) & asks)
    found = np.zeros(len(word), np.int64)
    none = np.zeros(0, np.int64)
    pairs, back = [(none, none, none)], 1
    while len(open_):
        other = open_ - back
        both = size[open_] + size[other]
        # What two lines of these sizes share if they match.
        needed = np.ceil(both * SIMILARITY / (1 + SIMILARITY) - 1e-9)
        # Lines that match are proposed at the first word that they share, so all
        # shared words are among those from there on.
        most_shared = np.minimum(size[open_] - place[open_], size[other] - place[other])
        differ = np.bitwise_count(signature[open_] ^ signature[other])
        hit = (np.minimum(size[open_], size[other]) >= needed) & (most_shared >= needed)
        hit &= (differ <= both - 2 * needed) & (line[open_] != line[other])
        pairs.append((open_[hit], other[hit], differ[hit].astype(np.int64)))
        found[open_[hit]] += 1
        back += 1
        more = before[open_] >= back
        if most is not None:
            more &= found[open_] < most
        open_ = open_[more]
    later, earlier, differ = (np.concatenate(x) for x in zip(*pairs))
    full = found[later] >= (np.inf if most is None else most)
    return pa.RecordBatch.from_arrays(
        [pa.array(line[later]), pa.array(line[earlier]), pa.array(differ), pa.array(full)],
        names=["later", "earlier", "differ", "more"],
    )


def candidates(sets: DataFrame, asks: Column, most: int | None, words: DataFrame | None = None) -> DataFrame:
    """Pairs of lines that meet at a leading word, one of `words` if given, and
    pass all filters; see `_propose`. Lines go by their `age`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of a word that may go on in the next batch
        for batch in batches:
            word = batch.column(0).to_numpy()
            if not len(word):
                continue
            cut = int(np.flatnonzero(np.diff(word, prepend=~word[:1]))[-1])
            if cut or (waiting and waiting[-1].column(0)[-1].as_py() != word[0]):
                yield _propose(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), most)
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield _propose(pa.Table.from_batches(waiting), most)

    places = F.posexplode("words").alias("place", "word")
    # Of the signature only 64 bits travel with each word.
    folded = reduce(Column.bitwiseXOR, map(F.col, SIGNATURE)).alias("signature")
    postings = sets.select("age", folded, "size", asks.cast("long").alias("asks"), places)
    if words is not None:
        postings = postings.join(words, "word", "left_semi")
    # Size, place and question share a column: these rows are many.
    packed = F.shiftleft("size", 32) + F.col("place").cast("long") * 2 + F.col("asks")
    dealt = postings.select("word", "age", "signature", packed.alias("packed")).repartition("word")
    return dealt.sortWithinPartitions("word", "age").mapInArrow(run, CANDIDATES)


def _small(df: DataFrame) -> DataFrame:
    """`df` with a hint to send it whole to every task, if it has few enough rows for that."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The pairs (later, earlier) whose words are similar enough."""
    ages = sets.select("age", F.struct("words_hash", "first.doc", "size", *SIGNATURE).alias("of"))
    met = pairs.join(ages.toDF("later", "l"), "later").join(ages.toDF("earlier", "e"), "earlier")
    # The whole signature spares the words of most pairs that do not match.
    differ = sum(F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"e.{c}"))) for c in SIGNATURE)
    both = F.col("l.size") + F.col("e.size")
    close = met.where(differ <= both - 2 * F.ceil(both * (SIMILARITY / (1 + SIMILARITY)) - F.lit(1e-9)))
    lines = (F.struct(F.col(f"{c}.doc").alias("doc"), F.col(f"{c}.words_hash").alias("line")).alias(c) for c in "le")
    pairs = stored(close.select("later", "earlier", *lines), "line-pairs")
    # Of a fixed size; it only spares texts and words that the joins would leave out anyway.
    wanted = np.zeros((2, BUCKETS), bool)
    for k, c in enumerate(("doc", "line")):
        bucket = F.explode(F.array(*(F.pmod(f"{side}.{c}", F.lit(BUCKETS)) for side in "le"))).alias("b")
        wanted[k][pairs.select(bucket).distinct().toArrow()["b"].to_numpy()] = True
    words = lines_of(docs, common, wanted).groupBy("words_hash").agg(F.first("words").alias("words"))
    pairs = pairs.select("later", "earlier", F.col("l.line").alias("x"), F.col("e.line").alias("y"))
    both = pairs.join(words.toDF("x", "a"), "x").join(words.toDF("y", "b"), "y")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared >= SIMILARITY * (F.size("a") + F.size("b") - shared)).select("later", "earlier")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line to remove: `doc` (see `identity`), `line` from 0, and `copy_of`.

    A line is removed if an earlier one matches it, in order of doc_id and line;
    documents without an id come first. Blank lines stay. `copy_of` is the doc_id that has the
    earlier line. Equal rows count as one document.
    """
    common = count_words(docs)
    with held(lines_of(docs, common), "lines") as every:
        distinct = every.groupBy("words_hash").agg(
            F.min(F.struct("doc_id", "line", "doc")).alias("first"),
            *(F.first(c).alias(c) for c in (*SIGNATURE, "size", "words")),
        )
        sets = stored(distinct.orderBy("first").withColumn("age", F.monotonically_increasing_id()), "line-sets")
        occurring = stored(every.select("doc", "doc_id", "line", "words_hash"), "line-places")
    # The most alike of the proposed lines is verified first, the others if it fails.
    proposed = stored(
        candidates(sets, F.lit(True), PROPOSED).groupBy("later").agg(
            F.min(F.struct("differ", "earlier"))["earlier"].alias("earlier"),
            (F.max("more") | (F.min("earlier") != F.max("earlier"))).alias("more"),
        ),
        "line-pairs",
    )
    matched = stored(_verified(proposed.select("later", "earlier"), sets, docs, common), "line-matches")
    rest = stored(proposed.where("more").select("later").join(matched, "later", "left_anti"), "line-rest")
    if not rest.isEmpty():
        asking = sets.join(_small(rest), sets["age"] == rest["later"], "left")
        words = stored(asking.where("later is not null").select(F.explode("words").alias("word")).distinct(), "words")
        pairs = candidates(asking, F.col("later").isNotNull(), None, _small(words))
        matched = matched.union(_verified(pairs.select("later", "earlier").distinct(), sets, docs, common))
    places = sets.select("age", "words_hash", "first")
    origin = matched.join(places.select(F.col("age").alias("earlier"), F.col("first").alias("of")), "earlier")
    known = places.join(
        origin.groupBy("later").agg(F.min("of").alias("of")), places["age"] == F.col("later"), "left"
    ).select("words_hash", "first", "of")
    occurring = occurring.join(known, "words_hash")
    repeated = F.struct("doc_id", "line", "doc") != F.col("first")
    return occurring.where(repeated | F.col("of").isNotNull()).select(
        "doc", "line", F.coalesce("of", "first")["doc_id"].alias("copy_of")
    ).distinct()


def removed_by_document(docs: DataFrame) -> DataFrame:
    """`doc` and its `removed` lines, an array of (line, copy_of) in order."""
    lines = repeated_lines(docs).groupBy("doc", "line").agg(F.min("copy_of").alias("copy_of"))
    return lines.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("line", "copy_of"))).alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with the repeated lines taken out of `text`.

    Documents of which nothing but blanks is left go; those that lost no line
    stay as they are, also if their text is null or empty.
    """
    removed = removed_by_document(docs).select(F.col("doc").alias("key"), F.col("removed.line").alias("gone"))
    whole = docs.select(F.struct("*").alias("d"), identity().alias("key")).join(removed, "key", "left")
    lines = F.filter(F.split("d.text", "\n", -1), lambda _, k: ~F.array_contains("gone", k))
    text = F.when(F.col("gone").isNull(), F.col("d.text")).otherwise(F.array_join(lines, "\n"))
    rows = whole.select("d", text.alias("t"), "gone").where("gone is null or t rlike '[^ \\\\t-\\\\r]'")
    return rows.select(*((F.col("t") if c == "text" else F.col("d").getField(c)).alias(c) for c in docs.columns))
