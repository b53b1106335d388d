"""The tree of all beginnings that conversations share.

Each different sequence of first turns is a node; the conversations that begin
with it are its members. Conversations are first grouped by digests of whole
blocks of turns. A block that no other one competes with has the same members at
each of its turns; only where several blocks follow the same beginning are the
turns in them told apart. No step gathers the members of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.texts import stored

# Turns hashed together.
BLOCK = 8
# Ids of members joined into one text before the digest of all is taken.
LISTED = 4096

ROOT = bytes(16)
NO_MEMBERS = hashlib.sha256().hexdigest()

BLOCKS = (
    "conv_id long, depth long, start binary, stop binary, turns array<binary>, chars array<bigint>, last boolean"
)


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that tell turns with another role or text apart."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def blocks_of(turns: DataFrame) -> DataFrame:
    """Every conversation as blocks of up to `BLOCK` turns, from rows (conv_id, place, turn, chars).

    A conversation has a row without a `turn` before its turns, so one without any
    still gives a block, which is empty. `start` and `stop` are digests of all
    turns before and up to the end of a block. Rows stream through: the length of
    a conversation is not bounded by memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, start, held, chars, out = None, 0, ROOT, [], [], []

        def close(last: bool) -> None:
            nonlocal depth, start, held, chars
            stop = hashlib.md5(start + b"".join(held)).digest() if held else start
            out.append((conv, depth, start, stop, held, chars, last))
            depth, start, held, chars = depth + len(held), stop, [], []

        def batch_of() -> pa.RecordBatch:
            names = ["conv_id", "depth", "start", "stop", "turns", "chars", "last"]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        for batch in batches:
            for c, turn, n in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "turn", "chars"))):
                if turn is None:
                    if conv is not None:
                        close(True)
                    conv, depth, start = c, 0, ROOT
                    continue
                if len(held) == BLOCK:
                    close(False)
                held.append(turn)
                chars.append(n)
            if out:
                yield batch_of()
                out.clear()
        if conv is not None:
            close(True)
            yield batch_of()

    # By a hash, not by the id itself: where the rows come from a union of parts that are
    # already dealt by id, Spark would leave this step out, but join these parts unevenly.
    dealt = turns.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "place")
    return dealt.select("conv_id", "turn", "chars").mapInArrow(run, BLOCKS)


def _each_turn(blocks: DataFrame, *keep: str) -> DataFrame:
    """One row for each turn of each block: its node `id`, `parent`, `depth` and `chars`."""

    def node(k: Column) -> Column:
        digest = F.unhex(F.md5(F.aggregate(F.slice("turns", 1, k), F.col("start"), lambda all_, t: F.concat(all_, t))))
        return F.when(k == 0, F.col("start")).otherwise(digest)

    ids = F.transform(F.sequence(F.lit(0), F.size("turns")), node)
    rows = blocks.where(F.size("turns") > 0).select(*keep, "depth", "chars", ids.alias("ids"))
    rows = rows.select(*keep, "depth", "ids", F.posexplode("chars").alias("k", "chars"))
    return rows.select(
        *keep, F.get("ids", F.col("k") + 1).alias("id"), F.get("ids", F.col("k")).alias("parent"),
        (F.col("depth") + F.col("k") + 1).alias("depth"), "chars",
    )


def nodes_of(blocks: DataFrame) -> DataFrame:
    """All nodes below the root: id, parent, depth, chars, n_convs and the smallest member."""
    different = stored(
        blocks.groupBy("start", "stop", "depth", "turns", "chars").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
        ),
        "turn-blocks",
    )
    full = different.where(F.size("turns") > 0)
    alone = full.groupBy("start").agg(F.count("*").alias("n"), F.min("stop").alias("stop")).where("n = 1").select("stop")
    clear = _each_turn(full.join(alone, "stop", "left_semi"), "n_convs", "conv_id")
    diverging = _each_turn(full.join(alone, "stop", "left_anti"), "n_convs", "conv_id")
    merged = diverging.groupBy("id", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return merged.unionByName(clear)


def _subtrees(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per node, the sums of `leaf` and `saved` over its subtree.

    Each node counts for its smallest member only. A conversation then adds, at
    every node on its way, what counts for it from there on: a running sum along
    the conversation, and a sum over conversations.
    """
    counted = nodes.select("conv_id", "depth", "leaf", "saved")
    ways = _each_turn(blocks.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi"), "conv_id")
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    added = ways.select("conv_id", "depth", "id").join(counted, ["conv_id", "depth"], "left").select(
        "id", F.sum(F.coalesce("leaf", F.lit(0))).over(onward).alias("leaf"),
        F.sum(F.coalesce("saved", F.lit(0))).over(onward).alias("saved"),
    )
    return added.groupBy("id").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _runs(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[tuple[bytes, list]]:
    """Values of the second column of neighbouring rows with the same id, at most `most` at once."""
    own, held = None, []
    for batch in batches:
        for node, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if held and (node != own or len(held) == most):
                yield own, held
                held = []
            own = node
            held.append(value)
    if held:
        yield own, held


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined `conv_id`s of each `id`.

    The ids are sorted and joined into longer texts over all tasks. One task then
    only reads these texts in order, however many conversations end alike.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for node, convs in _runs(batches, LISTED):
            rows.append((node, convs[0], ",".join(map(str, convs))))
            if len(rows) == LISTED:
                yield pa.RecordBatch.from_pydict(dict(zip(("id", "first", "members"), map(list, zip(*rows)))))
                rows = []
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("id", "first", "members"), map(list, zip(*rows)))))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = None, None
        for batch in batches:
            done = []
            for node, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == own:
                    total.update(b",")
                else:
                    if own is not None:
                        done.append((own, total.hexdigest()))
                    own, total = node, hashlib.sha256()
                total.update(members.encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(("id", "ends_sha256"), map(list, zip(*done)))))
        if own is not None:
            yield pa.RecordBatch.from_pydict({"id": [own], "ends_sha256": [total.hexdigest()]})

    sorted_ = ends.select("id", "conv_id").repartitionByRange("id", "conv_id").sortWithinPartitions("id", "conv_id")
    texts = sorted_.mapInArrow(join, "id binary, first long, members string")
    dealt = texts.repartition("id").sortWithinPartitions("id", "first").select("id", "members")
    return dealt.mapInArrow(digest, "id binary, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """All nodes of the tree, from rows (conv_id, place, turn, chars); see `blocks_of`.

    A node goes by its smallest member and its depth. n_leaves and saved_tokens are
    sums over its subtree: of nodes without children, and of the code points that
    need not be read again when members share their last turn. ends_sha256 is the
    digest of the conversations that end there. Without conversations there is no
    node, not even a root.
    """
    blocks = stored(blocks_of(turns), "conversations")
    below = nodes_of(blocks)
    children = below.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "id")
    below = stored(
        below.join(children, "id", "left").select(
            "id", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaf"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ),
        "turn-nodes",
    )
    sums = _subtrees(below, blocks)
    everything = below.agg(
        F.greatest(F.coalesce(F.sum("leaf"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"),
        F.count_if(F.col("depth") == 1).alias("n_children"),
    )
    whole = blocks.where("depth = 0").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = whole.where("n_convs > 0").join(F.broadcast(everything)).select(
        F.lit(ROOT).alias("id"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
    )
    nodes = below.drop("leaf", "saved").join(sums, "id").unionByName(root)
    parents = below.select("id", "conv_id").union(root.select("id", "conv_id")).toDF("parent", "parent_conv_id")
    ends = member_digests(blocks.where("last").select(F.col("stop").alias("id"), "conv_id"))
    return nodes.join(parents, "parent", "left").join(ends, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
