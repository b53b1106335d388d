"""The tree of conversations against plain Python. All chat turns are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from farelake.llm import conversation_tree
from farelake.llm.conversation_tree import prefix_tree
from farelake.llm.queries import branched_conversations


def plain(rows):
    """Every node of the tree, from the members of each beginning."""
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    convs = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        convs[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[convs[c][:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(saved[p] for p in below)
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in m if convs[c] == p).encode()).hexdigest())
        for p, m in members.items()
    )


@pytest.mark.parametrize("block, listed", [(conversation_tree.BLOCK, conversation_tree.LISTED), (2, 3)])
def test_tree_equals_plain_python(spark, monkeypatch, block, listed):
    monkeypatch.setattr(conversation_tree, "BLOCK", block)
    monkeypatch.setattr(conversation_tree, "LISTED", listed)
    rnd = random.Random(block)
    rows = []
    for conv in [*range(0, 40), *range(100, 130), *range(250, 260)]:
        for turn in range(rnd.choice([1, 2, 3, 7, 8, 9, 20])):
            role = rnd.choice(["user", None]) if turn % 3 == 0 else "assistant"
            rows.append((conv, turn or None, role, rnd.choice(["yes", "no", "", None, "☃ né"]) if turn % 4 else "hello"))
    rows += [(300 + k, 1, "user", "the same") for k in range(25)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, id string, depth int")
    found = prefix_tree(branched_conversations(table.repartition(3))).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain(rows)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(branched_conversations(table)).collect() == []
