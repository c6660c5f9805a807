"""The prefix tree against one built from whole conversations. All turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from leadforge.llm import prefix_trie as module
from leadforge.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def head_of(conv):
    return zlib.crc32(str(conv).encode()) % 6


def expected(rows, rebuilt=True):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in own.items()}
    whole = {c: own.get(c - c % 100, [])[: head_of(c)] + t[head_of(c) :] for c, t in own.items()} if rebuilt else own
    members = defaultdict(list)
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []
    for node, convs in members.items():
        leaves = saved = 0
        below = [node]
        while below:
            one = below.pop()
            below += children[one]
            leaves += not children[one]
            saved += (len(members[one]) - 1) * len(one[-1][1]) if one else 0
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def run(spark, rows, rebuilt=True):
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("depth", "hash", "base")})
    own = F.col("conv_id")
    found = prefix_trie(table, own - own % 100, F.crc32(own.cast("string")) % 6) if rebuilt else prefix_trie(table)
    return sorted(tuple(r) for r in found.collect())


def invented(n, seed=2):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(450), n):
        if conv == 300:
            continue  # a base that doesn't exist
        for turn in range(2 if conv == 200 else rng.randrange(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["", "Hi.", "Ünï 😀", "Tell me more, please."])))
    rows += [(7, None, None, None), (8, None, "user", None), (None, 1, "user", "No conversation."), (9, 3, "user", "Twice."), (9, 3, "user", "Twice.")]
    rng.shuffle(rows)
    return rows


def test_equals_tree_of_whole_conversations(spark, monkeypatch):
    monkeypatch.setattr(module, "_IDS_AT_ONCE", 10)  # several pieces for one digest
    rows = invented(300)
    assert run(spark, rows) == expected(rows)


def test_long_conversation_is_added_up_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK", 16)
    rows = [(conv, turn, "user", f"turn {turn} " + "x" * (conv if turn > 60 else 0)) for conv in (1, 2, 3) for turn in range(100)]
    assert run(spark, rows, rebuilt=False) == expected(rows, rebuilt=False)


def test_colliding_hashes_are_found_and_mended(spark, monkeypatch):
    hashed = module._hashed

    def poor_at_first(turns, salt):
        return hashed(turns, salt) if salt > 1 else turns.withColumns({"hash": F.length("text").cast("bigint"), "check": F.lit(salt).cast("bigint")})

    monkeypatch.setattr(module, "_hashed", poor_at_first)
    rows = [(1, 0, "user", "abc"), (2, 0, "user", "abd"), (3, 0, "user", "abc"), (3, 1, "user", "more")]
    assert run(spark, rows, rebuilt=False) == expected(rows, rebuilt=False)


def test_empty_table(spark):
    assert run(spark, []) == []
