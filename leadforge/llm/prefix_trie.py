"""The prefix tree of conversations that share their beginnings.

A conversation may start with the first turns of another one (its base) and go on with its
own. Such a conversation is never put together as text. Every turn is hashed once, a sequence
of turns has the sum of its turns' hashes (each mixed with its depth) as its fingerprint, and
the fingerprint of a rebuilt conversation is that of the base's head plus that of its own
rest. Equal fingerprints at one depth make a node of the tree.

Fingerprints are checked, not trusted: a node's members must agree in their last turn's hash,
and stored turns that stand for each other must have equal texts. If any do not, everything
is hashed anew with another salt.

Sums over subtrees need no walk along the tree. The smallest member of a node represents it,
and a conversation represents its nodes from some depth on; all before is text that it shares
with smaller ones. What a node's subtree saves is the sum of what its members share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.ranking import rank_within_groups
from leadforge.session import checkpointed

_SUMS = ["sum0", "sum1", "sum2", "sum3"]
_NODE = ["depth", *_SUMS]
_BLOCK = 4096  # turns of one conversation added up by one task
_IDS_AT_ONCE = 1000


def _mixed() -> list[Column]:
    """A turn's hash mixed with its depth, as four numbers of 32 bits; their sums can't overflow."""
    pair = [F.xxhash64("hash", "check", "depth"), F.xxhash64("depth", "check", "hash")]
    return [part for x in pair for part in (x.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(x, 32))]


def _hashed(turns: DataFrame, salt: int) -> DataFrame:
    return turns.withColumns({"hash": F.xxhash64(F.lit(salt), "role", "text"), "check": F.xxhash64(F.lit(~salt), "text", "role")})


def _running(rows: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """``rows`` with the sums of ``amounts`` up to each depth of a conversation.

    A long conversation is cut into blocks, which are added up apart and then put together.
    """
    rows = rows.withColumns(amounts).withColumn("block", F.floor(F.col("depth") / _BLOCK)).repartition("conv_id", "block")
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: F.sum(name).over(within) for name in amounts}).transform(checkpointed)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Sums only grow, so a block's last one is its largest.
    blocks = rows.groupBy("conv_id", "block").agg(*[F.max(name).alias(name) for name in amounts])
    before = blocks.select("conv_id", "block", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in amounts]).filter("block > 0")
    joined = rows.join(before, ["conv_id", "block"], "left")
    whole = {name: F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in amounts}
    return joined.withColumns(whole).drop("block", *[f"{name}_before" for name in amounts])


def _members(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """A row for each rebuilt conversation and each depth, the root included.

    ``before`` and ``chars`` count the characters before and in the turn at that depth;
    ``stored`` is the conversation that holds the turn, ``ends`` marks the last one.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("hash"), F.col("check"), F.col("row")]
    slim = turns.select("conv_id", "turn", "hash", "check", F.char_length("text").cast("bigint").alias("chars"))
    placed = rank_within_groups(slim.withColumn("row", F.monotonically_increasing_id()), "conv_id", order, "place").drop("turn", "row")
    lengths = placed.groupBy("conv_id").agg(F.count("*").alias("turns")).transform(checkpointed)

    plans = lengths.withColumns({"base": base, "head": head})
    bases = lengths.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    kept = F.least("head", F.coalesce("base_turns", F.lit(0))).cast("bigint")
    plans = plans.join(bases, "base", "left").withColumn("kept", kept)
    plans = plans.withColumn("length", F.col("kept") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).transform(checkpointed)

    amounts = dict(zip(_SUMS, _mixed())) | {"after": F.col("chars")}
    used = plans.groupBy("base").agg(F.max("kept").alias("used")).withColumnRenamed("base", "conv_id")
    heads = placed.join(used, "conv_id").filter(F.col("place") <= F.col("used"))
    heads = _running(heads.drop("used").withColumnRenamed("place", "depth"), amounts).withColumnRenamed("conv_id", "stored").transform(checkpointed)

    # The base's head as a whole: one fingerprint and one length for each conversation.
    whole = heads.select(F.col("stored").alias("base"), F.col("depth").alias("kept"), *[F.col(c).alias(f"head_{c}") for c in amounts])
    plans = plans.join(whole, ["base", "kept"], "left").fillna(0, [f"head_{c}" for c in amounts]).transform(checkpointed)

    own = placed.join(plans, "conv_id").filter(F.col("place") > F.col("head"))
    own = own.withColumns({"depth": F.col("place") - F.col("head") + F.col("kept"), "stored": F.col("conv_id")})
    own = _running(own, amounts).withColumns({c: F.col(c) + F.col(f"head_{c}") for c in amounts})

    taken = plans.filter("kept > 0").select("conv_id", "length", F.col("base").alias("stored"), F.explode(F.sequence(F.lit(1), "kept")).alias("depth"))
    taken = taken.join(heads, ["stored", "depth"])
    root = plans.select("conv_id", "length", *[F.lit(0).cast("bigint").alias(c) for c in ("stored", "depth", "hash", "check", "chars", *amounts)])
    columns = ["conv_id", *_NODE, "hash", "check", "stored", "chars", (F.col("after") - F.col("chars")).alias("before"), (F.col("depth") == F.col("length")).alias("ends")]
    return root.select(*columns).unionByName(taken.select(*columns)).unionByName(own.select(*columns))


def _sound(nodes: DataFrame, turns: DataFrame) -> bool:
    """True if equal fingerprints always stand for equal turns."""
    if not nodes.filter("hash <> last_hash or check <> last_check").isEmpty():
        return False
    # One stored turn equals itself. Only different ones need a look at their texts.
    shared = nodes.filter("stored <> last_stored").select("hash", "check").distinct()
    text = F.struct("role", "text")
    texts = turns.join(shared, ["hash", "check"], "left_semi").groupBy("hash", "check").agg(F.min(text).alias("first"), F.max(text).alias("last"))
    return texts.filter("first <> last").isEmpty()


def _digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's ending conversations: their ids, ascending, comma-joined.

    Ids reach the hash in pieces of bounded size, so any number of them can end at one node.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy(*_NODE, F.expr(f"conv_id div {_IDS_AT_ONCE}").alias("piece")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            keys = zip(*[batch[c].to_pylist() for c in _NODE])
            for key, text in zip(keys, batch["ids"].to_pylist()):
                if key == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256()
                running.update(text.encode())
            yield _rows(done)
        if node is not None:
            yield _rows([(*node, running.hexdigest())])

    sorted_pieces = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece")
    return sorted_pieces.mapInArrow(digest, ", ".join(f"{c} bigint" for c in _NODE) + ", ends_sha256 string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(_NODE) + 1)
    arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.string())]
    return pa.RecordBatch.from_arrays(arrays, names=[*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``base`` and ``head`` are
    expressions over ``conv_id``: a conversation starts with the first ``head`` turns of
    conversation ``base`` (all if it has fewer, none if there is no such conversation) and
    goes on with its own turns after the first ``head``. By default it is left as it is.

    Result: ``conv_id``, the smallest conversation that starts like this; ``depth``, the
    number of turns; ``parent_conv_id``, the same of the beginning without its last turn,
    null for the root; ``n_convs``, conversations that start like this; ``n_children``,
    different next turns; ``n_leaves``, beginnings below (this one included) that nothing
    follows; ``saved_tokens``, characters that need not be stored again when shared turns
    in this subtree are stored once; ``ends_sha256``, a digest of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal ones in an order fixed by their content.
    A null role or text counts as empty. Rows without ``conv_id`` take no part. Repeated
    rows are turns of their own. An empty table has no beginnings. Other columns are not read.
    """
    base = F.col("conv_id") if base is None else base
    head = F.lit(0) if head is None else head
    own = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    for salt in count():
        hashed = _hashed(own, salt)
        members = _members(hashed, base, head).transform(checkpointed)
        nodes = members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("before").alias("before"),
            *[f(c).alias(name) for c in ("hash", "check", "stored") for f, name in ((F.min, c), (F.max, f"last_{c}"))],
        ).transform(checkpointed)
        if _sound(nodes, hashed):
            return _described(members, nodes)


def _described(members: DataFrame, nodes: DataFrame) -> DataFrame:
    above = {f"parent_{c}": F.col(c) - x for c, x in zip(_NODE, [F.lit(1), *_mixed()])}
    nodes = nodes.withColumns(above)
    parent = [F.col(f"parent_{c}").alias(c) for c in _NODE]
    children = nodes.filter("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").fillna(0, ["n_children"]).transform(checkpointed)

    represented = nodes.groupBy("conv_id").agg(F.min("depth").alias("from_depth"), F.min("before").alias("shared"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    ends = members.filter("ends").select("conv_id", *_NODE, (F.col("before") + F.col("chars")).alias("all_chars"))
    # A conversation without a node of its own shares all of its text.
    shares = ends.join(represented, "conv_id", "left").select(
        "conv_id", "from_depth", F.coalesce("shared", "all_chars").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    borrowed = F.col("from_depth").isNull() | (F.col("depth") < F.col("from_depth"))
    sums = members.select("conv_id", *_NODE, "before").join(shares, "conv_id").groupBy(*_NODE).agg(
        F.sum("leaves").alias("n_leaves"), F.sum(F.when(borrowed, F.col("shared") - F.col("before")).otherwise(0)).alias("saved_tokens")
    )
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in _NODE], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, _NODE).join(_digests(ends), _NODE, "left").join(parents, parents.columns[:-1], "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
