"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  The trie is found from its
deepest turns upwards.  Conversations that end at a depth meet the nodes left
over from below, equal ones merge, the last turn is peeled off, and what then
has equal turns is grouped again.  A node's figures are sums over its parts, so
they are complete when the node is found, and a turn that very many
conversations share costs no task more than its own part of the rows.

Most of a long conversation is shared with no other one.  Such a stretch is
peeled at once: where only one branch hangs below some depth, its nodes down to
that depth follow from that branch alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored

#: Fewer levels than this are peeled turn by turn.
LEVELS = 10
#: Keys are listed in runs of up to this many before they meet in their node's digest.
RUN_BITS = 14

SUMS = ["n", "children", "leaves", "saved"]
PART = ["path", "sizes", "depth", "conversation", *SUMS]
NODE = ["node", "parent", "depth", "conversation", *SUMS]


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows (conversation, turns): each conversation's turns (role, text) by turn number, null first; ties by role and text."""
    entry = F.struct(
        F.col(turn).isNotNull().alias("numbered"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    listed = turns.groupBy(F.col(conversation).cast("long").alias("conversation")).agg(F.array_sort(F.collect_list(entry)).alias("turns"))
    return listed.select("conversation", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every conversation a digest of each of its beginnings, and the characters up to there."""
    for batch in batches:
        turns = batch.column(1)
        roles, texts = (turns.flatten().field(i).to_pylist() for i in (0, 1))
        ends = np.cumsum([0, *turns.value_lengths().to_pylist()])
        paths, sizes = [], []
        for first, last in zip(ends, ends[1:], strict=False):
            digest, total, path, size = b"", 0, [], []
            for role, text in zip(roles[first:last], texts[first:last], strict=True):
                name = role.encode()
                digest = hashlib.blake2b(digest + len(name).to_bytes(8) + name + text.encode(), digest_size=16).digest()
                total += len(text)
                path.append(digest)
                size.append(total)
            paths.append(path)
            sizes.append(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
            ["conversation", "path", "sizes"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its runs of keys, which come one after another and in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key == node and state is not None:
                state.update(b"," + run.encode())
                continue
            if state is not None:
                done.append((node, state.hexdigest()))
            node, state = key, hashlib.sha256(run.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())], ["node", "digest"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["node", "digest"])


def _key(depth: Column | str) -> Column:
    """The digest of the first ``depth`` turns; the root has an empty one."""
    depth = F.col(depth) if isinstance(depth, str) else depth
    return F.when(depth > 0, F.get("path", depth - 1)).otherwise(F.lit(b""))


def end_digests(paths: DataFrame) -> DataFrame:
    """Rows (node, digest): SHA-256 of the ascending, comma-joined keys of the conversations that end there."""
    runs = (
        paths.groupBy(_key(F.size("path")).alias("node"), F.shiftright("conversation", RUN_BITS).alias("run"))
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conversation")), lambda c: c.cast("string")), ",").alias("keys"))
    )
    in_order = runs.repartition("node").sortWithinPartitions("node", "run").select("node", "keys")
    return in_order.mapInArrow(_digests, "node binary, digest string")


def _size_between(above: Column, below: Column) -> Column:
    """Characters of the turns after the first ``above`` ones, up to the ``below``-th."""
    return F.coalesce(F.get("sizes", below - 1), F.lit(0)) - F.coalesce(F.get("sizes", above - 1), F.lit(0))


def _gathered(parts: DataFrame) -> DataFrame:
    """Parts with equal turns become one row; whatever a part is made of, its figures are sums."""
    return (
        parts.groupBy(_key("depth").alias("node"))
        .agg(
            *[F.any_value(c).alias(c) for c in ("path", "sizes", "depth")],
            F.min("conversation").alias("conversation"),
            *[F.sum(c).alias(c) for c in SUMS],
        )
        .select(*PART)
    )


def _completed(gathered: DataFrame) -> DataFrame:
    """Nodes with their own share of the figures: a childless one is a leaf, and a repeated last turn is saved."""
    own = (F.col("n") - 1) * _size_between(F.col("depth") - 1, F.col("depth"))
    return gathered.withColumns({"leaves": F.greatest("leaves", F.lit(1)), "saved": F.col("saved") + own})


def _listed(nodes: DataFrame) -> DataFrame:
    parent = F.when(F.col("depth") > 0, _key(F.col("depth") - 1))
    return nodes.withColumns({"node": _key("depth"), "parent": parent}).select(*NODE)


def _peeled(nodes: DataFrame, depth: int) -> DataFrame:
    """What complete nodes give to their first ``depth`` turns if nothing joins them on the way."""
    depth = max(depth, 0)
    passed = (F.col("n") - 1) * _size_between(F.lit(depth), F.col("depth") - 1)
    return nodes.select(
        F.slice("path", 1, depth).alias("path"),
        F.slice("sizes", 1, depth).alias("sizes"),
        F.lit(depth).alias("depth"),
        "conversation",
        "n",
        F.lit(1).cast("long").alias("children"),
        "leaves",
        (F.col("saved") + passed).alias("saved"),
    )


def _stretch(nodes: DataFrame, floor: int) -> DataFrame:
    """Complete nodes that are alone below ``floor`` turns, with all the nodes between."""
    at, end = F.col("at"), F.col("depth")
    passed = (F.col("n") - 1) * _size_between(at - 1, end - 1)
    return nodes.withColumn("at", F.explode(F.sequence(F.lit(floor + 1), end))).select(
        _key(at).alias("node"),
        F.when(at > 0, _key(at - 1)).alias("parent"),
        at.alias("depth"),
        "conversation",
        "n",
        F.when(at == end, F.col("children")).otherwise(1).alias("children"),
        "leaves",
        (F.col("saved") + passed).alias("saved"),
    )


def _peel_turns(parts: DataFrame, top: int, floor: int) -> tuple[list[DataFrame], DataFrame]:
    """Peels turn by turn from ``top`` to ``floor``; each level is stored, and the next one reads it."""
    found, rest = [], None
    for depth in range(top, floor, -1):
        ended = parts.filter(F.col("depth") == depth)
        nodes = stored(_completed(_gathered(ended.union(rest) if rest else ended)), "trie-level")
        found.append(_listed(nodes))
        rest = _peeled(nodes, depth - 1)
    return found, rest


def peel(parts: DataFrame, top: int, floor: int) -> tuple[list[DataFrame], DataFrame]:
    """All nodes of more than ``floor`` turns, and what they give to the nodes of ``floor`` turns.

    ``parts`` has at most ``top`` turns and more than ``floor``.
    """
    if top - floor <= LEVELS:
        return _peel_turns(parts, top, floor)
    middle = (top + floor) // 2
    deep = parts.filter(F.col("depth") > middle)
    branch = _key(F.lit(middle + 1))
    branches = stored(
        deep.groupBy(branch.alias("branch")).agg(F.count("*").alias("parts"), *[F.any_value(c).alias(c) for c in PART]), "trie-branches"
    )
    alone = _completed(branches.filter("parts = 1").select(*PART))
    found, given = [_stretch(alone, middle)], _peeled(alone, middle)
    shared = branches.filter("parts > 1").select("branch")
    if not shared.isEmpty():
        busy = stored(deep.join(shared, branch == F.col("branch"), "left_semi"), "trie-shared")
        nodes, rest = peel(busy, busy.agg(F.max("depth")).first()[0], middle)
        found, given = found + nodes, given.union(rest)
    upper, last = peel(parts.filter(F.col("depth") <= middle).union(given), middle, floor)
    return found + upper, last


def build_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (conversation: long, turns: array of (role, text)), one row per node.

    Columns: conversation (the smallest one that begins so), depth, parent (the
    smallest conversation of the node above, null for the root), n (conversations
    that begin so), children, leaves (childless nodes at or below), saved
    (characters at or below that would be stored again without sharing) and
    ends (SHA-256 over the keys of the conversations that end there, ascending).

    Conversations without turns end at the root; a null list counts as empty.
    Equal conversations are counted each.  Without conversations there is no
    node.  A single conversation has to fit into a task.
    """
    spark = conversations.sparkSession
    whole = conversations.select(
        F.col("conversation").cast("long").alias("conversation"),
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")).alias("turns"),
    )
    paths = stored(whole.mapInArrow(_paths, "conversation long, path array<binary>, sizes array<long>"), "trie-paths")
    none = [F.lit(0).cast("long").alias(c) for c in SUMS[1:]]
    ended = paths.select("path", "sizes", F.size("path").alias("depth"), "conversation", F.lit(1).cast("long").alias("n"), *none)
    parts = stored(_gathered(ended), "trie-ends")
    deepest = parts.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], "conversation long, depth long, parent long, n long, children long, leaves long, saved long, ends string")
    found, _ = peel(parts, deepest, -1)
    nodes = stored(reduce(DataFrame.union, found), "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conversation").alias("above"))
    nobody = hashlib.sha256(b"").hexdigest()
    return (
        nodes.join(end_digests(paths), "node", "left")
        .join(above, "parent", "left")
        .select("conversation", F.col("depth").cast("long").alias("depth"), F.col("above").alias("parent"), *SUMS, F.coalesce("digest", F.lit(nobody)).alias("ends"))
    )
