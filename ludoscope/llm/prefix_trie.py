"""Shared beginnings of conversations, as a prefix tree with totals of every subtree.

A node stands for the first ``depth`` turns of the conversations that begin with
them.  Totals of a subtree cannot be summed by sending each node to all of its
ancestors, as long conversations have too many, nor level by level, as that takes
as many rounds.  So the tree is cut into bands of ``HEIGHT`` levels: a node goes
only to its ancestors within its band, then the roots of the bands, which form a
tree ``HEIGHT`` times lower, are rolled up in the same way, and what they hold is
passed to the band above.  Both the rounds and the copies of a node stay few.

No step gathers a conversation or the members of a node in one task: turns are
numbered in ranges that may split a conversation, and everything else is grouped
by node with sums, or by conversation and band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.llm.files import store
from ludoscope.llm.words import WORD
from ludoscope.session import ship_package

#: Levels of a band.
HEIGHT = 8
#: Member ids that are joined to one piece of text before they are hashed.
_PIECE = 50_000


def _carried(rows: DataFrame, combine: Callable[[str], Column], *names: str) -> DataFrame:
    """What the earlier parts of a split conversation add up to; unsplit ones have no row."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("part", "conv_id").agg(*(combine(n).alias(n) for n in names))
            .select("part", "conv_id", *(combine(n).over(before).alias(f"early_{n}") for n in names))
            .where(f"early_{names[0]} is not null"))


def order_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, words`` for every turn; depths follow ``turn`` (null first).

    ``node`` identifies the turns up to this one by 128 bits: each turn is hashed with
    its depth, and the hashes of a beginning are combined by exclusive or.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).alias("n"))
    order = [F.col("turn").asc_nulls_first(), "a", "b"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = Window.partitionBy("part", "conv_id")
    placed = store(hashed.repartitionByRange(parts, "conv_id", *order)
                   .withColumn("part", F.spark_partition_id()))
    depth = F.col("at") + F.coalesce("early_n", F.lit(0))
    numbered = store(placed.withColumn("at", F.row_number().over(own.orderBy(*order)))
                     .join(_carried(placed, F.sum, "n"), ["part", "conv_id"], "left")
                     .withColumn("depth", depth.cast("long"))
                     .select("part", "conv_id", "depth", "words", F.xxhash64("depth", "a").alias("a"),
                             F.xxhash64("depth", "b").alias("b")))
    so_far = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    key = lambda n: F.bit_xor(n).over(so_far).alias(n)
    whole = lambda n: F.col(n).bitwiseXOR(F.coalesce(f"early_{n}", F.lit(0))).alias(n)
    return (numbered.select("part", "conv_id", "depth", "words", key("a"), key("b"))
            .join(_carried(numbered, F.bit_xor, "a", "b"), ["part", "conv_id"], "left")
            .select("conv_id", "depth", F.struct("depth", whole("a"), whole("b")).alias("node"), "words"))


def find_ancestors(paths: DataFrame, height: int, step: int = 1) -> DataFrame:
    """``paths`` with ``above``: the nodes over each one up to the next root of a band.

    Takes every ``step``-th level as the next one.  For the root of a band, that is the band
    above it as a whole.
    """
    level = ((F.col("depth") - 1) / step).cast("long")
    band = F.floor(level / height)
    bands = F.when((level % height == 0) & (level > 0), F.array(band - 1, band)).otherwise(F.array(band))
    line = F.sort_array(F.collect_list(F.struct("node", "words")))
    return (paths.where((F.col("depth") - 1) % step == 0)
            .select("conv_id", "node", "words", F.explode(bands).alias("band"))
            .groupBy("conv_id", "band").agg(line.alias("line"))
            .select("conv_id", "band", "line", F.posexplode("line").alias("at", "own"))
            .where("at > 0 or band = 0")
            .select("conv_id", "own.node", "own.words", F.expr("slice(line.node, 1, at)").alias("above")))


def roll_up(nodes: DataFrame, paths: DataFrame, values: list[str], depth: int, height: int = HEIGHT,
            step: int = 1) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, for a tree of ``depth`` levels.

    ``nodes`` has each node with its values and, from ``find_ancestors``, the nodes above it.
    """
    sums = [F.sum(v).alias(v) for v in values]
    is_root = (F.col("node.depth") - 1) % (step * height) == 0
    within = F.when(is_root, F.array("node")).otherwise(F.concat("above", F.array("node")))
    banded = nodes.select(F.explode(within).alias("node"), *values).groupBy("node").agg(*sums)
    if depth <= height:
        return banded
    banded = store(banded)
    lines = (find_ancestors(paths, height, step * height)
             .groupBy("node").agg(F.any_value("above").alias("above")))
    roots = store(roll_up(banded.where(is_root).join(lines, "node"), paths, values,
                          -(-depth // height), height, step * height))
    passed = (roots.join(nodes.where(is_root).select("node", "above"), "node")
              .select(F.explode("above").alias("node"), *values).where(~is_root))
    return roots.unionByName(banded.where(~is_root).unionByName(passed).groupBy("node").agg(*sums))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None,
               height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the node where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text counts as empty, and
    rows without a ``conv_id`` are left out.  ``conversations`` names further ``conv_id``
    that may have no turn; they end at the root.

    Nodes: ``node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens``, where ``conv_id`` is the smallest member and ``saved_tokens`` what storing
    shared turns once saves, in words, over the subtree.  Ends: ``node, conv_id``.  Without any
    conversation both are empty.
    """
    spark = turns.sparkSession
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b"))
    paths = store(order_turns(turns))
    ends = paths.groupBy("conv_id").agg(F.max("node").alias("node"))
    if conversations is not None:
        turnless = conversations.where("conv_id is not null").select("conv_id", root.alias("node"))
        ends = ends.unionByName(turnless).groupBy("conv_id").agg(F.max("node").alias("node"))
    ends = store(ends)
    nodes = (find_ancestors(paths, height).groupBy("node")
             .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                  F.max("words").alias("words"), F.any_value("above").alias("above"))
             .withColumn("parent", F.coalesce(F.try_element_at("above", F.lit(-1)), root)))
    nodes = store(nodes)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    depth = nodes.agg(F.max("node.depth")).first()[0] or 0
    totals = store(roll_up(nodes.select(
        "node", "above", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        paths, ["n_leaves", "saved_tokens"], depth, height))

    everyone = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).first()
    below = totals.where("node.depth = 1").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens")).first()
    top = spark.range(1 if everyone.n_convs else 0).select(
        root.alias("node"), *(F.lit(v).cast("long").alias(c) for c, v in (
            ("conv_id", everyone.conv_id), ("depth", 0), ("parent_conv_id", None),
            ("n_convs", everyone.n_convs), ("n_children", below.n_children),
            ("n_leaves", below.n_leaves or 1), ("saved_tokens", below.saved_tokens or 0))))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, "parent", "left").join(totals, "node").select(
        "node", "conv_id", "node.depth",
        F.coalesce("parent_conv_id", F.lit(everyone.conv_id)).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
    return top.unionByName(named), ends


def digest_members(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids that end at a node, ascending and comma-joined.

    The ids are sorted and written as text in ranges that may split a node; then the pieces of
    a node pass through its hash one after the other.
    """
    spark = ends.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ship_package(spark)

    def join_ids(batches):
        for batch in batches:
            ids, key, at = batch.column("conv_id").to_pylist(), batch.column("key").to_pylist(), 0
            rows = []
            for end in range(1, len(ids) + 1):
                if end == len(ids) or key[end] != key[at] or end - at == _PIECE:
                    rows.append((key[at], ids[at], ",".join(map(str, ids[at:end]))))
                    at = end
            yield pa.RecordBatch.from_pylist(
                [{"key": k, "first": i, "ids": t} for k, i, t in rows], pieces)

    def hash_ids(batches):
        key = state = None
        for batch in batches:
            done = []
            for row_key, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if row_key == key:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append({"key": key, "ends_sha256": state.hexdigest()})
                key, state = row_key, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, digests)
        if state:
            yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": state.hexdigest()}], digests)

    pieces = pa.schema([("key", pa.string()), ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([("key", pa.string()), ("ends_sha256", pa.string())])
    sorted_ids = (ends.select(F.concat_ws(":", "node.depth", "node.a", "node.b").alias("key"), "conv_id")
                  .repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id"))
    part = F.split("key", ":")
    return (sorted_ids.mapInArrow(join_ids, "key string, first long, ids string")
            .repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(hash_ids, "key string, ends_sha256 string")
            .select(F.struct(*(part[n].cast("long").alias(c) for n, c in enumerate(("depth", "a", "b"))))
                    .alias("node"), "ends_sha256"))


def report_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``build_trie``, each with a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    return (nodes.join(digest_members(ends), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
