"""The tree of all prefixes of conversations, built by halving its height.

Turns that several conversations begin with need to be processed only once; the tree says where they part.
The recursion is that of van Emde Boas: a sequence is cut at half its depth, the part before the cut gets
a name, and the upper tree and the lower trees (each hung on the name of its cut) are built in the same way,
all at once. So the number of steps grows with the logarithm of the longest conversation:

1. Blocks of 2, 4, 8 ... turns get names from the names of their halves.
2. From the whole height down, every block learns the name of all that stands before it. At the end each
   turn has the name of its prefix, and equal names are one node.
3. Totals of lower trees are grafted on the upper ones, from blocks of two levels up to the whole height.

Names are SHA-256 digests, computed where the rows are. No step collects a conversation, a node's members
or its children in one task, and a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candor.sources.storage import stored

_TASK = 1 << 33  # monotonically_increasing_id counts up from a multiple of this in every task


def _name(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Add `at`, the place of each row within its conversation, from 1: by turn, NULL first, then by role
    and text. Rows are sorted in ranges, so a long conversation spreads over several tasks."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    rows = stored(turns.repartitionByRange("conv_id", F.asc_nulls_first("turn")).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "prefix_tree")
    task = F.floor(F.col("row") / _TASK)
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    pieces = rows.groupBy("conv_id", task.alias("task")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "conv_id", "task", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return rows.withColumn("task", task).join(pieces, ["conv_id", "task"]).withColumn(
        "at", F.col("row") - F.col("first") + F.col("earlier") + 1).drop("task", "first", "earlier", "row")


def _prefixes(items: DataFrame, height: int) -> DataFrame:
    """(conv_id, at, name): the name of all items before each item of `items` (conv_id, at, name)."""
    blocks, levels = items.select("conv_id", "at", "name"), []
    for _ in range(height):
        odd = F.col("at") % 2 == 1
        levels.append(stored(blocks.groupBy("conv_id", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"), F.max(F.when(odd, F.col("name"))).alias("right"),
            F.max(odd).alias("goes_on")), "prefix_tree"))
        blocks = levels[-1].select("conv_id", "at", _name("left", "right").alias("name"))  # NULL unless complete
    known = levels[-1].select("conv_id", "at", F.unhex(F.sha2(F.lit(""), 256)).alias("name"))
    for level in reversed(levels):
        halves = F.array(F.struct((F.col("at") * 2).alias("at"), "name"),
                         F.struct((F.col("at") * 2 + 1).alias("at"), F.when(F.col("goes_on"), _name("name", "left")).alias("name")))
        known = stored(known.join(level, ["conv_id", "at"]).select("conv_id", F.explode(halves).alias("half"))
                       .select("conv_id", "half.*").where("name is not null"), "prefix_tree")
    return known


def _grafted(nodes: DataFrame, members: DataFrame, deepest: int) -> DataFrame:
    """(name, n_leaves, saved) summed over the subtree of every node."""
    totals = nodes.select("name", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved")
    height = 1
    while height <= deepest:
        # Roots of lower trees add their totals to the nodes above them in the same block.
        lower = totals.where((F.col("depth") % (2 * height)) == height).select(
            "conv_id", (F.col("depth") / height - 1).cast("long").alias("block"), F.col("n_leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        above = members.withColumn("block", F.floor(F.col("depth") / height)).join(lower, ["conv_id", "block"])
        more = above.groupBy("name").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
        totals = stored(totals.join(more, "name", "left").select(
            "name", "conv_id", "depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "prefix_tree")
        height *= 2
    return totals.select("name", "n_leaves", "saved")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of `turns` (conv_id, turn, role, text), and where each conversation ends.

    Each distinct sequence of first turns, compared by role and text, is a node; the root has none. Returns
    nodes: node (its name), conv_id (the smallest member: its first `depth` turns are the node's), depth,
    parent_conv_id (NULL at the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included) and saved_points (over its subtree: code points of a node's last text that
    all its members but one needn't process again); and ends: node, conv_id.
    `conversations` (conv_id) may name conversations without turns, which end at the root. NULL roles and
    texts count as empty, rows with a NULL conv_id are left out, repeated turns count as turns, other
    columns are ignored, and without conversations there are no nodes.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")}
    rows = numbered_turns(turns.where("conv_id is not null").select("conv_id", "turn", text["role"], text["text"]))
    rows = rows.select("conv_id", "at", _name(F.sha2("role", 256), F.lit(" "), F.sha2("text", 256)).alias("name"), F.length("text").alias("points"))
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(
        conversations.where("conv_id is not null").select("conv_id"))
    # The root stands before the first turn, and an end after the last.
    lengths = stored(ids.distinct().join(rows.groupBy("conv_id").agg(F.max("at").alias("n")), "conv_id", "left")
                     .select("conv_id", F.coalesce("n", F.lit(0)).alias("n")), "prefix_tree")
    empty = [_name(F.lit("")).alias("name"), F.lit(0).alias("points")]
    items = stored(rows.unionByName(lengths.select("conv_id", F.lit(0).alias("at"), *empty)).unionByName(
        lengths.select("conv_id", (F.col("n") + 1).alias("at"), *empty)), "prefix_tree")
    deepest = lengths.agg(F.max("n")).first()[0] or 0

    prefixes = _prefixes(items, int(deepest + 1).bit_length())
    members = stored(prefixes.where("at > 0").select("conv_id", (F.col("at") - 1).alias("depth"), "name"), "prefix_tree")
    nodes = members.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"))
    last = items.select("conv_id", F.col("at").alias("depth"), "points")
    parent = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = stored(nodes.join(last, ["conv_id", "depth"]).join(parent, ["conv_id", "depth"], "left")
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("points")), "prefix_tree")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix_tree")

    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(above, "parent", "left").join(_grafted(nodes, members, deepest).drop("conv_id").withColumnRenamed("saved", "saved_points"), "name")
    ends = members.join(lengths.select("conv_id", F.col("n").alias("depth")), ["conv_id", "depth"]).select(F.col("name").alias("node"), "conv_id")
    return out.select(F.col("name").alias("node"), "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_points"), ends


def joined_ids_sha256(ends: DataFrame, block: int = 4096) -> DataFrame:
    """(node, ends_sha256): a digest of each node's conv_ids in `ends` as decimals, ascending and joined by
    commas. Ids are joined in blocks first; a task then reads its nodes' blocks one after another."""
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / block).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(node, digest.hexdigest())])

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])
