"""Tree segments: route rows through trees and describe every node.

Each node gets a label (its split feature, or `prediction: <value>` at a leaf; equal sibling
labels get ` (L)` and ` (R)`), the condition on its incoming edge, its depth, parent, the
number of rows reaching it and their mean score.

Edge text: a numeric split prints `< t` / `>= t` (`<= t` / `> t` when left-inclusive); a
categorical split prints the first 4 levels of that side joined by ', ', then ',...' when
more remain. The side that takes NULLs then appends ' ,NA' (numeric) or ', NA'
(categorical); an empty level list reads 'NA' on the NULL side and '' otherwise. Numbers use
up to 15 significant digits, without trailing zeros or exponent.

Rows are routed once and counted per leaf inside each batch; the counts are then rolled up to
every ancestor through a small broadcast table of (leaf, ancestor) pairs, which has the size of
the model, not of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.functions.columns import number_text
from candor.models.forest import Forest


def structure(spark, forest: Forest, tree_ids=None) -> DataFrame:
    """(tree_id, node_id, parent_id, depth, order, side): node positions, depth first."""
    rows = []
    for tid in tree_ids if tree_ids is not None else forest.tree_ids:
        for order, (n, parent, depth, side) in enumerate(forest.walk(tid)):
            rows.append((tid, n.node_id, parent, depth, order, side))
    return spark.createDataFrame(
        rows, "tree_id int, node_id int, parent_id int, depth int, order int, side string"
    )


def ancestors(spark, forest: Forest, tree_ids=None) -> DataFrame:
    """(tree_id, leaf_id, node_id): every node on the path to each leaf, the leaf included."""
    rows = []
    for tid in tree_ids if tree_ids is not None else forest.tree_ids:
        parent = {}
        for n, p, _d, _s in forest.walk(tid):
            parent[n.node_id] = p
            if n.is_leaf:
                cur = n.node_id
                while cur is not None:
                    rows.append((tid, n.node_id, cur))
                    cur = parent[cur]
    return spark.createDataFrame(rows, "tree_id int, leaf_id int, node_id int")


def _levels_text(levels, na_side):
    shown = F.array_join(F.slice(levels, 1, 4), ", ")
    more = F.when(F.size(levels) > 4, F.lit(",...")).otherwise(F.lit(""))
    na = F.when(na_side, F.lit(", NA")).otherwise(F.lit(""))
    empty = F.when(na_side, F.lit("NA")).otherwise(F.lit(""))
    return F.when(F.coalesce(F.size(levels), F.lit(0)) <= 0, empty).otherwise(F.concat(shown, more, na))


def labels(nodes: DataFrame, struct: DataFrame) -> DataFrame:
    """(tree_id, node_id, parent_id, depth, order, label, edge) from a node table."""
    base_label = F.when(
        F.col("left_id").isNull(), F.concat(F.lit("prediction: "), number_text(F.col("value")))
    ).otherwise(F.col("feature"))
    n = nodes.select(
        "tree_id", "node_id", "left_id", "right_id", "feature", "threshold", "left_inclusive",
        "left_levels", "right_levels", "na_left", base_label.alias("base_label"),
    )
    s = struct.join(n, ["tree_id", "node_id"])
    parent = n.select(
        "tree_id",
        F.col("node_id").alias("parent_id"),
        F.col("threshold").alias("p_threshold"),
        F.col("left_inclusive").alias("p_inclusive"),
        F.col("left_levels").alias("p_left"),
        F.col("right_levels").alias("p_right"),
        F.col("na_left").alias("p_na_left"),
        F.col("left_id").alias("p_left_id"),
        F.col("right_id").alias("p_right_id"),
    )
    sib = n.select("tree_id", F.col("node_id").alias("sib_id"), F.col("base_label").alias("sib_label"))
    s = s.join(parent, ["tree_id", "parent_id"], "left")
    s = s.withColumn(
        "sib_id", F.when(F.col("side") == "L", F.col("p_right_id")).otherwise(F.col("p_left_id"))
    ).join(sib, ["tree_id", "sib_id"], "left")
    label = F.when(
        F.col("parent_id").isNotNull() & (F.col("base_label") == F.col("sib_label")),
        F.concat(F.col("base_label"), F.when(F.col("side") == "L", F.lit(" (L)")).otherwise(F.lit(" (R)"))),
    ).otherwise(F.col("base_label"))
    is_left = F.col("side") == "L"
    na_here = F.when(is_left, F.coalesce(F.col("p_na_left"), F.lit(False))).otherwise(
        ~F.coalesce(F.col("p_na_left"), F.lit(False))
    )
    t = number_text(F.col("p_threshold"))
    incl = F.coalesce(F.col("p_inclusive"), F.lit(False))
    op = F.when(is_left, F.when(incl, F.lit("<= ")).otherwise(F.lit("< "))).otherwise(
        F.when(incl, F.lit("> ")).otherwise(F.lit(">= "))
    )
    numeric_edge = F.concat(op, t, F.when(na_here, F.lit(" ,NA")).otherwise(F.lit("")))
    cat_edge = _levels_text(F.when(is_left, F.col("p_left")).otherwise(F.col("p_right")), na_here)
    edge = F.when(F.col("parent_id").isNull(), F.lit(None).cast("string")).when(
        F.col("p_threshold").isNotNull(), numeric_edge
    ).otherwise(cat_edge)
    return s.select("tree_id", "node_id", "parent_id", "depth", "order", label.alias("label"), edge.alias("edge"))


def node_counts(spark, scorer, forest: Forest, rows: DataFrame, tree_ids, p_col: str | None = None) -> DataFrame:
    """(tree_id, node_id, rows, sum_p1): rows reaching each node of the chosen trees, with a
    score summed: the column `p_col` of `rows`, or by default the routed model's own p1.
    `scorer` routes the rows through every tree of `forest`."""
    per_leaf = scorer.leaf_totals(rows, p_col).where(F.col("tree_id").isin(list(tree_ids)))
    anc = ancestors(spark, forest, tree_ids)
    return (
        per_leaf.join(F.broadcast(anc), ["tree_id", "leaf_id"])
        .groupBy("tree_id", "node_id")
        .agg(F.sum("rows").alias("rows"), F.sum("sum_p1").alias("sum_p1"))
    )


def segments(spark, nodes: DataFrame, forest: Forest, counts: DataFrame, tree_ids) -> DataFrame:
    """Labelled nodes of the chosen trees with rows and mean_p1 (NULL when no row)."""
    struct = structure(spark, forest, tree_ids)
    lab = labels(nodes.where(F.col("tree_id").isin(list(tree_ids))), struct)
    out = lab.join(counts, ["tree_id", "node_id"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select(
        "tree_id", "node_id", "parent_id", "depth", "order", "label", "edge",
        rows.alias("rows"),
        F.when(rows > 0, F.col("sum_p1") / rows).alias("mean_p1"),
    )
