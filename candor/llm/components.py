"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.sources.storage import stored


def _followed(hooks: DataFrame) -> DataFrame:
    """`hooks` (high, low) with low replaced by the end of its chain. Each step doubles the reach, so n
    hooks in a row take about log2(n) steps."""
    while not hooks.join(hooks.select(F.col("high").alias("low")), "low", "left_semi").isEmpty():
        further = hooks.toDF("low", "lower")
        hooks = stored(hooks.join(further, "low", "left").select("high", F.coalesce("lower", "low").alias("low")), "components")
    return hooks


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns a, b: bigint) with the smallest node it reaches.

    Each round hooks every label to the smallest label that an edge leads to and follows the hooks to
    their end, so a chain becomes one label at once however it is numbered upwards. It ends when no edge
    joins two labels; an empty table gives an empty result. Returns node, label.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "components")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        ends = edges.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b")
        open_pairs = ends.where(F.col("from") != F.col("to")).select(
            F.greatest("from", "to").alias("high"), F.least("from", "to").alias("low"))
        hooks = stored(open_pairs.groupBy("high").agg(F.min("low").alias("low")), "components")
        if hooks.isEmpty():
            return labels
        labels = stored(labels.join(_followed(hooks).toDF("label", "low"), "label", "left").select(
            "node", F.coalesce("low", "label").alias("label")), "components")
