"""Accumulated local effects: how a feature moves the prediction when features are correlated.

Partial dependence sets a feature to each grid value on every row, also where its other features make
that value impossible. Local effects only move a row between the two grid values around its own, and the
curve adds the mean moves up (Apley and Zhu 2020). Only sums per interval leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.operators.grids import collect_points, level_grid, values_at_ranks
from candor.operators.scoring import ForestScorer, batch_rows


def interval_ends(df: DataFrame, levels, numeric, parts: int = 10) -> dict[str, list[float]]:
    """The grid of each feature with values: all values of those in `levels`; of those in `numeric` the
    distinct ones among the smallest value and, for k of `parts`, the smallest that k parts don't exceed."""
    found: dict[str, list[float]] = {}
    for p in collect_points(level_grid(df, levels)) if levels else []:
        found.setdefault(p.feature, []).append(float(p.value))
    if numeric:
        ends = values_at_ranks(df, numeric, lambda n: F.array(F.lit(1).cast("bigint"), *[F.ceil(n * k / parts) for k in range(1, parts + 1)]))
        for r in ends.select("feature", "x").distinct().collect():  # at most parts + 1 for each feature
            found.setdefault(r["feature"], []).append(r["x"])
    return {f: sorted(values) for f, values in found.items()}


def accumulated_effects(df: DataFrame, scorer: ForestScorer, grid: dict[str, list[float]]) -> DataFrame:
    """(feature, grid_pos, value, rows, local_effect, ale) for every point of `grid`.

    Interval i ends at point i and holds the rows above point i - 1, the first one also those at point 0.
    local_effect is their mean change of probability from one end to the other. ale is the sum up to the
    point, straight between points, less its mean over all rows with a value.
    """
    points = [(f, i, v) for f, values in grid.items() for i, v in enumerate(values)]
    cf = scorer.compiled
    forced = cf.forced([{f: cf.encode_value(f, v)} for f, _, v in points])
    starts = {f: next(k for k, p in enumerate(points) if p[0] == f) for f in grid}

    def compute(b):
        margins = cf.forced_margins(cf.encode(b), forced)
        with np.errstate(over="ignore"):
            p1 = 1.0 / (1.0 + np.exp(-margins))
        sums = np.zeros((3, len(points)))
        for f, values in grid.items():
            v = pc.cast(b.column(b.schema.names.index(f)), pa.float64()).to_numpy(zero_copy_only=False)
            row = np.flatnonzero(~np.isnan(v))
            at = np.clip(np.searchsorted(values, v[row]), min(1, len(values) - 1), len(values) - 1)
            k, ends = starts[f] + at, np.array(values)
            low, width = ends[at - 1], ends[at] - ends[at - 1]
            share = np.divide(v[row] - low, width, out=np.zeros(len(row)), where=width > 0) if len(values) > 1 else np.zeros(len(row))
            change = p1[row, k] - p1[row, k - 1] if len(values) > 1 else np.zeros(len(row))
            for total, part in zip(sums, (np.ones(len(row)), change, share)):
                total += np.bincount(k, weights=part, minlength=len(points))
        return [pa.array(np.arange(len(points), dtype=np.int32)), *[pa.array(total) for total in sums]]

    if not points:
        return df.sparkSession.createDataFrame([], "feature string, grid_pos int, value double, rows bigint, local_effect double, ale double")
    sums = batch_rows(df.select(*scorer.spec.features), "k int, n double, change double, share double", compute).groupBy("k").agg(
        *[F.sum(c).alias(c) for c in ("n", "change", "share")])
    names = df.sparkSession.createDataFrame([(k, *p) for k, p in enumerate(points)], "k int, feature string, grid_pos int, value double")
    every = Window.partitionBy("feature")  # a feature has few points
    effect = F.when((F.col("grid_pos") > 0) & (F.col("n") > 0), F.col("change") / F.col("n")).otherwise(0.0)
    curve = F.sum("local_effect").over(every.orderBy("grid_pos").rowsBetween(Window.unboundedPreceding, 0))
    before = F.col("curve") - F.col("local_effect")
    mean = F.sum(F.col("n") * before + F.col("share") * F.col("local_effect")).over(every) / F.sum("n").over(every)
    return names.join(F.broadcast(sums), "k").withColumn("local_effect", effect).withColumn("curve", curve).select(
        "feature", "grid_pos", "value", F.when(F.col("grid_pos") > 0, F.col("n")).otherwise(0).cast("bigint").alias("rows"),
        "local_effect", (F.col("curve") - mean).alias("ale"))
