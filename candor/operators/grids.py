"""Value grids for partial dependence and ICE curves.

- `level_grid`: the distinct non-NULL levels of categorical features, in numeric order.
- `quantile_grid`: minimum, deciles and maximum of numeric features, by linear interpolation
  between order statistics (type 7 of Hyndman and Fan 1996), exact. Order statistics come
  from counts per range of values, and only the ranges that hold one are sorted.
- `quantile_grid_approx`: the same from mergeable quantile sketches, one pass, bounded memory.

Grids are small (a few points per feature); `collect_points` brings one to the driver after
checking its size, so that curves can force features to each point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from candor.functions.columns import level_text, number_text
from candor.sources.storage import materialize

DECILES = tuple(i / 10 for i in range(11))
MAX_GRID_POINTS = 100_000


def _long(df: DataFrame, features, value_type: str) -> DataFrame:
    cols = [F.col(f).cast(value_type).alias(f) for f in features]
    return df.select(*cols).unpivot([], list(features), "feature", "x")


def level_grid(df: DataFrame, features) -> DataFrame:
    """(feature, grid_pos, value): one row per distinct non-NULL level of each feature,
    grid_pos from 0 in numeric order of the level (text order for non-numbers)."""
    levels = (
        _long(df, features, "string")
        .where(F.col("x").isNotNull())
        .groupBy("feature", "x")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy("feature").orderBy(F.col("x").try_cast("double").asc_nulls_last(), F.col("x"))
    return levels.select(
        "feature",
        (F.row_number().over(order) - 1).cast("int").alias("grid_pos"),
        level_text(F.col("x")).alias("value"),
    )


def values_at_ranks(df: DataFrame, features, ranks, ranges: int = 64) -> DataFrame:
    """(feature, n, at, x): the non-NULL values of each feature at the places `ranks(n)`, an array of
    positions from 1 in sorted order; `at` is the place in that array. Values fall into ranges between
    sketched quantiles, counts of the ranges tell which hold a wanted position, and only those are sorted."""
    values = _long(df, features, "double").where(F.col("x").isNotNull())
    bounds = values.groupBy("feature").agg(F.percentile_approx("x", [k / ranges for k in range(1, ranges)]).alias("bounds"))
    placed = values.join(F.broadcast(materialize(bounds)), "feature").select(
        "feature", "x", F.size(F.filter("bounds", lambda b: b < F.col("x"))).alias("range"))
    every = Window.partitionBy("feature")  # a feature has few ranges
    before = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("feature", "range").agg(F.count(F.lit(1)).alias("cnt")).select(
        "feature", "range", "cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("before"), F.sum("cnt").over(every).alias("n"))
    wanted = materialize(totals.select("*", F.posexplode(ranks(F.col("n"))).alias("at", "pos")).where(
        (F.col("pos") > F.col("before")) & (F.col("pos") <= F.col("before") + F.col("cnt"))).drop("cnt"))
    in_order = Window.partitionBy("feature", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    chosen = placed.join(F.broadcast(wanted.select("feature", "range").distinct()), ["feature", "range"]).groupBy("feature", "range", "x").agg(
        F.count(F.lit(1)).alias("cnt")).withColumn("upto", F.sum("cnt").over(in_order))
    place = F.col("pos") - F.col("before")
    return chosen.join(F.broadcast(wanted), ["feature", "range"]).where(
        (place <= F.col("upto")) & (place > F.col("upto") - F.col("cnt"))).select("feature", "n", "at", "x")


def quantile_grid(df: DataFrame, features, probs=DECILES, ranges: int = 64) -> DataFrame:
    """(feature, grid_pos, value_num): exact quantiles of the non-NULL values of each feature.
    Equal points are all kept; a feature with no value gives no rows."""
    ends = values_at_ranks(df, features, lambda n: F.array(*[
        F.least(F.floor((n - 1) * F.lit(float(q))) + step, n) for q in probs for step in (1, 2)]), ranges)
    at = F.floor(F.col("at") / 2).cast("int").alias("grid_pos")
    points = ends.groupBy("feature", "n", at).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    h = (F.col("n") - 1) * F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("grid_pos") + 1)
    return points.select("feature", "grid_pos", (F.col("lo") + (h - F.floor(h)) * (F.col("hi") - F.col("lo"))).alias("value_num"))


def quantile_grid_approx(df: DataFrame, features, probs=DECILES, accuracy: int = 10_000) -> DataFrame:
    """(feature, grid_pos, value_num) from quantile sketches: each inner point is an observed
    value whose rank is within about n / accuracy of the exact one; the ends are the exact
    minimum and maximum."""
    inner = [q for q in probs if 0 < q < 1]
    per = (
        _long(df, features, "double")
        .where(F.col("x").isNotNull())
        .groupBy("feature")
        .agg(
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.percentile_approx("x", inner, accuracy).alias("mid"),
        )
    )
    pts = F.array(*[F.col("lo") if q == 0 else F.col("hi") if q == 1 else F.col("mid")[inner.index(q)] for q in probs])
    return per.select("feature", F.posexplode(pts).alias("grid_pos", "value_num")).select(
        "feature", F.col("grid_pos").cast("int").alias("grid_pos"), "value_num"
    )


def with_value_text(grid: DataFrame) -> DataFrame:
    """Add `value` (number printed as in tree labels) to a numeric grid."""
    return grid.withColumn("value", number_text(F.col("value_num")))


@dataclass(frozen=True)
class GridPoint:
    feature: str
    grid_pos: int
    value: object  # level text for categories, float for numbers
    text: str


def collect_points(grid: DataFrame, max_points: int = MAX_GRID_POINTS) -> list[GridPoint]:
    """Bring a grid to the driver, in (feature, grid_pos) order, after checking its size."""
    cols = grid.columns
    has_num = "value_num" in cols
    sel = ["feature", "grid_pos"] + (["value_num"] if has_num else []) + (["value"] if "value" in cols else [])
    rows = grid.select(*sel).limit(max_points + 1).collect()
    if len(rows) > max_points:
        raise ValueError(f"grid has more than {max_points} points")
    pts = []
    for r in sorted(rows, key=lambda r: (r["feature"], r["grid_pos"])):
        if has_num:
            text = r["value"] if "value" in cols else None
            pts.append(GridPoint(r["feature"], int(r["grid_pos"]), r["value_num"], text))
        else:
            pts.append(GridPoint(r["feature"], int(r["grid_pos"]), r["value"], r["value"]))
    return pts
