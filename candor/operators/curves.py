"""Partial dependence, ICE curves and the diagnostics built on them.

Partial dependence of a feature is the mean prediction with the feature forced to a grid value
on every row; ICE is the same per row, without the mean. Both read the same per-row array of
perturbed scores, so the perturbed rows are never materialised or shuffled: the mean is a
partial aggregate inside each task, then one small final aggregate. Scorers are
interchangeable (`candor.operators.scoring`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.operators.grids import GridPoint

FLAT_TOLERANCE = 1e-12


def _points_df(spark, points: list[GridPoint]) -> DataFrame:
    rows = [
        (k, p.feature, p.grid_pos, p.text, float(p.value) if not isinstance(p.value, str) and p.value is not None else None)
        for k, p in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "k int, feature string, grid_pos int, value string, value_num double"
    )


def perturbed(df: DataFrame, scorer, settings, keep=()) -> DataFrame:
    """Rows of `df` (key columns `keep` plus the features) with `p1s`, one probability per
    setting."""
    cols = list(dict.fromkeys([*keep, *scorer.spec.features]))
    return scorer.with_perturbed(df.select(*cols), settings)


def mean_curves(df: DataFrame, scorer, settings) -> DataFrame:
    """(k, mean_p1, stddev_p1, std_error, n): the mean probability under each setting."""
    means = scorer.perturbed_means(df.select(*scorer.spec.features), settings)
    return means.withColumn("std_error", F.col("stddev_p1") / F.sqrt(F.col("n")))


def partial_dependence(df: DataFrame, scorer, points: list[GridPoint]) -> DataFrame:
    """(feature, grid_pos, value, value_num, mean_p1, stddev_p1, std_error, n), one row per
    grid point; points may cover several features."""
    spark = df.sparkSession
    stats = mean_curves(df, scorer, [{p.feature: p.value} for p in points])
    return stats.join(F.broadcast(_points_df(spark, points)), "k").select(
        "feature", "grid_pos", "value", "value_num", "mean_p1", "stddev_p1", "std_error", F.col("n").cast("bigint")
    )


def ice_curves(df: DataFrame, scorer, points: list[GridPoint], key: str = "ID") -> DataFrame:
    """(key, grid_pos, value, p1): every row's prediction at every grid point of one feature."""
    texts = F.array(*[F.lit(p.text) for p in points]).cast("array<string>")
    pos = F.array(*[F.lit(p.grid_pos) for p in points]).cast("array<int>")
    return (
        perturbed(df, scorer, [{p.feature: p.value} for p in points], keep=[key])
        .select(key, F.posexplode("p1s").alias("k", "p1"))
        .select(
            key,
            F.element_at(pos, F.col("k") + 1).cast("int").alias("grid_pos"),
            F.element_at(texts, F.col("k") + 1).alias("value"),
            "p1",
        )
    )


def perturb_records(df: DataFrame, feature: str, grid: DataFrame) -> DataFrame:
    """Every row once per grid value of `feature`, with the feature overwritten and grid_pos
    appended; columns keep their order and types. The grid is small and broadcast."""
    ftype = dict(df.dtypes)[feature]
    g = grid.where(F.col("feature") == feature).select(
        F.col("grid_pos").cast("int").alias("grid_pos"), F.col("value").alias("_grid_value")
    )
    out = df.crossJoin(F.broadcast(g))
    cols = [F.col("_grid_value").cast(ftype).alias(c) if c == feature else F.col(c) for c in df.columns]
    return out.select(*cols, "grid_pos")


def pdp_ice_overlay(df: DataFrame, scorer, points: list[GridPoint], key: str = "ID") -> DataFrame:
    """ICE rows with the partial dependence value of their grid point and the gap."""
    pdp = partial_dependence(df, scorer, points).select("grid_pos", F.col("mean_p1").alias("pdp_p1"))
    ice = ice_curves(df, scorer, points, key)
    return ice.join(F.broadcast(pdp), "grid_pos").select(
        key, "grid_pos", "value", F.col("p1").alias("ice_p1"), "pdp_p1", (F.col("p1") - F.col("pdp_p1")).alias("gap")
    )


def _curve_means(df, scorer, points) -> list[float]:
    pdp = partial_dependence(df, scorer, points).select("grid_pos", "mean_p1").collect()
    by_pos = {r["grid_pos"]: r["mean_p1"] for r in pdp}
    return [by_pos[p.grid_pos] for p in points]


def ice_divergence(df: DataFrame, scorer, points: list[GridPoint], key: str = "ID") -> DataFrame:
    """Per row: the population standard deviation over grid points of (ICE - PDP), the
    largest |ICE - PDP| and the number of points. A curve parallel to the PDP has 0; without
    points both measures are NULL."""
    means = _curve_means(df, scorer, points)
    g = len(points)
    size = F.lit(float(g) if g else None).cast("double")
    pdp = F.array(*[F.lit(float(m)) for m in means]).cast("array<double>")
    rows = perturbed(df, scorer, [{p.feature: p.value} for p in points], keep=[key])
    gap = F.zip_with("p1s", pdp, lambda a, b: a - b)
    return (
        rows.select(key, gap.alias("_gap"))
        .withColumn("_m", F.aggregate("_gap", F.lit(0.0), lambda acc, x: acc + x) / size)
        .select(
            key,
            F.sqrt(
                F.aggregate("_gap", F.lit(0.0), lambda acc, x: acc + (x - F.col("_m")) * (x - F.col("_m")))
                / size
            ).alias("divergence"),
            F.array_max(F.transform("_gap", lambda x: F.abs(x))).alias("max_abs_gap"),
            F.lit(g).cast("int").alias("points"),
        )
    )


def _shape_columns(curve) -> list:
    diffs = F.zip_with(F.slice(curve, 2, F.greatest(F.size(curve) - 1, F.lit(0))),
                       F.slice(curve, 1, F.greatest(F.size(curve) - 1, F.lit(0))), lambda a, b: a - b)
    rises = F.size(F.filter(diffs, lambda d: d > F.lit(FLAT_TOLERANCE))).cast("int")
    falls = F.size(F.filter(diffs, lambda d: d < F.lit(-FLAT_TOLERANCE))).cast("int")
    return [rises, falls]


def _shape(rises, falls):
    return (
        F.when((rises == 0) & (falls == 0), "flat")
        .when(falls == 0, "increasing")
        .when(rises == 0, "decreasing")
        .otherwise("mixed")
    )


def monotonicity(df: DataFrame, scorer, points: list[GridPoint], key: str = "ID") -> DataFrame:
    """(key, rises, falls, shape) for the partial dependence curve (key NULL) and every
    row's ICE curve. Changes within 1e-12 count as flat."""
    spark = df.sparkSession
    means = _curve_means(df, scorer, points)
    key_type = dict(df.dtypes)[key]
    pdp = spark.createDataFrame([(means,)], "curve array<double>").select(
        F.lit(None).cast(key_type).alias(key), F.col("curve")
    )
    ice = perturbed(df, scorer, [{p.feature: p.value} for p in points], keep=[key]).select(
        key, F.col("p1s").alias("curve")
    )
    both = pdp.unionByName(ice)
    rises, falls = _shape_columns(F.col("curve"))
    return both.select(key, rises.alias("rises"), falls.alias("falls")).withColumn(
        "shape", _shape(F.col("rises"), F.col("falls"))
    )


def two_way_dependence(df: DataFrame, scorer, first: list[GridPoint], second: list[GridPoint]) -> DataFrame:
    """Joint partial dependence over every pair of grid values of two features, with the
    interaction: mean(a, b) - pd_first(a) - pd_second(b) + mean of the unchanged rows."""
    spark = df.sparkSession
    pairs = [(a, b) for a in first for b in second]
    settings = [{a.feature: a.value, b.feature: b.value} for a, b in pairs]
    settings += [{a.feature: a.value} for a in first] + [{b.feature: b.value} for b in second] + [{}]
    stats = {r["k"]: (r["mean_p1"], r["n"]) for r in mean_curves(df, scorer, settings).collect()}
    if not stats:  # no rows to average over
        pairs, stats = [], {len(settings) - 1: (None, 0)}
    np_, nf = len(pairs), len(first)
    base = stats[len(settings) - 1][0]
    rows = []
    for i, (a, b) in enumerate(pairs):
        mean, n = stats[i]
        pd_a = stats[np_ + first.index(a)][0]
        pd_b = stats[np_ + nf + second.index(b)][0]
        rows.append((a.text, b.text, mean, int(n), mean - pd_a - pd_b + base))
    return spark.createDataFrame(rows, "first string, second string, mean_p1 double, n bigint, interaction double")


def grid_support_levels(train: DataFrame, feature: str, grid: DataFrame) -> DataFrame:
    """(feature, grid_pos, value, rows): training rows at each level of a level grid."""
    counts = (
        train.select(F.col(feature).cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    g = grid.where(F.col("feature") == feature).select("feature", "grid_pos", "value")
    return g.join(counts, "value", "left").select(
        "feature", "grid_pos", "value", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def grid_support_buckets(train: DataFrame, feature: str, points: list[GridPoint]) -> DataFrame:
    """(feature, grid_pos, value, rows): training rows in [g_k, g_k+1) for k = 0..n-2, the last
    bucket closed; value is the bucket's lower bound as text. Outside values and NULLs fall in
    no bucket."""
    spark = train.sparkSession
    g = [float(p.value) for p in points]
    x = F.col(feature).cast("double")
    bucket = None
    for k in range(len(g) - 1):
        last = k == len(g) - 2
        cond = (x >= F.lit(g[k])) & ((x <= F.lit(g[k + 1])) if last else (x < F.lit(g[k + 1])))
        bucket = F.when(cond, F.lit(k)) if bucket is None else bucket.when(cond, F.lit(k))
    if bucket is None:
        return spark.createDataFrame([], "feature string, grid_pos int, value string, rows bigint")
    counts = (
        train.select(bucket.alias("grid_pos"))
        .where(F.col("grid_pos").isNotNull())
        .groupBy("grid_pos")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    pts = spark.createDataFrame(
        [(p.feature, p.grid_pos, p.text) for p in points[:-1]], "feature string, grid_pos int, value string"
    )
    return pts.join(F.broadcast(counts), "grid_pos", "left").select(
        "feature", "grid_pos", "value", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
