"""Shapley contributions of a tree ensemble, and what is read from them.

Contributions are computed per row on Arrow batches (`ForestScorer.with_contributions`), in
log-odds: bias + the sum of the feature contributions is the row's margin. Everything after
that is column work: long form by `unpivot`, reason codes by sorting a small per-row array
(no window over a key, so repeated rows and keys cost nothing extra), global importance by one
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from candor.functions.columns import sigmoid


def contributions_wide(scored_phi: DataFrame, keep, features) -> DataFrame:
    """keep columns, bias, one column per feature (named as the feature), margin."""
    return scored_phi.select(
        *keep, "bias", *[F.col(f"phi_{f}").alias(f) for f in features], "margin"
    )


def contributions_long(wide: DataFrame, keep, features, with_bias: bool = True) -> DataFrame:
    """keep columns, feature, contribution: one row per feature (and `bias`)."""
    names = (["bias"] if with_bias else []) + list(features)
    return wide.select(*keep, *names).unpivot(list(keep), names, "feature", "contribution")


def contribution_check(wide: DataFrame, features, tolerance: float = 1e-9) -> DataFrame:
    """rows, the largest |sigmoid(bias + sum of contributions) - p1| and the number of rows
    above `tolerance`, where p1 comes from routing the row through the trees."""
    total = F.col("bias")
    for f in features:
        total = total + F.col(f)
    diff = F.abs(sigmoid(total) - sigmoid(F.col("margin")))
    return wide.select(diff.alias("_d")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_d").alias("max_abs_diff"),
        F.count(F.when(F.col("_d") > F.lit(tolerance), 1)).cast("bigint").alias("rows_over_tol"),
    )


def top_reasons(wide: DataFrame, keep, features, k: int = 3, value_text: dict | None = None,
                decimals: int | None = None) -> DataFrame:
    """The k features with the largest contributions per row (ties by feature name), as rows
    keep..., rank, feature, contribution [, value]. `value_text` maps a feature to a column
    with its submitted value as text; `decimals` rounds contributions for the ranking only."""
    entries = [
        F.struct(
            (-F.col(f) if decimals is None else F.round(-F.col(f), decimals)).alias("neg"),
            F.lit(f).alias("feature"),
            F.col(f).alias("contribution"),
            *([value_text[f].alias("value")] if value_text else []),
        )
        for f in features
    ]
    top = F.slice(F.array_sort(F.array(*entries)), 1, k)
    out = wide.select(*keep, F.posexplode(top).alias("_r", "_e")).select(
        *keep,
        (F.col("_r") + 1).cast("int").alias("rank"),
        F.col("_e.feature").alias("feature"),
        F.col("_e.contribution").alias("contribution"),
        *([F.col("_e.value").alias("value")] if value_text else []),
    )
    return out


def global_importance(wide: DataFrame, features) -> DataFrame:
    """Per feature: mean |contribution|, mean contribution, rows above 0, rank by mean_abs."""
    aggs = []
    for f in features:
        aggs += [
            F.avg(F.abs(F.col(f))).alias(f"a_{f}"),
            F.avg(F.col(f)).alias(f"m_{f}"),
            F.count(F.when(F.col(f) > 0, 1)).alias(f"p_{f}"),
        ]
    one = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.coalesce(F.col(f"a_{f}"), F.lit(0.0)).alias("mean_abs"),
                F.col(f"m_{f}").alias("mean"),
                F.col(f"p_{f}").cast("bigint").alias("positive_rows"),
            )
            for f in features
        ]
    )
    long = one.select(F.explode(rows).alias("r")).select("r.*")
    order = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(order).cast("int"))
