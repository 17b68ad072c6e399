"""Running totals over a sorted column without pulling a whole group into one task.

A global cumulative sum is the core of exact AUC, precision-recall and order statistics. A
window ordered over the whole table would put every row in one task. Instead the sort key is
cut into ranges at approximate quantiles, each range is summed on its own (a window
partitioned by range), and the totals of the ranges before it are added from a small table
of range totals, broadcast back. Range boundaries come from one sketch per group, so skewed
values only make some ranges lighter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    ranges: int = 64,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add `cum_<v>` for each value column: the sum of v over the rows of the same group
    whose order value comes at or before this row's (larger-or-equal when descending).
    Rows are expected to be unique per (group, order value); aggregate first."""
    key = -F.col(order_col) if descending else F.col(order_col)
    data = df.withColumn("_ord", key.cast("double"))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = data.groupBy(*group_cols).agg(
            F.percentile_approx("_ord", probs, accuracy).alias("_bounds")
        )
        if group_cols:
            data = data.join(F.broadcast(bounds), group_cols)
        else:
            data = data.crossJoin(F.broadcast(bounds))
        data = data.withColumn(
            "_range", F.size(F.filter("_bounds", lambda b: b < F.col("_ord")))
        ).drop("_bounds")
    else:
        data = data.withColumn("_range", F.lit(0))
    totals = data.groupBy(*group_cols, "_range").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in value_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols,
        "_range",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    data = data.join(F.broadcast(offsets), [*group_cols, "_range"])
    within = Window.partitionBy(*group_cols, "_range").orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for v in value_cols:
        data = data.withColumn(f"cum_{v}", F.col(f"_off_{v}") + F.sum(v).over(within))
    return data.drop("_ord", "_range", *[f"_off_{v}" for v in value_cols])
