"""Grids, metrics, formatting and table operators on small rows built here, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from candor.functions.columns import number_text, seeded_split
from candor.operators import grids, metrics, prepare
from candor.operators.ranking import running_totals


def test_decile_grid_interpolates_and_skips_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (16.0,), (None,)], "x double")
    got = {r.grid_pos: r.value_num for r in grids.quantile_grid(df, ["x"], ranges=3).collect()}
    assert [round(got[k], 9) for k in range(11)] == [1, 1.4, 1.8, 2.4, 3.2, 4, 5.6, 7.2, 9.6, 12.8, 16]


def test_constant_column_gives_eleven_equal_points_and_null_column_none(spark):
    df = spark.createDataFrame([(5.0, None)] * 7, "x double, y double")
    got = grids.quantile_grid(df, ["x", "y"]).collect()
    assert sorted(r.grid_pos for r in got) == list(range(11))
    assert {r.value_num for r in got} == {5.0}


def test_approx_grid_points_are_observed_and_near_rank(spark):
    vals = [float((i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    pts = {r.grid_pos: r.value_num for r in grids.quantile_grid_approx(df, ["x"]).collect()}
    s = sorted(vals)
    assert pts[0] == s[0] and pts[10] == s[-1]
    for k in range(1, 10):
        ranks = [i + 1 for i, v in enumerate(s) if v == pts[k]]
        assert ranks and min(abs(r - k * 100) for r in ranks) <= 10


def test_level_grid_orders_levels_numerically(spark):
    df = spark.createDataFrame([(-1,), (-2,), (10,), (2,), (None,), (2,)], "c int")
    got = [r.value for r in grids.level_grid(df, ["c"]).orderBy("grid_pos").collect()]
    assert got == ["-2", "-1", "2", "10"]


def test_running_totals_match_a_plain_cumulative_sum(spark):
    rows = [("a", float(i % 37), 1) for i in range(300)] + [("b", float(i), 2) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, x double, v int").groupBy("g", "x").agg(F.sum("v").alias("v"))
    got = {(r.g, r.x): r.cum_v for r in running_totals(df, ["g"], "x", ["v"], descending=True, ranges=5).collect()}
    for (g, x), cum in got.items():
        assert cum == sum(v for gg, xx, v in rows if gg == g and xx >= x)


def _brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_binary_metrics_equal_brute_force_with_ties_and_missing_labels(spark):
    # Made-up scores with ties, a NULL label and a group holding one class only.
    rows = [("g", 0.9, 1), ("g", 0.9, 0), ("g", 0.7, 1), ("g", 0.4, 0), ("g", 0.4, 1), ("g", 0.1, 0),
            ("g", 0.5, None), ("one", 0.3, 1), ("one", 0.6, 1)]
    df = spark.createDataFrame(rows, "grp string, p1 double, y int")
    got = {r.grp: r for r in metrics.binary_metrics(df, "grp", "y", "p1", groups=["g", "one", "empty"]).collect()}
    pairs = [(p, y) for g, p, y in rows if g == "g" and y is not None]
    assert got["g"].rows == 6 and got["g"].positives == 3
    assert got["g"].auc == pytest.approx(_brute_auc(pairs))
    assert got["g"].mse == pytest.approx(sum((p - y) ** 2 for p, y in pairs) / 6)
    assert got["g"].logloss == pytest.approx(-sum(y * math.log(p) + (1 - y) * math.log(1 - p) for p, y in pairs) / 6)
    # average precision over distinct scores, descending
    ap, tp, seen = 0.0, 0, 0
    for t in sorted({p for p, _ in pairs}, reverse=True):
        at = [y for p, y in pairs if p == t]
        tp += sum(at)
        seen += len(at)
        ap += (tp / seen) * sum(at) / 3
    assert got["g"].average_precision == pytest.approx(ap)
    assert got["one"].auc is None and got["one"].gini is None
    assert got["empty"].rows == 0 and got["empty"].auc is None


def test_approx_metrics_are_close(spark):
    rows = [("g", ((i * 37) % 1000) / 1000.0, int(((i * 37) % 1000) / 1000.0 + (i % 3) / 5 > 0.6)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, p1 double, y int")
    exact = metrics.binary_metrics(df, "grp", "y", "p1", groups=["g"]).first()
    approx = metrics.binary_metrics(df, "grp", "y", "p1", groups=["g"], approx=True).first()
    assert approx.auc == pytest.approx(exact.auc, abs=0.005)
    assert approx.average_precision == pytest.approx(exact.average_precision, abs=0.005)
    assert approx.mse == pytest.approx(exact.mse, rel=1e-9)


def test_number_text(spark):
    vals = [100000.5, -0.5, 2.0, 0.0, 1e9, 123456789.123456789, -0.0123456789012345678, None, 1e-7]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(number_text(F.col("x")).alias("t")).collect()]
    assert got == ["100000.5", "-0.5", "2", "0", "1000000000", "123456789.123457", "-0.0123456789012346", None,
                   "0.0000001"]


def test_seeded_split_is_stable_and_about_seventy_percent(spark):
    df = spark.range(20000).select(F.col("id").alias("ID"))
    a = df.select("ID", seeded_split(F.col("ID")).alias("s")).collect()
    b = df.repartition(7).select("ID", seeded_split(F.col("ID")).alias("s")).collect()
    assert {r.ID: r.s for r in a} == {r.ID: r.s for r in b}
    share = sum(r.s == "train" for r in a) / len(a)
    assert 0.68 < share < 0.72


def test_first_records_keeps_every_row_of_the_smallest_key(spark):
    df = spark.createDataFrame([(3, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "d")], "ID long, v string")
    assert sorted(r.v for r in prepare.first_records(df).collect()) == ["b", "b", "c"]


def test_numbers_show_at_most_fifteen_digits(spark):
    from candor.functions.columns import number_text
    shown = {1234567890123456789.0: "1234567890123460000", -9.87654321987654321e15: "-9876543219876540", 999999999999999.0: "999999999999999",
             100000.5: "100000.5", 0.1: "0.1", -0.0: "0", 1e20: "100000000000000000000", 2.0: "2"}
    rows = spark.createDataFrame([(v,) for v in shown], "v double").select("v", number_text(F.col("v")).alias("t")).collect()
    assert {r.v: r.t for r in rows} == shown
