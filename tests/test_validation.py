"""The additive model, calibration, monthly drift and cross-validation against plain Python."""

import datetime
import math
from collections import defaultdict

import pytest
from candor.operators.additive import AdditiveScorer, fit_additive
from candor.plans import monitor, requests, tables, training
from candor.schema import CREDIT, FeatureSpec


def nearest_rising(points):
    """Least-squares never falling values for (x, y), x distinct and sorted, by pooling neighbours."""
    blocks = []
    for x, ys in points:
        blocks.append([[x], sum(ys), len(ys)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            xs, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + total, blocks[-1][2] + n]
    return [(x, total / n) for xs, total, n in blocks for x in xs]


def test_additive_table_is_centred_and_scores_by_hand(spark, small_dir):
    table = training.gam_fit(spark, small_dir)
    rows = table.collect()
    total = next(r.rows for r in rows if r.kind == "intercept")
    curves = defaultdict(list)
    for r in rows:
        if r.kind != "intercept":
            curves[r.feature].append(r)
    assert set(curves) == set(CREDIT.features)
    for parts in curves.values():
        assert sum(r.rows for r in parts) == total
        assert sum(r.contribution * r.rows for r in parts) == pytest.approx(0, abs=1e-6)

    def matching(parts, x):
        known = [r for r in parts if x is not None and (r.level == str(x) if r.kind == "level" else r.kind == "range" and (
            r.lower is None or r.lower <= x) and (r.upper is None or x < r.upper))]
        return known or [r for r in parts if r.kind == "missing"]

    intercept = next(r.contribution for r in rows if r.kind == "intercept")
    for r in AdditiveScorer(table).with_margin(tables.test_table(spark, small_dir)).collect():
        hits = [matching(parts, r[f]) for f, parts in curves.items()]
        assert all(len(h) == 1 for h in hits)
        assert r.margin == pytest.approx(intercept + sum(h[0].contribution for h in hits))


def test_additive_curves_of_odd_features(spark):
    """Rows made up for the test: a constant, a column of NULLs and one telling level."""
    rows = spark.createDataFrame([(k % 2, str(k % 2), 3.0, None) for k in range(40)], "y int, c string, same double, none double")
    spec = FeatureSpec(key="k", label="y", categorical=("c",), numeric=("same", "none"), order=("c", "same", "none"))
    found = {(r.feature, r.kind, r.level): r.contribution for r in fit_additive(rows, spec).collect()}
    assert found["c", "level", "1"] > 1 > -1 > found["c", "level", "0"]
    assert found["same", "range", None] == pytest.approx(0) and found["none", "missing", None] == pytest.approx(0)
    unseen = spark.createDataFrame([("9", None, 1.0)], "c string, same double, none double")
    assert AdditiveScorer(fit_additive(rows, spec)).with_margin(unseen).first().margin == pytest.approx(found["intercept", "intercept", None])
    with pytest.raises(ValueError):
        fit_additive(rows.where("y > 1"), spec)


def test_stability_by_group(spark):
    """Rows made up for the test: one month like the base, one that lost a category and gained another."""
    months = [datetime.date(2026, 1, 1), datetime.date(2026, 2, 1)]
    base = spark.createDataFrame([(k % 2, float(k)) for k in range(10)], "c int, x double")
    now = spark.createDataFrame([(months[0], k % 2, float(k)) for k in range(10)] + [(months[1], 2, None)] * 3, "month date, c int, x double")
    found = {(r.month, r.feature): r for r in monitor.stability(base, now, ["c"], ["x"], by="month").collect()}
    assert len(found) == 4
    assert found[months[0], "c"].psi == pytest.approx(0) and found[months[0], "x"].psi == pytest.approx(0)
    gone, new = (0.0001 - 0.5) * math.log(0.0001 / 0.5), (1 - 0.0001) * math.log(1 / 0.0001)
    assert found[months[1], "c"].psi == pytest.approx(2 * gone + new)
    assert (found[months[1], "c"].rows, found[months[1], "c"].bins, found[months[1], "x"].bins) == (3, 3, 11)
    assert monitor.stability(base, now.limit(0), ["c"], ["x"], by="month").count() == 0
