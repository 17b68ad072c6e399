"""Perturbed records, curve diagnostics, grid support and reason counts against plain Python."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candor.operators import curves
from candor.plans import explain, requests, tables
from candor.schema import CREDIT


@pytest.fixture(scope="module")
def ice(spark, small_dir):
    return explain.ice_curves(spark, small_dir).collect()


@pytest.fixture(scope="module")
def mean_curve(ice):
    points = defaultdict(list)
    for r in ice:
        points[r.grid_pos].append(r.p1)
    return [statistics.fmean(points[k]) for k in range(len(points))]


@pytest.fixture(scope="module")
def single_curves(ice, mean_curve):
    """The curves of the IDs that only one row has."""
    by_id = defaultdict(list)
    for r in sorted(ice, key=lambda r: r.grid_pos):
        by_id[r.ID].append(r.p1)
    return {k: v for k, v in by_id.items() if len(v) == len(mean_curve)}


def _shape(curve):
    steps = [b - a for a, b in zip(curve, curve[1:])]
    rises, falls = sum(s > 1e-12 for s in steps), sum(s < -1e-12 for s in steps)
    return rises, falls, {(0, 0): "flat", (1, 0): "increasing", (0, 1): "decreasing", (1, 1): "mixed"}[min(rises, 1), min(falls, 1)]


def test_each_record_is_copied_once_per_level(spark, small_dir):
    test = tables.test_table(spark, small_dir)
    found = explain.perturb_records(spark, small_dir)
    assert found.columns == [*test.columns, "grid_pos"]
    levels = sorted({r.PAY_0 for r in test.collect()} - {None})
    rest = [c for c in test.columns if c != "PAY_0"]
    want = Counter((level, k, *(r[c] for c in rest)) for r in test.collect() for k, level in enumerate(levels))
    assert Counter((r.PAY_0, r.grid_pos, *(r[c] for c in rest)) for r in found.collect()) == want


def test_overlay_sets_each_curve_beside_the_mean(spark, small_dir, ice, mean_curve):
    found = explain.pdp_ice_overlay(spark, small_dir).collect()
    rounded = lambda rows, p1: Counter((r.ID, r.grid_pos, r.value, round(r[p1], 9)) for r in rows)
    assert rounded(found, "ice_p1") == rounded(ice, "p1")
    for r in found:
        assert r.pdp_p1 == pytest.approx(mean_curve[r.grid_pos]) and r.gap == pytest.approx(r.ice_p1 - r.pdp_p1)


def test_divergence_is_the_spread_of_the_gap(spark, small_dir, mean_curve, single_curves):
    found = explain.ice_divergence(spark, small_dir).collect()
    assert len(found) == tables.test_table(spark, small_dir).count()
    for r in found:
        if r.ID in single_curves:
            gaps = [a - b for a, b in zip(single_curves[r.ID], mean_curve)]
            assert r.divergence == pytest.approx(statistics.pstdev(gaps), abs=1e-9)
            assert r.max_abs_gap == pytest.approx(max(map(abs, gaps))) and r.points == len(gaps)


def test_shapes_of_curves(spark, small_dir, mean_curve, single_curves):
    found = explain.monotonicity_check(spark, small_dir).collect()
    assert len(found) == tables.test_table(spark, small_dir).count() + 1
    assert [(r.rises, r.falls, r["shape"]) for r in found if r.ID is None] == [_shape(mean_curve)]
    assert all((r.rises, r.falls, r["shape"]) == _shape(single_curves[r.ID]) for r in found if r.ID in single_curves)


def test_grids_of_one_point_and_none(spark, small_dir):
    test, scorer = tables.test_table(spark, small_dir).limit(5), explain.linear_scorer(spark, small_dir)
    points = explain._level_points(test, "PAY_0")[:1]
    assert all(r.divergence == 0 and r.points == 1 for r in curves.ice_divergence(test, scorer, points).collect())
    assert {r["shape"] for r in curves.monotonicity(test, scorer, points).collect()} == {"flat"}
    assert [(r.divergence, r.max_abs_gap, r.points) for r in curves.ice_divergence(test, scorer, []).collect()] == [(None, None, 0)] * 5
    none = curves.ice_curves(test, scorer, [])
    assert none.count() == 0 and dict(none.dtypes)["value"] == "string"


def test_support_counts_training_rows(spark, small_dir):
    train = tables.train_split(spark, small_dir).collect()
    found = explain.grid_support(spark, small_dir).collect()
    levels = {r.value: r.rows for r in found if r.feature == "PAY_0"}
    counts = Counter(str(r.PAY_0) for r in train)
    assert levels == {k: counts[k] for k in levels} and len(levels) > 1
    grid = explain.quantile_grid(spark, small_dir).where("feature = 'LIMIT_BAL'").orderBy("grid_pos").collect()
    grid = [r.value_num for r in grid]
    limits = [r.LIMIT_BAL for r in train if r.LIMIT_BAL is not None]
    want = {k: sum(a <= x < b or (k == 9 and x == b) for x in limits) for k, (a, b) in enumerate(zip(grid, grid[1:]))}
    assert {r.grid_pos: r.rows for r in found if r.feature == "LIMIT_BAL"} == want


def test_logistic_curves_pass_through_the_unchanged_score(spark, small_dir):
    found = explain.glm_explain_test(spark, small_dir).collect()
    mean = {r.value: r.mean_p1 for r in explain.glm_partial_dependence(spark, small_dir).collect()}
    assert {r.value: r.mean_p1 for r in found if r.kind == "pdp"} == pytest.approx(mean)
    test = tables.test_table(spark, small_dir)
    first = test.where(F.col("ID") == test.agg(F.min("ID")).first()[0])
    own = {(str(r.PAY_0), round(r.p1, 9)) for r in explain.linear_scorer(spark, small_dir).with_scores(first.select(*CREDIT.features)).collect() if r.PAY_0 is not None}
    assert own <= {(r.value, round(r.mean_p1, 9)) for r in found if r.kind == "ice"}


def test_reason_summary_counts_the_reasons(spark, small_dir):
    reasons = requests.adverse_action_reasons(spark, small_dir).collect()
    declined = len({r.request_id for r in reasons})
    want = defaultdict(list)
    for r in reasons:
        want[r.feature, r["rank"]].append(r.contribution)
    found = {(r.feature, r["rank"]): r for r in requests.reason_code_summary(spark, small_dir).collect()}
    assert set(found) == set(want)
    for key, values in want.items():
        assert found[key].requests == len(values) and found[key].share == pytest.approx(len(values) / declined)
        assert found[key].mean_contribution == pytest.approx(statistics.fmean(values))
