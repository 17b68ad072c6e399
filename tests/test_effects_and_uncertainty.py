"""Accumulated effects, standard errors, calibration and exact order statistics against plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candor.models.forest import Forest
from candor.operators import curves, effects, grids, uncertainty
from candor.operators.grids import GridPoint
from candor.operators.scoring import ForestScorer
from candor.plans import evaluate, explain, tables
from candor.schema import CREDIT, NODE_SCHEMA, FeatureSpec

SPEC = FeatureSpec(key="k", label="y", categorical=(), numeric=("a", "b"), order=("a", "b"))


def _scores(frame, scorer):
    return np.array([r.p1 for r in scorer.with_scores(frame.repartition(1)).select("p1").collect()])


def test_accumulated_effects_follow_their_definition(spark, small_dir):
    test = tables.test_table(spark, small_dir).coalesce(1)
    scorer = explain.forest_scorer(spark, small_dir)
    found = {}
    for r in explain.accumulated_local_effects(spark, small_dir).collect():
        found.setdefault(r.feature, []).append(r)
    assert set(found) == set(CREDIT.numeric) | {f for f in CREDIT.categorical if f.startswith("PAY_")}
    for feature in ("LIMIT_BAL", "PAY_0", "AGE"):
        rows = sorted(found[feature], key=lambda r: r.grid_pos)
        known = test.where(F.col(feature).isNotNull()).select(*CREDIT.features).toPandas()
        v = known[feature].to_numpy(float)
        ordered = np.sort(v)
        ends = sorted(set(v)) if feature == "PAY_0" else sorted({ordered[0], *(ordered[math.ceil(len(v) * k / 10) - 1] for k in range(1, 11))})
        assert [r.value for r in rows] == ends
        frame = test.where(F.col(feature).isNotNull()).select(*CREDIT.features)
        kind = dict(frame.dtypes)[feature]
        curve, mean = [0.0], 0.0
        for i in range(1, len(ends)):
            inside = (v > ends[i - 1]) & (v <= ends[i]) | ((i == 1) & (v == ends[0]))
            high, low = (_scores(frame.withColumn(feature, F.lit(e).cast(kind)), scorer) for e in (ends[i], ends[i - 1]))
            effect = (high - low)[inside].mean() if inside.any() else 0.0
            assert (rows[i].rows, rows[i].local_effect) == (inside.sum(), pytest.approx(effect, abs=1e-12))
            mean += (curve[-1] + effect * (v[inside] - ends[i - 1]) / (ends[i] - ends[i - 1])).sum() / len(v)
            curve.append(curve[-1] + effect)
        assert [r.ale for r in rows] == pytest.approx([c - mean for c in curve], abs=1e-12)


def test_accumulated_effects_recover_a_planted_effect_of_correlated_features(spark):
    """Made-up model: from 5 up, b adds 2 to the log-odds. Where a and b lie far apart, as in no row, the
    score jumps by 9, which misleads partial dependence."""
    def node(tree, n, f=None, thr=None, left=None, right=None, value=None):
        return {c: None for c in NODE_SCHEMA.names} | {"tree_id": tree, "node_id": n, "feature": f, "threshold": thr, "left_id": left,
                                                       "right_id": right, "value": value, "cover": 1.0, "na_left": True}
    nodes = [node(0, 0, "b", 4.5, 1, 2), node(0, 1, value=0.0), node(0, 2, value=2.0), node(1, 0, "a", 4.5, 1, 2), node(1, 1, "b", 7.5, 3, 4),
             node(1, 2, "b", 1.5, 5, 6), node(1, 3, value=0.0), node(1, 4, value=9.0), node(1, 5, value=9.0), node(1, 6, value=0.0)]
    scorer = ForestScorer(Forest(nodes), SPEC)
    rows = spark.range(1000).select(*[(F.col("id") % 10).cast("double").alias(c) for c in "ab"])
    found = effects.accumulated_effects(rows, scorer, effects.interval_ends(rows, [], ["a", "b"])).collect()
    planted = 1 / (1 + math.exp(-2)) - 0.5
    assert {r.value: r.local_effect for r in found if r.feature == "b"} == pytest.approx({float(k): planted * (k == 5) for k in range(10)})
    forced = curves.partial_dependence(rows, scorer, [GridPoint("b", k, float(k), str(k)) for k in (5, 9)]).collect()
    assert abs(forced[0].mean_p1 - forced[1].mean_p1) > 0.02


def test_standard_errors_of_one_binary_feature_have_a_closed_form(spark):
    cells = {"1": (300, 0.2), "2": (700, 0.5)}
    logit = {k: math.log(p / (1 - p)) for k, (_, p) in cells.items()}
    table = [("intercept", None, logit["1"], None), ("SEX", "2", logit["2"] - logit["1"], None), ("SEX", "9", 0.5, None),
             ("AGE", None, 0.0, 0.0), ("LIMIT_BAL", None, 0.0, 0.0)]
    coefficients = spark.createDataFrame(table, "feature string, level string, coefficient double, impute_value double")
    rows = spark.range(1000).select(F.when(F.col("id") < 300, 1).otherwise(2).alias("SEX"),
                                    (F.col("id") % 7).alias("AGE"), (F.col("id") % 7 * 2).cast("double").alias("LIMIT_BAL"))
    found = {(r.feature, r.level): r for r in uncertainty.coefficient_errors(rows, coefficients).collect()}
    assert [found[k].std_error for k in (("SEX", "9"), ("AGE", None), ("LIMIT_BAL", None))] == [None] * 3
    found = {(r.feature, r.level): r for r in uncertainty.coefficient_errors(rows, coefficients.limit(3)).collect()}
    parts = {k: 1 / (n * p * (1 - p)) for k, (n, p) in cells.items()}
    assert found["intercept", None].std_error == pytest.approx(math.sqrt(parts["1"]))
    sex = found["SEX", "2"]
    assert sex.std_error == pytest.approx(math.sqrt(parts["1"] + parts["2"]))
    assert (sex.z, sex.ci_high) == (pytest.approx(sex.coefficient / sex.std_error), pytest.approx(sex.coefficient + 1.96 * sex.std_error))


def test_values_at_ranks_with_a_very_common_value(spark):
    values = [0.0] * 500 + [float(k % 97) - 40 for k in range(700)] + [None] * 30
    rows = spark.createDataFrame([(v, 1.0) for v in values], "a double, b double").repartition(5)
    found = grids.values_at_ranks(rows, ["a", "b"], lambda n: F.array(F.lit(1), F.floor(n / 3), F.lit(400), n), ranges=16).collect()
    ordered = sorted(v for v in values if v is not None)
    assert {r["at"]: r.x for r in found if r.feature == "a"} == {0: ordered[0], 1: ordered[399], 2: ordered[399], 3: ordered[-1]}
    assert sum(r.feature == "b" for r in found) == 4


def test_calibration_bins_hold_all_labelled_rows(spark, small_dir):
    found = evaluate.calibration_table(spark, small_dir).collect()
    scores = evaluate._labelled_scores(spark, small_dir).toPandas()
    for (model, split), part in scores.groupby(["model", "split"]):
        rows = [r for r in found if (r.model, r.split) == (model, split)]
        s, y = part.p1.round(9), part[CREDIT.label]
        bins = np.minimum(np.floor(s * 10), 9).astype(int)
        gaps = {b: y[bins == b].mean() - s[bins == b].mean() for b in set(bins)}
        assert {r.bin: r.gap for r in rows} == pytest.approx(gaps)
        assert {r.bin: r.rows for r in rows} == {b: int((bins == b).sum()) for b in gaps}
        error = sum(abs(gaps[b]) for b in bins) / len(bins)
        assert [r.calibration_error for r in rows] == pytest.approx([error] * len(rows))
