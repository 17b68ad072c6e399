"""Drift, gains, backtest, fairness, what-if and reason-code jobs against plain Python over the rows."""

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from candor.operators import metrics
from candor.plans import evaluate, explain, monitor, requests, tables, training
from candor.schema import CREDIT
from candor.streaming import applications as streams


@pytest.fixture(scope="module")
def scored_test(spark, small_dir):
    return explain.attach_predictions(spark, small_dir).collect()


@pytest.fixture(scope="module")
def scored_requests(spark, small_dir):
    return explain.forest_scorer(spark, small_dir).with_scores(requests.requests(spark, small_dir)).collect()


def test_stability_by_hand(spark):
    """Rows made up for the test: a category that moves, a number that doesn't, a column of NULLs."""
    base = spark.createDataFrame([(1, float(k), None) for k in range(10)], "c int, x double, n double")
    now = spark.createDataFrame([(1 + k % 2, float(k), None) for k in range(10)], "c int, x double, n double")
    found = {r.feature: r for r in monitor.stability(base, now, ["c"], ["x", "n"]).collect()}
    moved = (0.5 - 1) * math.log(0.5) + (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert found["c"].psi == pytest.approx(moved) and found["c"].drifted and found["c"].bins == 2
    assert found["x"].psi == pytest.approx(0) and found["x"].bins == 10 and not found["x"].drifted
    assert found["n"].psi == pytest.approx(0) and found["n"].bins == 1


def test_drift_covers_every_feature_and_the_score(spark, small_dir, scored_requests):
    found = {r.feature: r for r in monitor.psi_drift(spark, small_dir).collect()}
    assert set(found) == {*CREDIT.features, "score"}
    train = [r.LIMIT_BAL for r in tables.train_table(spark, small_dir).collect()]
    known = sorted(v for v in train if v is not None)
    deciles = [known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)]
    place = lambda v: None if v is None else sum(d < v for d in deciles)
    e, a = Counter(map(place, train)), Counter(place(r.LIMIT_BAL) for r in scored_requests)
    shares = [(max(e[b] / len(train), 1e-4), max(a[b] / len(scored_requests), 1e-4)) for b in {*e, *a}]
    assert found["LIMIT_BAL"].psi == pytest.approx(sum((y - x) * math.log(y / x) for x, y in shares), abs=1e-9)


def test_gains_by_decile(spark, small_dir, scored_test):
    rows = [(round(r.p1, 9), r[CREDIT.label]) for r in scored_test if r[CREDIT.label] is not None]
    want = defaultdict(list)
    for s, y in rows:
        want[1 + 10 * sum(t > s for t, _ in rows) // len(rows)].append((s, y))
    monitor_rows = evaluate.gains_lift(spark, small_dir).collect()
    found = {r.decile: r for r in monitor_rows if (r.model, r.split) == ("gbm", "test")}
    assert {k: (r.rows, r.defaults, r.min_score) for k, r in found.items()} == {
        k: (len(v), sum(y for _, y in v), min(s for s, _ in v)) for k, v in want.items()}
    for group in {(r.model, r.split) for r in monitor_rows}:
        last = max((r for r in monitor_rows if (r.model, r.split) == group), key=lambda r: r.decile)
        assert last.capture_rate == 1 and abs(last.ks) < 1e-12


def test_thresholds_of_both_models(spark, small_dir):
    found = evaluate.model_threshold_metrics(spark, small_dir)
    one = found.where("model = 'gbm' and split = 'test'").drop("model", "split")
    alone = evaluate.threshold_metrics(spark, small_dir)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, alone.collect()))
    sizes = found.groupBy("split").agg(F.countDistinct(F.expr("tp + fp + tn + fn")).alias("sizes"), F.countDistinct("model").alias("models"))
    assert [(r.sizes, r.models) for r in sizes.collect()] == [(1, 2), (1, 2)]


def test_backtest_counts_each_known_request_once(spark, small_dir, scored_test, scored_requests):
    outcome = {}
    for r in scored_test:
        if r[CREDIT.label] is not None:
            outcome[r.ID] = max(r[CREDIT.label], outcome.get(r.ID, 0))
    want = defaultdict(list)
    for r in scored_requests:
        if r.ID in outcome and r.applied_at is not None:
            at = r.applied_at.astimezone(datetime.timezone.utc)
            want[datetime.date(at.year, at.month, 1)].append((outcome[r.ID], r.p1))
    found = monitor.score_backtest(spark, small_dir).collect()
    assert {r.month: (r.requests, r.defaults) for r in found} == {m: (len(v), sum(y for y, _ in v)) for m, v in want.items()}
    assert all(r.mean_p1 == pytest.approx(sum(p for _, p in want[r.month]) / r.requests) for r in found)


def test_fairness_groups(spark, small_dir, scored_test):
    found = {(r.feature, r.group_value): r for r in monitor.fairness_by_group(spark, small_dir).collect()}
    groups = defaultdict(list)
    for r in scored_test:
        groups["AGE", str(r.AGE // 10 * 10) if r.AGE else "unknown"].append(r)
        groups["SEX", "unknown" if r.SEX is None else str(r.SEX)].append(r)
    assert {k for k in found if k[0] != "MARRIAGE"} == set(groups)
    for key, rows in groups.items():
        good = [r for r in rows if r[CREDIT.label] == 0]
        assert found[key].rows == len(rows)
        assert found[key].approval_rate == pytest.approx(sum(r.p1 < 0.5 for r in rows) / len(rows))
        assert found[key].false_decline_rate == (pytest.approx(sum(r.p1 >= 0.5 for r in good) / len(good)) if good else None)
    largest = max((k for k in groups if k[0] == "SEX" and k[1] != "unknown"), key=lambda k: len(groups[k]))
    assert found[largest].impact_ratio == 1


def test_what_if_answers_bring_approval(spark, small_dir, scored_requests):
    found = monitor.declined_what_if(spark, small_dir).collect()
    assert {r.request_id for r in found} == {r.request_id for r in scored_requests if r.p1 >= 0.5}
    assert all(r.p1 >= 0.5 and (r.feature is None or r.new_p1 < 0.5) for r in found)
    changed = [r for r in found if r.feature == "PAY_0"][:3]
    scorer = explain.forest_scorer(spark, small_dir)
    levels = explain.level_grid(spark, small_dir).where("feature = 'PAY_0'").select(F.col("value").cast("int").alias("PAY_0"))
    for r in changed:
        row = requests.requests(spark, small_dir).where(F.col("request_id") == r.request_id)
        tries = row.drop("PAY_0").crossJoin(levels)
        good = [t.PAY_0 for t in scorer.with_scores(tries.select(*CREDIT.features)).collect() if t.p1 < 0.5]
        assert r.new_value == min(good, key=lambda v: (abs(v - r.value), v))


def test_dependence_and_stream_equal_the_batch_contributions(spark, small_dir):
    key = lambda rows, k: sorted((r[k], r.feature, round(r.contribution, 9)) for r in rows)
    batch = explain.shapley_contributions(spark, small_dir).where("feature <> 'bias'").collect()
    assert key(explain.shapley_dependence(spark, small_dir).collect(), "ID") == key(batch, "ID")
    stream = streams.stream_application_contributions(spark, small_dir).collect()
    assert key(stream, "request_id") == key(requests.application_contributions(spark, small_dir).collect(), "request_id")


def test_rare_positives_keep_their_precision(spark):
    rows = spark.range(200_000).select(F.lit("a").alias("g"), (F.col("id") >= 199_980).cast("int").alias("label"), (F.col("id") / 200_000).alias("p1"))
    found = metrics.binary_metrics(rows, "g", approx=True).first()
    assert found.average_precision == pytest.approx(1, abs=0.005) and found.auc == pytest.approx(1, abs=0.005)


def test_trained_model_is_explained(spark, small_dir):
    found = training.gbm_train_and_explain(spark, small_dir)
    count = tables.test_table(spark, small_dir).count()
    assert found.count() == 24 * count
    assert found.where("feature = 'bias'").select(F.countDistinct("contribution")).first()[0] == 1
