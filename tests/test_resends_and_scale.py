"""Re-sends that reach a stream before their original, changed models, very large counts, and other
states that a single run over clean tables does not reach. The re-sends are made up for the tests."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from candor.operators import grids, metrics
from candor.operators.scoring import _list_array
from candor.plans import explain, requests
from candor.sources.storage import upsert
from candor.sources.tables import read_applications
from candor.streaming import applications as streams


def _reversed_feed(spark, small_dir):
    """Later re-sends with other values, hour and channel arrive first, then a file without any
    applied_at, then the originals."""
    apps = read_applications(spark, small_dir).where("request_id % 5 = 0")
    changed = (apps.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 2 DAY"))
               .withColumn("applied_at", F.col("applied_at") + F.expr("INTERVAL 30 HOUR"))
               .withColumn("channel", F.lit("branch")).withColumn("PAY_0", F.lit(8)))
    timeless = apps.limit(3).withColumn("request_id", -F.col("request_id") - 1).withColumn("applied_at", F.lit(None).cast("timestamp"))
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    parts = [changed, timeless, apps]
    scorer = explain.forest_scorer(spark, small_dir)
    return src, out, parts, scorer


def _feed(spark, src, k, part):
    part.coalesce(1).write.parquet(os.path.join(src, f"in{k}"))


def test_reasons_and_hours_equal_the_batch_result_in_any_order(spark, small_dir):
    src, out, parts, scorer = _reversed_feed(spark, small_dir)
    for k, part in enumerate(parts):
        _feed(spark, src, k, part)
        reasons = streams.stream_reasons(spark, src + "/*", out + "/reasons", scorer)
        hours = streams.stream_hourly(spark, src + "/*", out + "/hours", scorer)
    current = requests.current_requests(spark.read.schema(parts[0].schema).parquet(src + "/*"))
    want = requests.declined_reasons(current, scorer)
    key = lambda rows: sorted((r.request_id, r.rank, r.feature) for r in rows)
    assert key(reasons.collect()) == key(want.collect())
    timed = requests.score_requests(current.where("applied_at is not null"), scorer)
    want = timed.groupBy(F.date_trunc("hour", "applied_at").alias("hour_start"), F.coalesce("channel", F.lit("unknown")).alias("channel")).count()
    assert sorted((r.hour_start, r.channel, r.requests) for r in hours.collect()) == sorted(map(tuple, want.collect()))


def test_new_scores_win_over_stored_ones(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="out-", dir="/tmp"), "scores")
    rows = lambda score: spark.createDataFrame([(1, 5, score), (2, 6, score)], "id long, at long, score double")
    upsert(spark, path, rows(0.1), "id", "at")
    assert {r.score for r in upsert(spark, path, rows(0.9), "id", "at").collect()} == {0.9}


def test_ranking_measures_on_billions_of_ties(spark):
    counts = spark.createDataFrame([("all", 0.9, 4_000_000_000, 4_000_000_000), ("all", 0.1, 0, 4_000_000_000)], "_group string, _s double, pos long, neg long")
    assert abs(metrics._ranking_from_counts(counts, 4).first().auc_num / (4e9 * 8e9) - 0.75) < 1e-9


def test_approximate_metrics_find_the_groups(spark):
    scored = spark.range(200).select(F.lit("a").alias("g"), (F.col("id") >= 100).cast("int").alias("label"), (F.col("id") / 200).alias("p1"))
    row = metrics.binary_metrics(scored, "g", approx=True).first()
    assert row.rows == 200 and abs(row.auc - 1) < 0.005


def test_text_levels_and_empty_grids(spark):
    frame = spark.createDataFrame([("b",), ("10",), ("9",), ("a",), (None,)], "x string")
    assert [r.value for r in grids.level_grid(frame, ["x"]).orderBy("grid_pos").collect()] == ["9", "10", "a", "b"]
    assert _list_array(np.zeros((3, 0))).to_pylist() == [[], [], []]


def test_preview_is_the_head_of_all_scores(spark, small_dir):
    head = explain.preview(spark, small_dir).collect()
    ids = [r.ID for r in head]
    assert len(head) == 6 and ids == [r.ID for r in explain.test_table(spark, small_dir).select("ID").orderBy("ID").limit(6).collect()]
