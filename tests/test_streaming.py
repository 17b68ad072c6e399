"""Streaming jobs: the final output after a stop and restart equals the batch job, and
repeats arriving in later files change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candor.plans import explain, requests
from candor.sources.tables import read_applications
from candor.streaming import applications as streams
from compare import rows_of


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    """The application table cut into four files by request_id hash, plus a fifth file that
    repeats rows already sent. The re-sends (a later received_at) are made up for the test."""
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    apps = read_applications(spark, small_dir)
    parts = [apps.where(F.abs(F.hash("request_id")) % 4 == k) for k in range(4)]
    repeats = apps.limit(50).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    for k, part in enumerate(parts + [repeats]):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return folder, apps, [os.path.join(folder, f"part{k}") for k in range(5)]


def _stage(spark, paths, upto):
    """A source folder holding the first `upto` files, as a feed receives them."""
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    for i, p in enumerate(paths[:upto]):
        spark.read.parquet(p).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"in{i}"))
    return src


def _copy_next(spark, paths, src, start, upto):
    for i in range(start, upto):
        spark.read.parquet(paths[i]).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"in{i}"))


def test_scores_survive_restart_and_equal_batch(spark, small_dir, feed):
    _folder, apps, paths = feed
    scorer = explain.forest_scorer(spark, small_dir)
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    src = _stage(spark, paths, 2)
    streams.stream_scores(spark, src + "/*", out, scorer, max_files_per_trigger=1)
    _copy_next(spark, paths, src, 2, 5)
    got = streams.stream_scores(spark, src + "/*", out, scorer, max_files_per_trigger=1)
    again = streams.stream_scores(spark, src + "/*", out, scorer, max_files_per_trigger=1)
    want = requests.score_requests(requests.current_requests(apps), scorer)
    cols = want.columns
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([r.asDict() for r in want.collect()], cols)
    assert again.count() == got.count() == got.select("request_id").distinct().count()


def test_ingest_counts_copies_across_batches(spark, feed):
    _folder, apps, paths = feed
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    src = _stage(spark, paths, 5)
    got = streams.ingest(spark, src + "/*", out, max_files_per_trigger=2)
    total = apps.count() + 50
    assert got.agg(F.sum("copies")).first()[0] == total
    assert got.count() == apps.select("request_id").distinct().count()
    assert got.where(F.col("channel") != F.lower(F.trim("channel"))).count() == 0


def test_clean_table_is_the_same_for_any_split_and_restart(spark, feed):
    _folder, apps, paths = feed
    table = lambda frame: sorted((tuple(r) for r in frame.collect()), key=str)
    src, out = _stage(spark, paths, 2), tempfile.mkdtemp(prefix="out-", dir="/tmp")
    streams.ingest(spark, src + "/*", out, max_files_per_trigger=1)
    _copy_next(spark, paths, src, 2, 5)
    got = table(streams.ingest(spark, src + "/*", out, max_files_per_trigger=1))
    versions = len(os.listdir(out + "/clean"))
    assert table(streams.ingest(spark, src + "/*", out)) == got and len(os.listdir(out + "/clean")) == versions == 2
    whole = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    assert table(streams.ingest(spark, src + "/*", whole)) == got


def test_contributions_log_has_one_row_for_each_request(spark, small_dir, feed):
    _folder, apps, paths = feed
    scorer = explain.forest_scorer(spark, small_dir)
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = streams.stream_contributions(spark, _stage(spark, paths, 4) + "/*", out, scorer)
    requests_sent = apps.select("request_id").distinct().count()
    assert got.count() == 24 * requests_sent
    log = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(out + "/by_request/contributions")
    assert log.count() == requests_sent
