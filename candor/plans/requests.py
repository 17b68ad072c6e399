"""Batch jobs over the application feed: one current score, contribution set and reason
code set per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.functions.columns import number_text, sigmoid
from candor.operators import shapley
from candor.operators.requests import clean_channel, current_requests
from candor.plans.explain import forest_scorer
from candor.schema import CREDIT
from candor.sources.storage import source_path, stored, upsert
from candor.sources.tables import read_applications, table_path

REQUEST = "request_id"
DECLINE_AT = 0.5


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id from its earliest received row, with copies."""
    return current_requests(read_applications(spark, data_dir))


def score_requests(reqs: DataFrame, scorer) -> DataFrame:
    scored = scorer.with_margin(reqs.select(REQUEST, CREDIT.key, "applied_at", "received_at", "channel", *CREDIT.features))
    return scored.select(
        REQUEST, CREDIT.key, "applied_at", "received_at", clean_channel(F.col("channel")).alias("channel"),
        "margin", sigmoid(F.col("margin")).alias("p1"),
    ).withColumn("predict", (F.col("p1") >= F.lit(0.5)).cast("int"))


def score_applications_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct request and upsert the scores into the output table by
    request_id, keeping each request's earliest received row; a rerun changes nothing."""
    scored = score_requests(requests(spark, data_dir), forest_scorer(spark, data_dir))
    return upsert(spark, source_path(spark, "application_scores", table_path(data_dir, "applications")), scored, REQUEST, "received_at")


def request_contributions(reqs: DataFrame, scorer) -> DataFrame:
    phi = scorer.with_contributions(reqs.select(REQUEST, CREDIT.key, *CREDIT.features))
    return shapley.contributions_wide(phi, [REQUEST, CREDIT.key], CREDIT.features)


def application_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley contributions (and bias) of every distinct request; written as a table."""
    wide = request_contributions(requests(spark, data_dir), forest_scorer(spark, data_dir))
    long = shapley.contributions_long(wide, [REQUEST, CREDIT.key], CREDIT.features)
    return stored(long, "application_contributions")


def declined_reasons(reqs: DataFrame, scorer, k: int = 3) -> DataFrame:
    """For each request with p1 >= 0.5, its top k features by contribution with the
    submitted value as text."""
    cols = [REQUEST, CREDIT.key, *CREDIT.features]
    declined = scorer.with_margin(reqs.select(*cols)).where(sigmoid(F.col("margin")) >= F.lit(DECLINE_AT))
    phi = scorer.with_contributions(declined.select(*cols, *[F.col(f).alias(f"_v_{f}") for f in CREDIT.features]))
    wide = phi.select(
        REQUEST, CREDIT.key, sigmoid(F.col("margin")).alias("p1"),
        *[F.col(f"phi_{f}").alias(f) for f in CREDIT.features],
        *[F.col(f"_v_{f}") for f in CREDIT.features],
    )
    text = {f: number_text(F.col(f"_v_{f}").cast("double")) for f in CREDIT.features}
    return shapley.top_reasons(wide, [REQUEST, CREDIT.key, "p1"], CREDIT.features, k=k, value_text=text)


def adverse_action_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three reason codes of every declined request; written as a table."""
    reasons = declined_reasons(requests(spark, data_dir), forest_scorer(spark, data_dir))
    return stored(reasons, "adverse_action_reasons")


def summarize_reasons(reasons: DataFrame) -> DataFrame:
    """(feature, rank, requests, share, mean_contribution) over declined requests. Each of them has
    one first reason, so the counts of rank 1 add up to the declined requests."""
    every = Window.partitionBy(F.lit(0))
    return (
        reasons.groupBy("feature", "rank")
        .agg(F.count(F.lit(1)).alias("requests"), F.avg("contribution").alias("mean_contribution"))
        .withColumn("_declined", F.sum(F.when(F.col("rank") == 1, F.col("requests"))).over(every))
        .select(
            "feature", "rank", F.col("requests").cast("bigint"),
            (F.col("requests") / F.col("_declined")).alias("share"), "mean_contribution",
        )
    )


def reason_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each feature is a top reason for declined requests, by rank."""
    return summarize_reasons(declined_reasons(requests(spark, data_dir), forest_scorer(spark, data_dir)))
