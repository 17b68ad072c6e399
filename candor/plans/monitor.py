"""Jobs that watch a scoring model in use: drift of its inputs, outcomes of its scores, how its
decisions treat groups of people, and what would have changed a decline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.functions.columns import sigmoid
from candor.operators import grids, metrics
from candor.operators.grids import collect_points
from candor.operators.ranking import running_totals
from candor.plans.explain import forest_scorer
from candor.plans.requests import DECLINE_AT, REQUEST, requests
from candor.plans.tables import test_table, train_table
from candor.schema import CREDIT
from candor.sources.storage import materialize

LEAST_SHARE = 0.0001
DRIFTED_AT = 0.25
PERSONAL = ("SEX", "EDUCATION", "MARRIAGE", "AGE")


def stability(base: DataFrame, current: DataFrame, categorical, numeric, ranges: int = 64, by: str | None = None) -> DataFrame:
    """(feature, bins, psi, drifted): population stability index of `current` against `base`.
    Categories are their own bins, numbers fall between the deciles of `base`, NULL is a bin.
    With `by`, a column of `current` with few values such as a month, each of its values is compared
    with all of `base`, and the result starts with it and has the rows compared in `rows`."""
    names = [*categorical, *numeric]
    group = F.col(by) if by else F.lit(0)
    sides = [
        df.select(part.alias("part"), *[F.col(f).cast("double").alias(f) for f in names]).unpivot(["part"], names, "feature", "x")
        .groupBy("part", "feature", "x").agg(F.count(F.lit(1)).alias("cnt")).withColumn("side", F.lit(side))
        for side, df, part in (("base", base, F.lit(None)), ("current", current, group))
    ]
    counts = materialize(sides[0].unionByName(sides[1]))
    known = counts.where((F.col("side") == "base") & F.col("x").isNotNull() & F.col("feature").isin(list(numeric)))
    sizes = known.groupBy("feature").agg(F.sum("cnt").alias("n"))
    ranked = running_totals(known, ["feature"], "x", ["cnt"], ranges=ranges).join(F.broadcast(sizes), "feature")
    reached = [F.min(F.when(F.col("cum_cnt") * 10 >= F.col("n") * k, F.col("x"))) for k in range(1, 10)]
    deciles = ranked.groupBy("feature").agg(F.array(*reached).alias("deciles"))
    below = F.size(F.filter("deciles", lambda d: d < F.col("x"))).cast("double")
    place = F.when(F.col("feature").isin(list(numeric)) & F.col("x").isNotNull(), F.coalesce(below, F.lit(0.0))).otherwise(F.col("x"))
    binned = counts.join(F.broadcast(deciles), "feature", "left").groupBy("side", "part", "feature", place.alias("bin")).agg(F.sum("cnt").alias("cnt"))
    # The bins of `base` count in every part.
    parts = [r.part for r in counts.where("side = 'current'").select("part").distinct().collect()] if by else [0]
    every_part = F.array(*[F.lit(p) for p in parts]).cast(f"array<{counts.schema['part'].dataType.simpleString()}>")
    spread = binned.withColumn("part", F.explode(F.when(F.col("side") == "base", every_part).otherwise(F.array("part"))))
    per_bin = spread.groupBy("part", "feature", "bin").agg(
        *[F.sum(F.when(F.col("side") == s, F.col("cnt")).otherwise(0)).alias(s) for s in ("base", "current")]
    )
    every = Window.partitionBy("part", "feature")  # a feature has few bins
    e, a = [
        F.greatest(F.coalesce(F.try_divide(F.col(s), F.sum(s).over(every)), F.lit(0.0)), F.lit(LEAST_SHARE))
        for s in ("base", "current")
    ]
    shares = per_bin.select("part", "feature", "current", e.alias("e"), a.alias("a"))
    psi = F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e")))
    found = shares.groupBy("part", "feature").agg(F.sum("current").alias("rows"), F.count(F.lit(1)).cast("int").alias("bins"), psi.alias("psi"))
    found = found.withColumn("drifted", F.col("psi") >= F.lit(DRIFTED_AT))
    return found.withColumnRenamed("part", by) if by else found.drop("part", "rows")


def _with_score(scorer, df: DataFrame, *keep) -> DataFrame:
    return scorer.with_margin(df.select(*keep, *CREDIT.features)).withColumn("score", F.round(sigmoid(F.col("margin")), 9))


def _month(at: str):
    """First day of the calendar month (UTC) of a timestamp column."""
    return F.trunc(F.to_date(F.to_utc_timestamp(at, F.current_timezone())), "month").alias("month")


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every feature and of the boosted score from credit_train to the requests."""
    scorer = forest_scorer(spark, data_dir)
    scored = [_with_score(scorer, df) for df in (train_table(spark, data_dir), requests(spark, data_dir))]
    return stability(*scored, CREDIT.categorical, [*CREDIT.numeric, "score"])


def psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same drift for each month in which requests were submitted, to show when it began. Requests
    without a time of submission are left out; late ones count in the month they were submitted."""
    scorer = forest_scorer(spark, data_dir)
    timed = requests(spark, data_dir).where(F.col("applied_at").isNotNull())
    found = stability(_with_score(scorer, train_table(spark, data_dir)), _with_score(scorer, timed, _month("applied_at")),
                      CREDIT.categorical, [*CREDIT.numeric, "score"], by="month")
    return found.select("month", "feature", F.col("rows").alias("requests"), "bins", "psi", "drifted")


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month of application (UTC): scores of requests from accounts in credit_test against
    whether the account defaulted. An account's rows are merged first, so they never repeat a
    request; requests without an outcome leave before they are scored."""
    outcomes = test_table(spark, data_dir).groupBy(CREDIT.key).agg(F.max(CREDIT.label).alias("outcome"))
    timed = requests(spark, data_dir).where(F.col("applied_at").isNotNull())
    known = timed.join(outcomes.where(F.col("outcome").isNotNull()), CREDIT.key)
    rows = known.select(_month("applied_at"), "outcome", *CREDIT.features)
    found = metrics.binary_metrics(forest_scorer(spark, data_dir).with_scores(rows), "month", "outcome", "p1")
    return found.select(
        "month", F.col("rows").alias("requests"), F.col("positives").alias("defaults"),
        (F.col("positives") / F.col("rows")).alias("default_rate"), "mean_p1", "logloss", "auc",
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals and errors of the boosted model on credit_test by sex, marital status and decade of
    age. impact_ratio compares a group's approval rate with that of the largest known group."""
    test = test_table(spark, data_dir).select(CREDIT.label, *CREDIT.features)
    scored = forest_scorer(spark, data_dir).with_margin(test)
    decade = F.when(F.col("AGE") != 0, (F.floor(F.col("AGE") / 10) * 10).cast("string"))
    groups = scored.select(
        (sigmoid(F.col("margin")) < F.lit(DECLINE_AT)).cast("double").alias("approved"), F.col(CREDIT.label).alias("label"),
        F.col("SEX").cast("string").alias("SEX"), F.col("MARRIAGE").cast("string").alias("MARRIAGE"), decade.alias("AGE"),
    ).unpivot(["approved", "label"], ["SEX", "MARRIAGE", "AGE"], "feature", "group_value")
    approved = F.col("approved")
    rates = groups.groupBy("feature", F.coalesce("group_value", F.lit("unknown")).alias("group_value")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(approved).alias("approval_rate"),
        F.avg(F.when(F.col("label") == 0, 1 - approved)).alias("false_decline_rate"),
        F.avg(F.when(F.col("label") == 1, approved)).alias("missed_default_rate"),
    )
    known = F.col("group_value") != "unknown"
    largest = Window.partitionBy("feature").orderBy(known.desc(), F.col("rows").desc(), "group_value")
    reference = F.first(F.when(known, F.col("approval_rate"))).over(largest)
    return rates.select(
        "feature", "group_value", "rows", "approval_rate",
        F.try_divide("approval_rate", reference).alias("impact_ratio"), "false_decline_rate", "missed_default_rate",
    )


def declined_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every declined request and financial feature: the value of the feature's grid nearest to
    the submitted one that alone brings approval. Requests that no single feature helps get one row
    without a feature."""
    test = test_table(spark, data_dir)
    tried = [f for f in CREDIT.features if f not in PERSONAL]
    levels = grids.level_grid(test, [f for f in tried if CREDIT.is_categorical(f)])
    deciles = grids.quantile_grid(test, [f for f in tried if not CREDIT.is_categorical(f)])
    points = collect_points(levels) + collect_points(deciles)
    scorer = forest_scorer(spark, data_dir)
    scored = scorer.with_scores(requests(spark, data_dir).select(REQUEST, CREDIT.key, *CREDIT.features))
    declined = scored.where(F.col("p1") >= F.lit(DECLINE_AT)).select(REQUEST, CREDIT.key, "p1", *CREDIT.features)
    settings = [{p.feature: p.value} for p in points]
    rows = scorer.with_perturbed(declined, settings)

    def nearest(feature):
        """The closest approving point as (distance, new_value, new_p1), else NULL."""
        at = [k for k, p in enumerate(points) if p.feature == feature]
        value = F.col(feature).cast("double")
        choices = [
            F.struct(F.abs(F.lit(float(points[k].value)) - value).alias("distance"),
                     F.lit(float(points[k].value)).alias("new_value"), F.col("p1s")[k].alias("new_p1"))
            for k in at
        ]
        approving = F.filter(F.array(*choices), lambda c: c["new_p1"] < F.lit(DECLINE_AT))
        best = F.when(value.isNotNull(), F.array_min(approving))
        return F.when(best.isNotNull(), F.struct(
            F.lit(feature).alias("feature"), value.alias("value"), best["new_value"].alias("new_value"), best["new_p1"].alias("new_p1")))

    empty = F.lit(None).cast("struct<feature:string,value:double,new_value:double,new_p1:double>")
    changes = F.array(empty, *[nearest(f) for f in tried if any(p.feature == f for p in points)])
    found = F.filter(changes, lambda c: c.isNotNull())
    return rows.select(REQUEST, CREDIT.key, "p1", F.explode_outer(found).alias("_c")).select(REQUEST, CREDIT.key, "p1", "_c.*")
