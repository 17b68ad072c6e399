"""Binary classification metrics over whole tables.

Losses (MSE, RMSE, log loss) are one aggregate. Ranking measures need every score's position
among all scores: scores are rounded to 9 decimals (equal after rounding means tied), counted
per distinct score, and `running_totals` gives the positives and negatives at or above each
score without a single-task window. From those:

- AUC = sum over scores t of neg(t) * (positives strictly above t) + neg(t) * pos(t) / 2,
  over P * N (ties count half);
- average precision = sum over t, descending, of precision(>= t) * pos(t) / P;
- confusion counts at every threshold t (predict 1 when s >= t).

The approximate variant replaces distinct scores by ranges cut at 1,000 sketch quantiles of all
scores and 1,000 of the positives' scores, with scores equal to a cut point kept apart, so each range holds a small share of
the rows and the table to rank has a bounded size.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.operators.ranking import running_totals
from candor.sources.storage import materialize

CLIP = 1e-15
SCORE_DECIMALS = 9


def _labelled(scored: DataFrame, group: str, label: str, p: str) -> DataFrame:
    return scored.where(F.col(label).isNotNull()).select(
        F.col(group).alias("_group"),
        F.col(label).cast("double").alias("_y"),
        F.col(p).cast("double").alias("_p"),
    )


def _count_columns():
    """Per-group-and-score sums: positives, negatives, squared error and log loss."""
    pc = F.least(F.greatest(F.col("_p"), F.lit(CLIP)), F.lit(1 - CLIP))
    ll = -(F.col("_y") * F.log(pc) + (F.lit(1.0) - F.col("_y")) * F.log(F.lit(1.0) - pc))
    return [
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).alias("neg"),
        F.sum((F.col("_p") - F.col("_y")) ** 2).alias("se"),
        F.sum(ll).alias("ll"),
        F.sum("_p").alias("sp"),
    ]


def _losses(counts: DataFrame) -> DataFrame:
    n = F.sum(F.col("pos") + F.col("neg"))
    return counts.groupBy("_group").agg(
        n.cast("bigint").alias("rows"),
        F.sum("pos").cast("bigint").alias("positives"),
        (F.sum("se") / n).alias("mse"),
        (F.sum("ll") / n).alias("logloss"),
        (F.sum("sp") / n).alias("mean_p1"),
    )


def _ranking_from_counts(counts: DataFrame, ranges: int) -> DataFrame:
    """counts: (_group, _s, pos, neg) unique per (_group, _s) -> (_group, auc_num, ap_num)."""
    cum = running_totals(counts, ["_group"], "_s", ["pos", "neg"], descending=True, ranges=ranges)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")  # their products exceed a bigint
    above = F.col("cum_pos") - F.col("pos")
    return cum.groupBy("_group").agg(
        F.sum(neg * above + F.lit(0.5) * pos * neg).alias("auc_num"),
        F.sum(pos * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap_num"),
    )


def _score_counts(lab: DataFrame) -> DataFrame:
    return lab.withColumn("_s", F.round("_p", SCORE_DECIMALS)).groupBy("_group", "_s").agg(*_count_columns())


def _binned_counts(lab: DataFrame, groups: list[str], bins: int, accuracy: int) -> DataFrame:
    probs = [i / bins for i in range(1, bins)]
    positives = F.when(F.col("_y") == 1, F.col("_p"))  # when they are few, their own scores decide the ranking
    quantiles = [F.coalesce(F.percentile_approx(c, probs, accuracy), F.array().cast("array<double>")) for c in (F.col("_p"), positives)]
    cuts = {
        r["_group"]: sorted(set(r["cuts"]))
        for r in lab.groupBy("_group").agg(F.concat(*quantiles).alias("cuts")).collect()
    }
    parts = []
    for g in groups:
        edges = cuts.get(g)
        if edges is None:
            continue
        splits = [float("-inf")] + edges + [float("inf")]
        sub = lab.where(F.col("_group") == F.lit(g))
        bucketed = Bucketizer(splits=splits, inputCol="_p", outputCol="_b", handleInvalid="keep").transform(sub)
        lower = F.element_at(F.array(*[F.lit(float(x)) for x in splits[:-1]]), F.col("_b").cast("int") + 1)
        key = F.col("_b") * 2 + F.when(F.col("_p") == lower, 0).otherwise(1)
        parts.append(bucketed.withColumn("_s", key.cast("double")))
    if not parts:
        return lab.limit(0).groupBy("_group", F.lit(0.0).alias("_s")).agg(*_count_columns())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("_group", "_s").agg(*_count_columns())


def binary_metrics(
    scored: DataFrame,
    group: str,
    label: str = "label",
    p: str = "p1",
    groups=None,
    approx: bool = False,
    ranges: int = 64,
    bins: int = 1000,
    accuracy: int = 20_000,
) -> DataFrame:
    """One row per group: rows (labelled), positives, mse, rmse, logloss, auc, gini,
    average_precision, mean_p1. AUC and gini are NULL when a class is absent, average precision when
    there is no positive. `groups` lists groups to report even when empty."""
    spark = scored.sparkSession
    lab = _labelled(scored, group, label, p)
    if approx:
        lab = materialize(lab)
        names = groups if groups is not None else [r["_group"] for r in lab.select("_group").distinct().collect()]
        counts = materialize(_binned_counts(lab, list(names), bins, accuracy))
        rank = _ranking_from_counts(counts, ranges=1)
    else:
        counts = materialize(_score_counts(lab))
        rank = _ranking_from_counts(counts, ranges)
    out = _losses(counts).join(rank, "_group", "left")
    if groups is not None:
        names = spark.createDataFrame([(g,) for g in groups], "_group string")
        out = names.join(out, "_group", "left")
    pos = F.coalesce(F.col("positives"), F.lit(0))
    n = F.coalesce(F.col("rows"), F.lit(0))
    neg = n - pos
    auc = F.when((pos > 0) & (neg > 0), F.col("auc_num") / (pos.cast("double") * neg.cast("double")))
    ap = F.when(pos > 0, F.col("ap_num") / pos.cast("double"))
    return out.select(
        F.col("_group").alias(group),
        n.cast("bigint").alias("rows"),
        pos.cast("bigint").alias("positives"),
        F.col("mse"),
        F.sqrt("mse").alias("rmse"),
        F.col("logloss"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        ap.alias("average_precision"),
        "mean_p1",
    )


def threshold_metrics(scored: DataFrame, label: str = "label", p: str = "p1", ranges: int = 64, by=()) -> DataFrame:
    """One row per distinct rounded score t (of each group of the columns `by`): confusion counts
    when s >= t predicts 1, with precision, recall (NULL without positives) and F1 (NULL when
    undefined)."""
    lab = _labelled(scored.withColumn("_one", F.struct(F.lit("all").alias("_all"), *by)), "_one", label, p)
    counts = materialize(_score_counts(lab))
    cum = running_totals(counts, ["_group"], "_s", ["pos", "neg"], descending=True, ranges=ranges)
    totals = counts.groupBy("_group").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("P") - tp
    tn = F.col("N") - fp
    f1_den = F.lit(2) * tp + fp + fn
    return cum.join(F.broadcast(totals), "_group").select(
        *[F.col(f"_group.{c}").alias(c) for c in by],
        F.col("_s").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        tn.cast("bigint").alias("tn"),
        fn.cast("bigint").alias("fn"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P")).alias("recall"),
        F.when(f1_den > 0, F.lit(2.0) * tp / f1_den).alias("f1"),
    )


def gains(scored: DataFrame, by, label: str = "label", p: str = "p1", ranges: int = 64) -> DataFrame:
    """Per group of the columns `by` and score decile (1 has the highest scores; equal scores share
    one): rows, defaults, min_score, mean_p1, default_rate, lift over the group's rate, the share of
    positives captured down to this decile, and ks, that share less the one of negatives."""
    lab = _labelled(scored.withColumn("_by", F.struct(*by)), "_by", label, p)
    counts = materialize(_score_counts(lab))
    cum = running_totals(counts, ["_group"], "_s", ["pos", "neg"], descending=True, ranges=ranges)
    totals = counts.groupBy("_group").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    decile = F.expr("1 + (10 * (cum_pos + cum_neg - pos - neg)) div (P + N)").cast("int")
    n, defaults = F.sum(F.col("pos") + F.col("neg")), F.sum("pos")
    deciles = cum.join(F.broadcast(totals), "_group").groupBy("_group", decile.alias("decile"), "P", "N").agg(
        n.alias("rows"), defaults.alias("defaults"), F.min("_s").alias("min_score"), (F.sum("sp") / n).alias("mean_p1"),
        (defaults / n).alias("default_rate"), F.max("cum_pos").alias("tp"), F.max("cum_neg").alias("fp"),
    )
    captured = F.try_divide("tp", "P")
    return deciles.select(
        *[F.col(f"_group.{c}").alias(c) for c in by], "decile", "rows", "defaults", "min_score", "mean_p1", "default_rate",
        F.try_divide(F.col("default_rate"), F.col("P") / (F.col("P") + F.col("N"))).alias("lift"),
        captured.alias("capture_rate"), (captured - F.try_divide("fp", "N")).alias("ks"),
    )


def best_threshold(thresholds: DataFrame) -> DataFrame:
    """The row with the largest F1, ties to the larger threshold; empty without any F1."""
    return (
        thresholds.where(F.col("f1").isNotNull())
        .orderBy(F.col("f1").desc(), F.col("threshold").desc())
        .limit(1)
        .select("threshold", "f1", "precision", "recall", "tp", "fp", "tn", "fn")
    )
