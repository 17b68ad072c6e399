"""Jobs that evaluate the given models on the validation split and the test table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.functions.columns import sigmoid
from candor.models.forest import Forest
from candor.operators import metrics
from candor.operators.prepare import with_split
from candor.operators.scoring import ForestScorer, batch_rows
from candor.plans.explain import forest_scorer, linear_scorer
from candor.plans.tables import test_table, train_table
from candor.schema import CREDIT
from candor.sources.storage import materialize, output_path
from candor.sources.tables import read_nodes

LABEL = CREDIT.label
CLIP = 1e-15
PATIENCE = 5


def _valid_and_test(spark, data_dir) -> DataFrame:
    valid = with_split(train_table(spark, data_dir)).where(F.col("split") == "valid")
    test = test_table(spark, data_dir).withColumn("split", F.lit("test"))
    cols = ["split", LABEL, *CREDIT.features]
    return valid.select(*cols).unionByName(test.select(*cols))


def _metrics(spark, data_dir, scorer, approx=False) -> DataFrame:
    rows = _valid_and_test(spark, data_dir).where(F.col(LABEL).isNotNull())
    scored = scorer.with_scores(rows)
    return metrics.binary_metrics(scored, "split", LABEL, "p1", groups=["valid", "test"], approx=approx).drop("mean_p1")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: losses, AUC, Gini and average precision on valid and test."""
    return _metrics(spark, data_dir, forest_scorer(spark, data_dir))


def glm_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model: the same metrics on valid and test."""
    return _metrics(spark, data_dir, linear_scorer(spark, data_dir))


def binary_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model metrics with ranking measures from score ranges."""
    return _metrics(spark, data_dir, forest_scorer(spark, data_dir), approx=True)


def _test_scores(spark, data_dir):
    test = test_table(spark, data_dir).where(F.col(LABEL).isNotNull())
    return forest_scorer(spark, data_dir).with_scores(test.select(LABEL, *CREDIT.features))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model on credit_test: confusion counts, precision, recall and F1 at every
    distinct score."""
    return metrics.threshold_metrics(_test_scores(spark, data_dir), LABEL, "p1")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold with the best F1 on credit_test."""
    return metrics.best_threshold(threshold_metrics(spark, data_dir))


def _both_scores(spark, data_dir, rows: DataFrame, keep) -> DataFrame:
    """The columns `keep` with both models' p1 in p_gbm and p_glm."""
    gbm = forest_scorer(spark, data_dir).with_margin(rows, "m_gbm")
    both = linear_scorer(spark, data_dir).with_margin(gbm, "m_glm")
    return both.select(*keep, sigmoid(F.col("m_gbm")).alias("p_gbm"), sigmoid(F.col("m_glm")).alias("p_glm"))


def _by_model(both: DataFrame, keep) -> DataFrame:
    """One row per model and scored row: keep..., model, p1."""
    scores = both.select(*keep, F.col("p_gbm").alias("gbm"), F.col("p_glm").alias("glm"))
    return scores.unpivot(list(keep), ["gbm", "glm"], "model", "p1")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on the labelled credit_test rows: metrics, mean p1, how often their
    classes agree and the mean absolute difference of their p1."""
    test = test_table(spark, data_dir).where(F.col(LABEL).isNotNull()).select(LABEL, *CREDIT.features)
    both = materialize(_both_scores(spark, data_dir, test, [LABEL]))
    pair = both.agg(
        F.avg(((F.col("p_gbm") >= 0.5) == (F.col("p_glm") >= 0.5)).cast("double")).alias("agreement"),
        F.avg(F.abs(F.col("p_gbm") - F.col("p_glm"))).alias("mean_abs_diff"),
    )
    found = metrics.binary_metrics(_by_model(both, [LABEL]), "model", LABEL, "p1", groups=["gbm", "glm"])
    return found.crossJoin(F.broadcast(pair)).select(
        "model", "rows", "auc", "logloss", "mse", "mean_p1", "agreement", "mean_abs_diff"
    )


def _labelled_scores(spark, data_dir) -> DataFrame:
    rows = _valid_and_test(spark, data_dir).where(F.col(LABEL).isNotNull())
    return _by_model(_both_scores(spark, data_dir, rows, ["split", LABEL]), ["split", LABEL])


def model_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on valid and test: confusion counts, precision, recall and F1 at every score."""
    return metrics.threshold_metrics(_labelled_scores(spark, data_dir), LABEL, "p1", by=["model", "split"])


def gains_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on valid and test: gains, lift and KS by score decile."""
    return metrics.gains(_labelled_scores(spark, data_dir), ["model", "split"], LABEL, "p1")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on valid and test: predicted against actual default rate in ten equal score bins."""
    scored = _labelled_scores(spark, data_dir).withColumn("s", F.round("p1", 9))
    bins = scored.groupBy("model", "split", F.least(F.floor(F.col("s") * 10), F.lit(9)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(LABEL).cast("bigint")).alias("defaults"), F.avg("s").alias("mean_p1"))
    bins = bins.withColumn("default_rate", F.col("defaults") / F.col("rows")).withColumn("gap", F.col("default_rate") - F.col("mean_p1"))
    every = Window.partitionBy("model", "split")  # ten rows at most
    return bins.withColumn("calibration_error", F.sum(F.abs("gap") * F.col("rows")).over(every) / F.sum("rows").over(every))


# ---- early stopping -----------------------------------------------------------------------
def prefix_losses(rows: DataFrame, scorer: ForestScorer, label: str = LABEL) -> list[float]:
    """Mean log loss of every prefix of the ensemble's trees (1, 2, ... trees) on `rows`,
    from one pass that adds up the losses inside each batch."""
    cf = scorer.compiled

    def compute(b):
        X = cf.encode(b)
        cum = np.cumsum(cf.tree_values(X), axis=1)
        with np.errstate(over="ignore"):
            p = 1.0 / (1.0 + np.exp(-cum))
        p = np.clip(p, CLIP, 1 - CLIP)
        y = pa.compute.cast(b.column(b.schema.names.index(label)), pa.float64()).to_numpy(zero_copy_only=False)[:, None]
        loss = -(y * np.log(p) + (1 - y) * np.log(1 - p))
        k = loss.shape[1]
        return [pa.array(np.arange(k, dtype=np.int32)), pa.array(np.full(k, len(loss))), pa.array(loss.sum(axis=0))]

    parts = batch_rows(rows.select(label, *CREDIT.features), "k int, n bigint, total double", compute)
    agg = parts.groupBy("k").agg((F.sum("total") / F.sum("n")).alias("loss"))
    by_k = {r["k"]: r["loss"] for r in agg.collect()}
    return [by_k[k] for k in sorted(by_k)]


def stopping_point(losses: list[float], patience: int = PATIENCE) -> tuple[int, int]:
    """(stop, best): trees scored before stopping, and the best prefix among them. Scoring
    stops at the first k whose best prefix (first lowest loss, strictly lower counts as an
    improvement) is at least `patience` trees back, or at the last tree."""
    best, best_loss = 0, float("inf")
    for k, loss in enumerate(losses, start=1):
        if loss < best_loss:
            best, best_loss = k, loss
        if best <= k - patience:
            return k, best
    return len(losses), best


def gbm_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss after each tree of the given ensemble, up to where 5 more trees
    bring no improvement; writes the node table cut at the best prefix."""
    nodes = read_nodes(spark, data_dir)
    forest = Forest.from_dataframe(nodes)
    valid = with_split(train_table(spark, data_dir)).where(
        (F.col("split") == "valid") & F.col(LABEL).isNotNull()
    )
    losses = prefix_losses(valid, ForestScorer(forest))
    stop, best = stopping_point(losses)
    keep = forest.tree_ids[:best]
    nodes.where(F.col("tree_id").isin(keep)).write.mode("overwrite").parquet(output_path(spark, "gbm_nodes_early_stop"))
    rows = [(k, float(losses[k - 1]), k <= best) for k in range(1, stop + 1)]
    return spark.createDataFrame(rows, "trees int, valid_logloss double, kept boolean")
