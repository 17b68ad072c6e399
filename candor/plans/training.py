"""Jobs that fit models with MLlib, export them as tables and use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.columns import sigmoid
from candor.models.forest import Forest
from candor.models.linear import LinearModel
from candor.operators import curves, metrics, segments, shapley
from candor.operators.additive import AdditiveScorer, fit_additive
from candor.operators.importance import variable_importance
from candor.operators.prepare import first_records
from candor.operators.scoring import ForestScorer, LinearScorer
from candor.operators.boosting import fit_boosted
from candor.operators.training import fit_glm, fit_tree_regressor
from candor.plans.explain import CURVE_FEATURE, _level_points, forest_scorer
from candor.plans.tables import test_table, train_split
from candor.schema import CREDIT
from candor.sources.storage import materialize, stored

LABEL = CREDIT.label
KEY = CREDIT.key
REPAYMENT = tuple(f for f in CREDIT.categorical if f.startswith("PAY_"))


def _write(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return stored(df, name)


def gbm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree classifier on the labelled train split; write its node table."""
    return _best_gbm(spark, data_dir)


def glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unpenalised logistic model on the labelled train split; write its coefficients."""
    return _write(fit_glm(train_split(spark, data_dir, labelled=True)), spark, "glm_fit_coefficients")


def _evaluate_and_score(spark, data_dir, scorer, name):
    valid = train_split(spark, data_dir, "valid", labelled=True).withColumn("split", F.lit("valid"))
    test = test_table(spark, data_dir)
    both = valid.select("split", LABEL, *CREDIT.features).unionByName(
        test.withColumn("split", F.lit("test")).select("split", LABEL, *CREDIT.features)
    )
    report = metrics.binary_metrics(scorer.with_scores(both), "split", LABEL, "p1", groups=["valid", "test"])
    _write(report, spark, f"{name}_metrics")
    scored = scorer.with_scores(test.select(KEY, *CREDIT.features)).select(KEY, "margin", "p0", "p1", "predict")
    return _write(scored, spark, f"{name}_test_scores")


def _best_gbm(spark, data_dir, increasing=()) -> DataFrame:
    """Written node table of a boosted model (at most 150 trees). Fitting stops 5 trees after the lowest
    validation log loss, and the trees up to there are kept."""
    train, valid = (train_split(spark, data_dir, split, labelled=True) for split in ("train", "valid"))
    return fit_boosted(train, valid, increasing=increasing)[0]


def gbm_monotone_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a boosted model whose risk never falls when a repayment status worsens; write its node table,
    the valid and test metrics and the scored test table."""
    nodes = _best_gbm(spark, data_dir, increasing=REPAYMENT)
    _evaluate_and_score(spark, data_dir, ForestScorer(Forest.from_dataframe(nodes)), "gbm_monotone")
    return nodes


def gam_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an additive model, one step curve per feature, that can be read as a score table; write the table,
    the valid and test metrics and the scored test table."""
    table = _write(fit_additive(train_split(spark, data_dir, labelled=True)), spark, "gam_curves")
    _evaluate_and_score(spark, data_dir, AdditiveScorer(table), "gam")
    return table


def gbm_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model with early stopping; write the node table, the valid and test
    metrics and the scored test table."""
    scorer = ForestScorer(Forest.from_dataframe(_best_gbm(spark, data_dir)))
    return _evaluate_and_score(spark, data_dir, scorer, "gbm")


def gbm_train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model with early stopping and explain that model: every credit_test row's
    contributions and p1. Also writes its node table, metrics, scores, importance, partial
    dependence on PAY_0, ICE curve of the first record and surrogate segments. Fails if the
    contributions of any row do not add up to its score."""
    nodes = _best_gbm(spark, data_dir)
    scorer = ForestScorer(Forest.from_dataframe(nodes))
    _evaluate_and_score(spark, data_dir, scorer, "gbm")
    explain_model(spark, data_dir, nodes, scorer)
    test = test_table(spark, data_dir).select(KEY, *CREDIT.features)
    wide = _write(shapley.contributions_wide(scorer.with_contributions(test), [KEY], CREDIT.features), spark, "gbm_contributions")
    check = shapley.contribution_check(wide, CREDIT.features).first()
    if check["rows_over_tol"]:
        raise ValueError(f"contributions miss the score on {check['rows_over_tol']} rows, by up to {check['max_abs_diff']}")
    scored = wide.withColumn("p1", sigmoid(F.col("margin")))
    return shapley.contributions_long(scored, [KEY, "p1"], CREDIT.features).select(KEY, "feature", "contribution", "p1")


def explain_model(spark: SparkSession, data_dir: str, nodes: DataFrame, scorer: ForestScorer) -> dict[str, DataFrame]:
    """Write a tree model's importance, PAY_0 curves and surrogate segments; returns the tables."""
    test = test_table(spark, data_dir)
    points = _level_points(test, CURVE_FEATURE)
    return {
        "importance": _write(variable_importance(nodes, CREDIT.features), spark, "gbm_importance"),
        "pdp": _write(curves.partial_dependence(test, scorer, points), spark, "gbm_pdp"),
        "ice": _write(curves.ice_curves(first_records(test, KEY), scorer, points), spark, "gbm_ice"),
        "segments": _surrogate_segments(spark, data_dir, scorer),
    }


def glm_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model, write its coefficient table, the valid and test metrics and
    the scored test table."""
    coef = _write(fit_glm(train_split(spark, data_dir, labelled=True)), spark, "glm_coefficients_trained")
    return _evaluate_and_score(spark, data_dir, LinearScorer(LinearModel.from_dataframe(coef)), "glm")


def glm_fit_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw tables in one call: fit the logistic model on the train split and return
    its partial dependence on PAY_0 over credit_test."""
    coef = materialize(fit_glm(train_split(spark, data_dir, labelled=True)))
    scorer = LinearScorer(LinearModel.from_dataframe(coef))
    test = test_table(spark, data_dir)
    pdp = curves.partial_dependence(test, scorer, _level_points(test, CURVE_FEATURE))
    return pdp.select("feature", "grid_pos", "value", "mean_p1", "stddev_p1", "std_error", "n")


# ---- surrogate ----------------------------------------------------------------------------
def _scored_test(spark, data_dir, scorer) -> DataFrame:
    test = test_table(spark, data_dir).select(*CREDIT.features)
    scored = scorer.with_margin(test)
    return materialize(scored.select(*CREDIT.features, sigmoid(F.col("margin")).alias("p1")))


def _surrogate(spark, data_dir, scorer):
    scored = _scored_test(spark, data_dir, scorer)
    nodes = materialize(fit_tree_regressor(scored, "p1", max_depth=3, seed=12345))
    return scored, nodes


def surrogate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One depth-3 regression tree imitating the boosted model's test scores; written as a
    node table whose leaf values are on the probability scale."""
    _scored, nodes = _surrogate(spark, data_dir, forest_scorer(spark, data_dir))
    return _write(nodes, spark, "surrogate_nodes")


def surrogate_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, RMSE and largest error of the surrogate against the boosted scores."""
    scored, nodes = _surrogate(spark, data_dir, forest_scorer(spark, data_dir))
    both = ForestScorer(Forest.from_dataframe(nodes)).with_margin(scored, "s")
    err = F.col("p1") - F.col("s")
    stats = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("sse"),
        F.var_pop("p1").alias("var"),
        F.max(F.abs(err)).alias("max_abs_error"),
    )
    n = F.col("rows").cast("double")
    return stats.select(
        "rows",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * n)).alias("r2"),
        F.sqrt(F.col("sse") / n).alias("rmse"),
        "max_abs_error",
    )


def _surrogate_segments(spark, data_dir, scorer) -> DataFrame:
    scored, nodes = _surrogate(spark, data_dir, scorer)
    nodes = _write(nodes, spark, "surrogate_report_nodes")
    forest = Forest.from_dataframe(nodes)
    counts = segments.node_counts(spark, ForestScorer(forest), forest, scored, [0], p_col="p1")
    seg = segments.segments(spark, nodes, forest, counts, [0])
    values = nodes.select("node_id", F.when(F.col("left_id").isNull(), F.col("value")).alias("value"))
    out = seg.join(values, "node_id").select("node_id", "parent_id", "depth", "label", "edge", "rows", "mean_p1", "value")
    return _write(out, spark, "surrogate_segments")


def surrogate_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surrogate as labelled segments: rows reaching each node, their mean boosted p1 and
    the tree's value at leaves; writes the node and segment tables."""
    return _surrogate_segments(spark, data_dir, forest_scorer(spark, data_dir))
