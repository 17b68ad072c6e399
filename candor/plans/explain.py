"""Jobs that score and explain the credit tables with the given models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.functions.columns import sigmoid
from candor.models.forest import Forest
from candor.models.linear import LinearModel
from candor.operators import curves, effects, grids, segments, shapley, uncertainty
from candor.operators.grids import collect_points
from candor.operators.importance import coefficient_report, variable_importance
from candor.operators.scoring import ForestScorer, LinearScorer
from candor.plans.tables import test_table, train_split
from candor.schema import CREDIT
from candor.sources.storage import stored
from candor.sources.tables import read_coefficients, read_nodes

KEY = CREDIT.key
CURVE_FEATURE = "PAY_0"


def forest_scorer(spark: SparkSession, data_dir: str) -> ForestScorer:
    return ForestScorer(Forest.from_dataframe(read_nodes(spark, data_dir)))


def linear_scorer(spark: SparkSession, data_dir: str) -> LinearScorer:
    return LinearScorer.from_coefficients(read_coefficients(spark, data_dir))


def _scored_columns(df: DataFrame) -> DataFrame:
    return df.select(KEY, "margin", "p0", "p1", "predict")


def _model_input(df: DataFrame) -> DataFrame:
    return df.select(KEY, *CREDIT.features)


# ---- scoring ------------------------------------------------------------------------------
def gbm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds, both class probabilities and the class of every credit_test row."""
    return _scored_columns(forest_scorer(spark, data_dir).with_scores(_model_input(test_table(spark, data_dir))))


def glm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's scores for every credit_test row."""
    return _scored_columns(linear_scorer(spark, data_dir).with_scores(_model_input(test_table(spark, data_dir))))


def sigmoid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's log-odds and probability; extreme margins give 0 or 1."""
    scored = linear_scorer(spark, data_dir).with_margin(_model_input(test_table(spark, data_dir)))
    return scored.select(KEY, "margin", sigmoid(F.col("margin")).alias("p1"))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit_test row, unchanged, with its boosted-model p1."""
    test = test_table(spark, data_dir)
    scored = forest_scorer(spark, data_dir).with_margin(test)
    return scored.select(*test.columns, sigmoid(F.col("margin")).alias("p1"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six scored credit_test rows by ID."""
    first = test_table(spark, data_dir).orderBy(KEY).limit(6)
    return _scored_columns(forest_scorer(spark, data_dir).with_scores(_model_input(first))).orderBy(KEY)


# ---- grids --------------------------------------------------------------------------------
def level_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of every categorical feature of credit_test, in numeric order."""
    return grids.level_grid(test_table(spark, data_dir), CREDIT.categorical)


def quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, deciles and maximum of every numeric feature of credit_test."""
    return grids.quantile_grid(test_table(spark, data_dir), CREDIT.numeric)


def quantile_grid_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based minimum, deciles and maximum of every numeric feature of credit_test."""
    return grids.quantile_grid_approx(test_table(spark, data_dir), CREDIT.numeric)


def _level_points(test: DataFrame, feature: str):
    return collect_points(grids.level_grid(test, [feature]))


def _numeric_points(test: DataFrame, feature: str, approx: bool = False):
    grid = (grids.quantile_grid_approx if approx else grids.quantile_grid)(test, [feature])
    return collect_points(grids.with_value_text(grid))


def perturb_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credit_test row once per PAY_0 level, PAY_0 overwritten, with grid_pos."""
    test = test_table(spark, data_dir)
    return curves.perturb_records(test, CURVE_FEATURE, grids.level_grid(test, [CURVE_FEATURE]))


# ---- curves -------------------------------------------------------------------------------
_PDP_COLUMNS = ["feature", "grid_pos", "value", "mean_p1", "stddev_p1", "std_error", "n"]


def _pdp(test, scorer, feature):
    return curves.partial_dependence(test, scorer, _level_points(test, feature)).select(*_PDP_COLUMNS)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: mean p1 with PAY_0 forced to each level, over all credit_test rows."""
    return _pdp(test_table(spark, data_dir), forest_scorer(spark, data_dir), CURVE_FEATURE)


def glm_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model: mean p1 with PAY_0 forced to each level."""
    return _pdp(test_table(spark, data_dir), linear_scorer(spark, data_dir), CURVE_FEATURE)


def ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: every credit_test row's p1 at each PAY_0 level."""
    test = test_table(spark, data_dir)
    return curves.ice_curves(test, forest_scorer(spark, data_dir), _level_points(test, CURVE_FEATURE))


def glm_ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model: every credit_test row's p1 at each PAY_0 level."""
    test = test_table(spark, data_dir)
    return curves.ice_curves(test, linear_scorer(spark, data_dir), _level_points(test, CURVE_FEATURE))


def pdp_ice_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICE curves for PAY_0 beside the partial dependence curve, with the gap."""
    test = test_table(spark, data_dir)
    return curves.pdp_ice_overlay(test, forest_scorer(spark, data_dir), _level_points(test, CURVE_FEATURE))


def ice_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each row's PAY_0 ICE curve departs from the partial dependence curve."""
    test = test_table(spark, data_dir)
    return curves.ice_divergence(test, forest_scorer(spark, data_dir), _level_points(test, CURVE_FEATURE))


def monotonicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the PAY_0 partial dependence curve and of every ICE curve."""
    test = test_table(spark, data_dir)
    return curves.monotonicity(test, forest_scorer(spark, data_dir), _level_points(test, CURVE_FEATURE))


def partial_dependence_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: partial dependence on LIMIT_BAL over its exact decile grid."""
    test = test_table(spark, data_dir)
    pdp = curves.partial_dependence(test, forest_scorer(spark, data_dir), _numeric_points(test, "LIMIT_BAL"))
    return pdp.select("feature", "grid_pos", "value_num", "mean_p1", "stddev_p1", "std_error", "n")


def partial_dependence_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: partial dependence on LIMIT_BAL over a sketch decile grid."""
    test = test_table(spark, data_dir)
    pts = _numeric_points(test, "LIMIT_BAL", approx=True)
    pdp = curves.partial_dependence(test, forest_scorer(spark, data_dir), pts)
    return pdp.select("feature", "grid_pos", "value_num", "mean_p1", "stddev_p1", "std_error", "n")


def pdp_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: partial dependence on all 23 features in one pass over credit_test."""
    test = test_table(spark, data_dir)
    levels = grids.level_grid(test, CREDIT.categorical)
    deciles = grids.with_value_text(grids.quantile_grid(test, CREDIT.numeric))
    points = collect_points(levels) + collect_points(deciles)
    return curves.partial_dependence(test, forest_scorer(spark, data_dir), points).select(*_PDP_COLUMNS)


def pdp_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: joint partial dependence on PAY_0 and PAY_2, with the interaction."""
    test = test_table(spark, data_dir)
    out = curves.two_way_dependence(
        test, forest_scorer(spark, data_dir), _level_points(test, "PAY_0"), _level_points(test, "PAY_2")
    )
    return out.select(F.col("first").alias("pay_0"), F.col("second").alias("pay_2"), "mean_p1", "n", "interaction")


def accumulated_local_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model: how each numeric feature and repayment status moves p1 among rows near its value."""
    test = test_table(spark, data_dir)
    statuses = [f for f in CREDIT.categorical if f.startswith("PAY_")]
    return effects.accumulated_effects(test, forest_scorer(spark, data_dir), effects.interval_ends(test, statuses, CREDIT.numeric))


def grid_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows behind each PAY_0 level and each LIMIT_BAL decile bucket."""
    test = test_table(spark, data_dir)
    train = train_split(spark, data_dir)
    levels = curves.grid_support_levels(train, "PAY_0", grids.level_grid(test, ["PAY_0"]))
    buckets = curves.grid_support_buckets(train, "LIMIT_BAL", _numeric_points(test, "LIMIT_BAL"))
    return levels.unionByName(buckets)


def glm_explain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model: PAY_0 partial dependence over credit_test ('pdp') and the ICE curve of
    the first record ('ice'); both tables are written."""
    from candor.operators.prepare import first_records

    test = test_table(spark, data_dir)
    scorer = linear_scorer(spark, data_dir)
    points = _level_points(test, CURVE_FEATURE)
    pdp = curves.partial_dependence(test, scorer, points).select(
        F.lit("pdp").alias("kind"), F.lit(None).cast("bigint").alias(KEY), "grid_pos", "value",
        "mean_p1", "stddev_p1", "std_error", "n",
    )
    ice = curves.ice_curves(first_records(test, KEY), scorer, points).select(
        F.lit("ice").alias("kind"), KEY, "grid_pos", "value", F.col("p1").alias("mean_p1"),
        F.lit(None).cast("double").alias("stddev_p1"), F.lit(None).cast("double").alias("std_error"),
        F.lit(1).cast("bigint").alias("n"),
    )
    return stored(pdp, "glm_pdp").unionByName(stored(ice, "glm_ice"))


# ---- Shapley ------------------------------------------------------------------------------
def _wide(spark, data_dir):
    test = test_table(spark, data_dir)
    phi = forest_scorer(spark, data_dir).with_contributions(_model_input(test))
    return shapley.contributions_wide(phi, [KEY], CREDIT.features)


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's Shapley share of each credit_test row's log-odds, plus `bias`."""
    return shapley.contributions_long(_wide(spark, data_dir), [KEY], CREDIT.features)


def shapley_contributions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credit_test row: bias, one contribution column per feature, margin."""
    return _wide(spark, data_dir)


def contribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether sigmoid(bias + contributions) reproduces p1 on every credit_test row."""
    return shapley.contribution_check(_wide(spark, data_dir), CREDIT.features)


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that raised each credit_test row's risk the most."""
    return shapley.top_reasons(_wide(spark, data_dir), [KEY], CREDIT.features, k=3)


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's contribution beside its value, for every credit_test row."""
    phi = forest_scorer(spark, data_dir).with_contributions(_model_input(test_table(spark, data_dir)))
    pairs = [
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), F.col(f"phi_{f}").alias("contribution"))
        for f in CREDIT.features
    ]
    return phi.select(KEY, F.explode(F.array(*pairs)).alias("_e")).select(KEY, "_e.*")


def glm_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that raised each credit_test row's logistic score the most, against the
    reference level or the training mean."""
    model = LinearModel.from_dataframe(read_coefficients(spark, data_dir))
    test = test_table(spark, data_dir)
    types = dict(test.dtypes)
    wide = test.select(KEY, *[model.contribution(f, types[f]).alias(f) for f in CREDIT.features])
    return shapley.top_reasons(wide, [KEY], CREDIT.features, k=3, decimals=9)


def shapley_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute Shapley contribution per feature over credit_test."""
    return shapley.global_importance(_wide(spark, data_dir), CREDIT.features)


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs of features the boosted model combines, over credit_test."""
    scorer = forest_scorer(spark, data_dir)
    means = scorer.interaction_means(test_table(spark, data_dir).select(*CREDIT.features))
    names = [(k, *sorted(pair)) for k, pair in enumerate(scorer.compiled.feature_pairs)]
    pairs = spark.createDataFrame(names, "pair int, feature_a string, feature_b string")
    order = Window.orderBy(F.round("mean_abs", 9).desc(), "feature_a", "feature_b")  # one row per pair
    return pairs.join(F.broadcast(means), "pair", "left").select(
        "feature_a", "feature_b", "mean_abs", "mean_interaction", F.row_number().over(order).cast("int").alias("rank")
    )


# ---- model tables -------------------------------------------------------------------------
def variable_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed gain * cover per feature of the ensemble, scaled, shared and ranked."""
    return variable_importance(read_nodes(spark, data_dir), CREDIT.features)


def glm_coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's terms as odds ratios, levels ranked within their feature."""
    return coefficient_report(read_coefficients(spark, data_dir))


def glm_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each coefficient of the logistic model is, given the labelled rows of the train split."""
    rows = train_split(spark, data_dir, labelled=True).select(*CREDIT.features)
    return uncertainty.coefficient_errors(rows, read_coefficients(spark, data_dir))


def _segments(spark, data_dir, tree_ids=None):
    nodes = read_nodes(spark, data_dir)
    forest = Forest.from_dataframe(nodes)
    scorer = ForestScorer(forest)
    ids = forest.tree_ids if tree_ids is None else tree_ids
    counts = segments.node_counts(spark, scorer, forest, _model_input(test_table(spark, data_dir)), ids)
    return segments.segments(spark, nodes, forest, counts, ids)


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of tree 0 with label, edge, rows reaching it and their mean p1."""
    out = _segments(spark, data_dir, [0]).orderBy("order")
    return out.select("node_id", "parent_id", "depth", "label", "edge", "rows", "mean_p1")


def segments_all_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """As tree_segments for every tree of the ensemble."""
    out = _segments(spark, data_dir)
    return out.select("tree_id", "node_id", "parent_id", "depth", "label", "edge", "rows", "mean_p1")
