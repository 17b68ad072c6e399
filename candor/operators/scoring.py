"""Score DataFrames with a tree ensemble or a linear model.

Both scorers offer the same operations, so curves and metrics take either model unchanged:

- `with_margin(df)`: add the log-odds;
- `with_scores(df)`: add margin, p0, p1 and predict;
- `with_perturbed(df, settings)`: add an array of probabilities, one per setting, where a
  setting forces some features to fixed values on every row (partial dependence, ICE).

The tree scorer evaluates the ensemble on Arrow batches inside `mapInArrow` (a model of a
hundred trees is too large for one generated Java method). The linear scorer is a plain
column expression. Select the columns a job needs before scoring: `mapInArrow` is opaque to
column pruning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

import sys

from pyspark import cloudpickle

from candor.functions.columns import sigmoid
from candor.models import forest as _forest_module
from candor.models.forest import Forest
from candor.models.linear import LinearModel
from candor.schema import CREDIT, FeatureSpec


# Batch functions and the compiled model travel to the Python workers by value, so executors
# need NumPy and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(_forest_module)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_probabilities(df: DataFrame, margin: str = "margin", threshold: float = 0.5) -> DataFrame:
    p1 = sigmoid(F.col(margin))
    return (
        df.withColumn("p1", p1)
        .withColumn("p0", F.lit(1.0) - F.col("p1"))
        .withColumn("predict", (F.col("p1") >= F.lit(threshold)).cast("int"))
    )


def _np_sigmoid(m: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-m))


def _list_array(values: np.ndarray) -> pa.Array:
    n, k = values.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), pa.float64()))


def map_batches(df: DataFrame, new_fields: list, compute) -> DataFrame:
    """Append columns computed from each Arrow batch: compute(batch) -> list of arrays."""
    schema = StructType(df.schema.fields + new_fields)
    names = schema.names

    def run(batches):
        for b in batches:
            extra = compute(b)
            yield pa.RecordBatch.from_arrays(list(b.columns) + extra, names=names)

    return df.mapInArrow(run, schema)


def batch_rows(df: DataFrame, schema: str, compute) -> DataFrame:
    """Small tables computed from each Arrow batch: compute(batch) -> list of arrays, one per column
    of `schema`. Summing a batch here keeps its per-row values from leaving the task."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays(compute(b), names=names)

    return df.mapInArrow(run, schema)


class ForestScorer:
    """Scores with a node-table ensemble. Compiles the model once on the driver."""

    kind = "forest"

    def __init__(self, forest: Forest, spec: FeatureSpec = CREDIT):
        self.forest = forest
        self.spec = spec
        kinds = {f: "categorical" for f in spec.categorical}
        self.compiled = forest.compile(spec.features, kinds)

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, spec: FeatureSpec = CREDIT) -> "ForestScorer":
        return cls(Forest.from_dataframe(nodes_df), spec)

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        cf = self.compiled
        return map_batches(
            df, [StructField(name, DoubleType())], lambda b: [pa.array(cf.margin(cf.encode(b)))]
        )

    def with_scores(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        return add_probabilities(self.with_margin(df), threshold=threshold)

    def with_perturbed(self, df: DataFrame, settings, name: str = "p1s") -> DataFrame:
        cf = self.compiled
        forced = cf.forced([{f: cf.encode_value(f, v) for f, v in s.items()} for s in settings])

        def compute(b):
            m = cf.forced_margins(cf.encode(b), forced)
            return [_list_array(_np_sigmoid(m))]

        return map_batches(df, [StructField(name, ArrayType(DoubleType()))], compute)

    def with_tree_values(self, df: DataFrame, name: str = "tree_values") -> DataFrame:
        """Each tree's output in tree order, as an array."""
        cf = self.compiled
        return map_batches(
            df,
            [StructField(name, ArrayType(DoubleType()))],
            lambda b: [_list_array(cf.tree_values(cf.encode(b)))],
        )

    def perturbed_means(self, df: DataFrame, settings) -> DataFrame:
        """(k, mean_p1, stddev_p1, n) of the probabilities under each setting. A batch sends its
        count, sum and sum of squared deviations, not its rows."""
        cf = self.compiled
        forced = cf.forced([{f: cf.encode_value(f, v) for f, v in s.items()} for s in settings])

        def compute(b):
            p = _np_sigmoid(cf.forced_margins(cf.encode(b), forced))
            mean = p.mean(axis=0)
            return [pa.array(np.arange(p.shape[1], dtype=np.int32)), pa.array(np.full(p.shape[1], len(p))),
                    pa.array(mean), pa.array(((p - mean) ** 2).sum(axis=0))]

        parts = batch_rows(df, "k int, n bigint, mean double, spread double", compute)
        n, weighted = F.sum("n"), F.sum(F.col("n") * F.col("mean"))
        spread = F.sum(F.col("spread") + F.col("n") * F.col("mean") * F.col("mean")) - weighted * weighted / n
        return parts.groupBy("k").agg(
            (weighted / n).alias("mean_p1"),
            F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1))).alias("stddev_p1"),
            n.alias("n"),
        )

    def leaf_totals(self, df: DataFrame, p_col: str | None = None) -> DataFrame:
        """(tree_id, leaf_id, rows, sum_p1): rows reaching each leaf and the sum of their score,
        which is the column `p_col` or by default the model's own p1."""
        cf = self.compiled
        tree_ids = np.asarray(cf.tree_ids, dtype=np.int32)

        def compute(b):
            X = cf.encode(b)
            leaves = cf.leaves(X).astype(np.int64)
            trees = leaves.shape[1]
            p = _np_sigmoid(cf.margin(X)) if p_col is None else b.column(b.schema.names.index(p_col)).to_numpy(zero_copy_only=False)
            keys, which = np.unique((leaves * trees + np.arange(trees)).ravel(), return_inverse=True)
            return [pa.array(tree_ids[keys % trees]), pa.array((keys // trees).astype(np.int32)),
                    pa.array(np.bincount(which, minlength=len(keys))),
                    pa.array(np.bincount(which, weights=np.repeat(p, trees), minlength=len(keys)))]

        parts = batch_rows(df, "tree_id int, leaf_id int, rows bigint, sum_p1 double", compute)
        return parts.groupBy("tree_id", "leaf_id").agg(F.sum("rows").alias("rows"), F.sum("sum_p1").alias("sum_p1"))

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add `bias`, one contribution column per feature (named as the feature, prefixed
        with `phi_`) and `margin` (by routing, independent of the contributions)."""
        cf = self.compiled
        tables = cf.shap_tables()
        bias = tables.bias

        def compute(b):
            X = cf.encode(b)
            phi = cf.contributions(X)
            cols = [pa.array(np.full(len(X), bias))]
            cols += [pa.array(phi[:, i]) for i in range(phi.shape[1])]
            cols.append(pa.array(cf.margin(X)))
            return cols

        fields = [StructField("bias", DoubleType())]
        fields += [StructField(f"phi_{f}", DoubleType()) for f in cf.features]
        fields.append(StructField("margin", DoubleType()))
        return map_batches(df, fields, compute)


    def interaction_means(self, df: DataFrame) -> DataFrame:
        """(pair, mean_abs, mean_interaction): Shapley interactions averaged over all rows; `pair` is
        the position in `compiled.feature_pairs`."""
        cf = self.compiled
        cf.shap_tables()

        def compute(b):
            found = cf.interactions(cf.encode(b))
            pairs = found.shape[1]
            return [pa.array(np.arange(pairs, dtype=np.int32)), pa.array(np.full(pairs, len(found))),
                    pa.array(np.abs(found).sum(axis=0)), pa.array(found.sum(axis=0))]

        parts = batch_rows(df, "pair int, n bigint, size double, total double", compute)
        return parts.groupBy("pair").agg(
            (F.sum("size") / F.sum("n")).alias("mean_abs"), (F.sum("total") / F.sum("n")).alias("mean_interaction")
        )


class LinearScorer:
    """Scores with a coefficient-table logistic model, entirely in column expressions."""

    kind = "linear"

    def __init__(self, model: LinearModel, spec: FeatureSpec = CREDIT):
        self.model = model
        self.spec = spec

    @classmethod
    def from_coefficients(cls, coef_df: DataFrame, spec: FeatureSpec = CREDIT) -> "LinearScorer":
        return cls(LinearModel.from_dataframe(coef_df), spec)

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        return df.withColumn(name, self.model.margin(df.schema))

    def with_scores(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        return add_probabilities(self.with_margin(df), threshold=threshold)

    def with_perturbed(self, df: DataFrame, settings, name: str = "p1s") -> DataFrame:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        m = self.model
        base = df.withColumn("_base_margin", m.margin(df.schema))
        curves = []
        for s in settings:
            margin = F.col("_base_margin")
            for feat, value in s.items():
                if feat in m.levels or feat in m.numeric:
                    margin = margin - m.term(feat, dtype=types.get(feat)) + m.fixed_term(feat, value)
            curves.append(sigmoid(margin))
        return base.withColumn(name, F.array(*curves)).drop("_base_margin")

    def perturbed_means(self, df: DataFrame, settings) -> DataFrame:
        """(k, mean_p1, stddev_p1, n) of the probabilities under each setting."""
        return self.with_perturbed(df, settings).select(F.posexplode("p1s").alias("k", "p1")).groupBy("k").agg(
            F.avg("p1").alias("mean_p1"), F.stddev_samp("p1").alias("stddev_p1"), F.count(F.lit(1)).alias("n")
        )


__all__ = [
    "ForestScorer",
    "LinearScorer",
    "add_probabilities",
    "batch_rows",
    "map_batches",
]
