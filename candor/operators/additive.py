"""An additive model of a binary label: one step curve per feature and no interactions.

Every feature is cut into parts: its levels, or ranges between quantiles, and one part for NULL and
unseen levels. A ridge logistic regression over one indicator per part gives each part's contribution to
the log-odds. The contributions of a feature are then centred, so that they average 0 over the training
rows and the intercept is the mean margin. The model is a table that can be read and scored by hand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.operators.scoring import add_probabilities
from candor.operators.training import _level_order, level_counts
from candor.schema import CREDIT, FeatureSpec

CURVE_SCHEMA = ("feature string, kind string, level string, lower double, upper double, "
                "contribution double, rows bigint")


@dataclass(frozen=True)
class Parts:
    """The parts of one feature, the missing part last. `cuts` separate ranges; `levels` name levels."""

    feature: str
    levels: tuple | None
    cuts: tuple = ()

    @property
    def size(self) -> int:
        return (len(self.cuts) + 1 if self.levels is None else len(self.levels)) + 1

    def pick(self, values) -> Column:
        """The one of `values` (one per part) that belongs to the row's part."""
        x, missing = F.col(self.feature), F.lit(values[-1])
        if self.levels is None:
            chosen = F.when(x.isNull(), missing)
            for cut, value in zip(self.cuts, values):
                chosen = chosen.when(x < F.lit(cut), F.lit(value))
            return chosen.otherwise(F.lit(values[-2]))
        if not self.levels:
            return missing
        table = F.create_map(*[F.lit(v) for pair in zip(self.levels, values) for v in pair])
        return F.coalesce(table[x.cast("string")], missing)

    def rows(self, contributions, counts) -> list[tuple]:
        """The feature's rows of the model table."""
        if self.levels is None:
            edges = [None, *self.cuts, None]
            keys = [("range", None, lower, upper) for lower, upper in zip(edges, edges[1:])]
        else:
            keys = [("level", level, None, None) for level in self.levels]
        keys.append(("missing", None, None, None))
        return [(self.feature, *key, c, n) for key, c, n in zip(keys, contributions, counts)]


def feature_parts(rows: DataFrame, spec: FeatureSpec = CREDIT, ranges: int = 10) -> list[Parts]:
    """Levels, and about `ranges` ranges with as many rows each, of the features of `rows`."""
    levels = level_counts(rows, spec)
    shares = [k / ranges for k in range(1, ranges)]
    found = rows.agg(*[F.min(F.col(f).cast("double")).alias(f"least_{f}") for f in spec.numeric],
                     *[F.percentile_approx(F.col(f).cast("double"), shares).alias(f"cuts_{f}") for f in spec.numeric]).first()
    parts = []
    for f in spec.features:
        if f in spec.numeric:
            parts.append(Parts(f, None, tuple(sorted(c for c in set(found[f"cuts_{f}"] or ()) if c > found[f"least_{f}"]))))
        else:
            parts.append(Parts(f, tuple(sorted(levels.get(f, {}), key=_level_order))))
    return parts


def fit_additive(train: DataFrame, spec: FeatureSpec = CREDIT, ranges: int = 10, prior_rows: float = 5.0) -> DataFrame:
    """Fit the model to the labelled rows of `train`; returns its table: one row for the intercept and one
    per part of each feature, with its contribution in log-odds and the training rows in it.

    `prior_rows` pulls contributions towards 0 about as strongly as that many rows would; parts without
    training rows contribute 0. Fails without any labelled row.
    """
    rows = train.where(F.col(spec.label).isNotNull())
    total = rows.count()
    if not total:
        raise ValueError("no labelled rows to fit")
    parts = feature_parts(rows, spec, ranges)
    nominal = lambda p: {"ml_attr": {"type": "nominal", "num_vals": p.size, "name": p.feature}}
    placed = rows.select(F.col(spec.label).cast("double").alias("label"), *[
        p.pick([float(k) for k in range(p.size)]).alias(p.feature, metadata=nominal(p)) for p in parts])
    names = [p.feature for p in parts]
    marks = [f"{n}_marks" for n in names]
    encoded = OneHotEncoder(inputCols=names, outputCols=marks, dropLast=False).fit(placed).transform(placed)
    data = VectorAssembler(inputCols=marks, outputCol="features").transform(encoded).select("label", "features")
    model = LogisticRegression(family="binomial", regParam=prior_rows / total, standardization=False, maxIter=100).fit(data)

    counted = placed.select(*names).unpivot([], names, "feature", "part").groupBy("feature", "part").count().collect()
    counts = {(r["feature"], int(r["part"])): r["count"] for r in counted}
    weights, intercept, table, start = model.coefficients.toArray().tolist(), float(model.intercept), [], 0
    for p in parts:
        held = [counts.get((p.feature, k), 0) for k in range(p.size)]
        raw = weights[start : start + p.size]
        start += p.size
        mean = sum(w * n for w, n in zip(raw, held)) / total
        intercept += mean
        table += p.rows([w - mean if n else 0.0 for w, n in zip(raw, held)], held)
    return train.sparkSession.createDataFrame([("intercept", "intercept", None, None, None, intercept, total), *table], CURVE_SCHEMA)


class AdditiveScorer:
    """Scores rows with a model table, as one column expression."""

    def __init__(self, table: DataFrame):
        self.intercept, self.curves = 0.0, []
        held: dict[str, list] = {}
        for r in table.collect():  # model-sized
            if r.kind == "intercept":
                self.intercept = r.contribution
            else:
                held.setdefault(r.feature, []).append(r)
        for feature, rows in held.items():
            levels = [r for r in rows if r.kind == "level"]
            ranges = sorted((r for r in rows if r.kind == "range"), key=lambda r: (r.lower is not None, r.lower))
            missing = [r.contribution for r in rows if r.kind == "missing"]
            parts = Parts(feature, None if ranges else tuple(r.level for r in levels), tuple(r.lower for r in ranges[1:]))
            self.curves.append((parts, [r.contribution for r in ranges or levels] + missing))

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        total = F.lit(self.intercept)
        for parts, contributions in self.curves:
            total = total + parts.pick(contributions)
        return df.withColumn(name, total)

    def with_scores(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        return add_probabilities(self.with_margin(df), threshold=threshold)
