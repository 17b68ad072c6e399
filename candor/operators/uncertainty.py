"""How sure the coefficients of a logistic model are, from the information in the rows it was fitted to.

The information matrix, the sum over rows of p (1 - p) x x', is added up batch by batch: a task sends one
matrix of terms by terms for each batch. Inverting it is work for one machine, as the model itself is small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.functions.columns import level_text, sigmoid
from candor.operators.scoring import LinearScorer, batch_rows

TOLERANCE = 1e-10  # of the scaled matrix: smaller directions are not determined by the rows
REPORT = ("feature string, level string, coefficient double, std_error double, z double, p_value double, "
          "ci_low double, ci_high double")


def _term(feature: str, level: str | None, impute: float | None) -> Column:
    if feature == "intercept" and level is None:
        return F.lit(1.0)
    if level is not None:
        return F.coalesce((level_text(F.col(feature)) == level).cast("double"), F.lit(0.0))
    return F.coalesce(F.col(feature).cast("double"), F.lit(impute).cast("double"), F.lit(0.0))


def information(rows: DataFrame, terms: list[Column], weight: Column) -> np.ndarray:
    """The sum over rows of weight * x x', x being the row's terms."""
    size = len(terms)

    def compute(b):
        x = b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        total = x.T @ (x * b.column(1).to_numpy(zero_copy_only=False)[:, None])
        return [pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())]

    parts = batch_rows(rows.select(F.array(*terms).alias("x"), weight.alias("w")), "cell int, total double", compute)
    out = np.zeros(size * size)
    for r in parts.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        out[r["cell"]] = r["total"]
    return out.reshape(size, size)


def standard_errors(matrix: np.ndarray) -> list[float | None]:
    """Square roots of the diagonal of the inverse; None for terms that the matrix doesn't determine."""
    scale = np.sqrt(np.diag(matrix))
    present = scale > 0
    out: list[float | None] = [None] * len(scale)
    if present.any():
        scaled = matrix[np.ix_(present, present)] / np.outer(scale[present], scale[present])
        values, vectors = np.linalg.eigh(scaled)
        free = values < TOLERANCE * len(values)
        unsettled = (vectors[:, free] ** 2).sum(axis=1) > math.sqrt(TOLERANCE)
        variance = (vectors[:, ~free] ** 2 / values[~free]).sum(axis=1)
        for k, place in enumerate(np.flatnonzero(present)):
            if not unsettled[k]:
                out[place] = float(math.sqrt(variance[k]) / scale[place])
    return out


def coefficient_errors(rows: DataFrame, coefficients: DataFrame) -> DataFrame:
    """One row per term of `coefficients` with its standard error over `rows`, z value, two-sided p-value
    and 95% interval; these are NULL for terms that the rows don't determine."""
    scorer = LinearScorer.from_coefficients(coefficients)  # checks the table's size
    terms = coefficients.collect()
    p1 = sigmoid(F.col("_margin"))
    columns = [_term(t["feature"], t["level"], t["impute_value"]) for t in terms]
    errors = standard_errors(information(scorer.with_margin(rows, "_margin"), columns, p1 * (1 - p1)))
    out = []
    for t, e in zip(terms, errors):
        c = t["coefficient"]
        z = c / e if e else None
        tests = (e, z, math.erfc(abs(z) / math.sqrt(2)), c - 1.96 * e, c + 1.96 * e) if e else (None,) * 5
        out.append((t["feature"], t["level"], c, *tests))
    return coefficients.sparkSession.createDataFrame(out, REPORT)
