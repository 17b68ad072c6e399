"""A toxicity classifier on character n-grams.

Features are the 6-byte strings that occur in a text, in lower case. Each is scaled by its naive
Bayes log-count ratio: how much likelier it is in toxic than in other labelled texts. A logistic
regression on the scaled features gives the weights. Toxic texts are rare, so the regression alone
scores unseen ones too low. So a part of the labelled texts is also judged by a fit without them, and
these judgements set where a score of 0.5 lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.shipping import ship_package
from candor.llm.text_arrays import LOWER, mix, text_slices
from candor.sources.storage import stored

GRAM = 6
#: n-grams are hashed to 2 ** HASH_BITS numbers, so the model's size is fixed.
HASH_BITS = 18
#: The most labelled texts that the classifier is fitted on, and the most features it keeps.
MAX_LABELLED = 20_000
MAX_FEATURES = 4096
PENALTY = 0.001
#: Labelled texts are dealt into so many parts, and the first is judged by a fit to the others.
PARTS = 4


class Model(NamedTuple):
    """score = 1 / (1 + exp(-(bias + the sum of the weights of all n-grams in the text)))"""

    bias: float
    weights: np.ndarray


def gram_sets(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct n-gram numbers of each text, or those of them that `wanted` marks."""
    for first, end, data, offsets in text_slices(texts):
        data = LOWER[data].astype(np.uint64)
        count = max(len(data) - GRAM + 1, 0)
        grams = np.zeros(count, dtype=np.uint64)
        for k in range(GRAM):
            grams = (grams << np.uint64(8)) | data[k : k + count]
        grams = (mix(grams) >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        places = np.arange(count) if wanted is None else np.flatnonzero(wanted[grams])
        begins = np.searchsorted(places, offsets[:-1])
        ends = np.maximum(np.searchsorted(places, offsets[1:] - GRAM + 1), begins)
        grams = grams[places]
        yield from (np.unique(grams[a:b]) for a, b in zip(begins, ends))


def _gram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(gram_sets(batch.column("text")))
        offsets = np.r_[0, np.cumsum([len(x) for x in sets])].astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.int32), *sets])
        yield pa.record_batch({"toxic": batch.column("toxic"), "part": batch.column("part"), "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))})


def _fit_rows(rows: DataFrame) -> Model:
    """The model for `rows` (toxic, grams). Without labels of both kinds there is nothing to tell apart."""
    toxic, clean = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    weights = np.zeros(1 << HASH_BITS)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2)
        return Model(float(np.log(share / (1 - share))), weights)
    seen = rows.select("toxic", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 1)) - F.log((F.col("clean") + 1) / (clean + 1))
    telling = (seen.select("gram", ratio.alias("ratio"), (F.col("toxic") + F.col("clean")).alias("n")).where("n > 2")
               .orderBy(F.desc(F.abs("ratio") * F.sqrt("n")), "gram").limit(MAX_FEATURES).collect())
    if not telling:
        return Model(float(np.log(toxic / clean)), weights)
    place = {row.gram: k for k, row in enumerate(telling)}
    ratios = np.array([row.ratio for row in telling])

    @F.udf(VectorUDT())
    def scaled(grams: list[int]):
        at = sorted(place[g] for g in grams if g in place)
        return Vectors.sparse(len(ratios), at, ratios[at])

    learner = LogisticRegression(labelCol="toxic", regParam=PENALTY, maxIter=100, standardization=False)
    fitted = learner.fit(rows.select("toxic", scaled("grams").alias("features")))
    weights[[row.gram for row in telling]] = fitted.coefficients.toArray() * ratios
    return Model(float(fitted.intercept), weights)


def best_cut(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The margin from which on texts are best called toxic, by F1: 0 if no other is better or the texts
    are all of one kind, else halfway between two texts."""
    if not 0 < toxic.sum() < len(toxic):
        return 0.0
    order = np.argsort(-margins, kind="stable")
    margins, caught = margins[order], np.cumsum(toxic[order])
    f1 = 2 * caught / (np.arange(1, len(toxic) + 1) + caught[-1])
    f1[:-1][margins[:-1] == margins[1:]] = 0
    above = margins >= 0
    if above.any() and f1[above.sum() - 1] == f1.max():
        return 0.0
    last = int(f1.argmax())
    return float(margins[last : last + 2].mean())


def _margins(rows: DataFrame, model: Model) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = shared.value
        for batch in batches:
            found = [bias + weights[grams.values.to_numpy()].sum() for grams in batch.column("grams")]
            yield pa.record_batch({"margin": pa.array(found, pa.float64()), "toxic": batch.column("toxic")})

    return rows.select("grams", "toxic").mapInArrow(margins, "margin double, toxic int")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from `labels` (doc_id, toxic: 0 or 1) of `docs` (doc_id, text).

    At most `max_labelled` labelled ids are used, chosen by a hash of the id. Labels that are NULL or
    without a document are left out; an id labelled both ways counts as toxic. Without labels of both
    kinds there is nothing to tell apart, and every text gets the share of toxic labels as its score.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)).cast("int").alias("part")
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", part, "text")
                  .mapInArrow(_gram_batches, "toxic int, part int, grams array<int>"), "toxicity")
    model = _fit_rows(rows)
    if not model.weights.any():
        return model
    judged = _margins(rows.where("part = 0"), _fit_rows(rows.where("part > 0"))).collect()
    cut = best_cut(np.array([r.margin for r in judged]), np.array([r.toxic for r in judged], dtype=np.int64))
    return Model(model.bias - cut, model.weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with a column score from 0 to 1, higher for toxic texts; one of that name is replaced.
    A NULL text counts as empty, and empty texts are scored by the bias alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bias, weights = shared.value
        for texts in columns:
            margins = np.array([bias + weights[grams].sum() for grams in gram_sets(texts, weights != 0)])
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -700, 700))), pa.float64())

    return docs.withColumn("score", F.arrow_udf(scores, "double")("text"))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """`docs` without the texts that score `threshold` or more, all columns unchanged."""
    scored = score(docs.withColumn("_text", F.col("text")).select(F.struct(*docs.columns).alias("row"), F.col("_text").alias("text")), model)
    return scored.where(F.col("score") < threshold).select("row.*")
