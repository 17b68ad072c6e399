"""Read models directly: split-gain importance of an ensemble, odds ratios of a linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def variable_importance(nodes: DataFrame, features) -> DataFrame:
    """(feature, importance, scaled, share, rank) for every listed feature: the sum of
    gain * cover over its split nodes (0 when unused), divided by the largest and by the
    total; rank by importance, ties by name. The table has one row per feature."""
    spark = nodes.sparkSession
    sums = (
        nodes.where(F.col("left_id").isNotNull() & F.col("feature").isNotNull())
        .groupBy("feature")
        .agg(F.sum(F.coalesce(F.col("gain"), F.lit(0.0)) * F.col("cover")).alias("importance"))
    )
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    imp = names.join(F.broadcast(sums), "feature", "left").select(
        "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.select(
        "feature",
        "importance",
        F.try_divide(F.col("importance"), F.max("importance").over(everything)).alias("scaled"),
        F.try_divide(F.col("importance"), F.sum("importance").over(everything)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def coefficient_report(coefficients: DataFrame) -> DataFrame:
    """(feature, level, coefficient, odds_ratio, kind, rank): odds ratio exp(coefficient);
    kind is intercept, level or per_unit; rank orders a feature's levels by coefficient,
    ties by level text."""
    kind = (
        F.when((F.col("feature") == "intercept") & F.col("level").isNull(), F.lit("intercept"))
        .when(F.col("level").isNotNull(), F.lit("level"))
        .otherwise(F.lit("per_unit"))
    )
    df = coefficients.select("feature", "level", "coefficient", F.exp("coefficient").alias("odds_ratio"), kind.alias("kind"))
    order = Window.partitionBy("feature", "kind").orderBy(F.col("coefficient").desc(), F.col("level"))
    return df.withColumn(
        "rank", F.when(F.col("kind") == "level", F.row_number().over(order)).cast("int")
    )
