"""Prepare modelling tables: splits, roles, level dictionaries and simple column edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from candor.functions.columns import level_text, seeded_split
from candor.schema import CREDIT, FeatureSpec

SPLITS = ("train", "valid", "test")


def with_split(df: DataFrame, key: str = "ID", seed: int = 12345, train_fraction: float = 0.7) -> DataFrame:
    """Add `split`: 'train' or 'valid' by a seeded hash of the key, about train_fraction
    'train'. Rows with equal keys always share a split, whatever the partitioning."""
    return df.withColumn("split", seeded_split(F.col(key), seed, train_fraction))


def level_dictionary(train: DataFrame, features) -> DataFrame:
    """(feature, level, level_index, train_rows): the distinct non-NULL levels of each
    categorical feature in the training rows, indexed from 0 in numeric order."""
    long = train.select(*[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        [], list(features), "feature", "level"
    )
    counts = long.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("train_rows")
    )
    order = Window.partitionBy("feature").orderBy(F.col("level").try_cast("double").asc_nulls_last(), F.col("level"))
    return counts.select(
        "feature",
        level_text(F.col("level")).alias("level"),
        (F.row_number().over(order) - 1).cast("int").alias("level_index"),
        F.col("train_rows").cast("bigint"),
    )


def feature_roles(df: DataFrame, spec: FeatureSpec = CREDIT) -> DataFrame:
    """(feature, role, position): every column but key and label, with its role and its
    0-based position in the table. Reads only the schema."""
    rows = [
        (c, "categorical" if spec.is_categorical(c) else "numeric", i)
        for i, c in enumerate(df.columns)
        if c not in (spec.key, spec.label)
    ]
    return df.sparkSession.createDataFrame(rows, "feature string, role string, position int")


def numeric_columns(df: DataFrame, spec: FeatureSpec = CREDIT) -> DataFrame:
    """(feature, data_type): columns of a numeric type that are not key, label or declared
    categories."""
    rows = [
        (f.name, f.dataType.simpleString().lower())
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in (spec.key, spec.label) and not spec.is_categorical(f.name)
    ]
    return df.sparkSession.createDataFrame(rows, "feature string, data_type string")


def overwrite_column(df: DataFrame, column: str, value) -> DataFrame:
    """The same rows with one column set to a constant, keeping column order and type."""
    dtype = dict(df.dtypes)[column]
    return df.select(*[F.lit(value).cast(dtype).alias(c) if c == column else F.col(c) for c in df.columns])


def first_records(df: DataFrame, key: str = "ID") -> DataFrame:
    """Every row whose key equals the smallest key: one aggregate, then a broadcast filter."""
    smallest = df.agg(F.min(key).alias("_min"))
    return df.join(F.broadcast(smallest), F.col(key) == F.col("_min")).drop("_min")


def append_rows(first: DataFrame, second: DataFrame, names=("train", "test")) -> DataFrame:
    """Stack two tables by column name, keeping every row, with `source`."""
    a = first.withColumn("source", F.lit(names[0]))
    b = second.select(*first.columns).withColumn("source", F.lit(names[1]))
    return a.unionByName(b)


def split_counts(rows: DataFrame, spec: FeatureSpec = CREDIT, splits=SPLITS) -> DataFrame:
    """(split, rows, labelled, defaults, distinct_ids): one row per split, even if empty."""
    spark = rows.sparkSession
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(spec.label).alias("labelled"),
        F.count(F.when(F.col(spec.label) == 1, 1)).alias("defaults"),
        F.countDistinct(spec.key).alias("distinct_ids"),
    )
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    return names.join(counts, "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "labelled", "defaults", "distinct_ids")]
    )
