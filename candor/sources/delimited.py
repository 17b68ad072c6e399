"""Delimited text with a header, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Comma-separated text with a header line; NULL is an empty field."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read with a declared schema (no inference). A field that does not parse as its
    column's type fails the read instead of becoming NULL; the header must name the
    declared columns."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
