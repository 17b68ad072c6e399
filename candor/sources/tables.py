"""Read the project's tables with a declared schema.

A declared schema is checked against the file's own schema before reading, so a missing or
mistyped column is an error instead of a silent column of NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candor.schema import APPLICATION_SCHEMA, COEFFICIENT_SCHEMA, CREDIT_SCHEMA, NODE_SCHEMA


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: StructType, declared: StructType, where: str = "") -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at `path` with `schema`, failing on a missing or mistyped column."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_credit(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """credit_train or credit_test."""
    return read_declared(spark, table_path(data_dir, name), CREDIT_SCHEMA)


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "applications"), APPLICATION_SCHEMA)


def read_nodes(spark: SparkSession, data_dir: str, name: str = "gbm_nodes") -> DataFrame:
    return read_declared(spark, table_path(data_dir, name), NODE_SCHEMA)


def read_coefficients(spark: SparkSession, data_dir: str, name: str = "glm_coefficients") -> DataFrame:
    return read_declared(spark, table_path(data_dir, name), COEFFICIENT_SCHEMA)
