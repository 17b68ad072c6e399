"""Jobs over the credit tables themselves: reading, splitting, encoding, editing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.columns import row_total
from candor.operators import prepare
from candor.schema import BILL_AMOUNTS, CREDIT, CREDIT_SCHEMA
from candor.sources.delimited import read_delimited, write_delimited
from candor.sources.storage import fresh_path, stored
from candor.sources.tables import read_credit, table_path


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_credit(spark, data_dir, "credit_train")


def test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_credit(spark, data_dir, "credit_test")


def train_split(spark: SparkSession, data_dir: str, which: str = "train", labelled: bool = False) -> DataFrame:
    """credit_train rows of one seeded split, optionally only rows with a label."""
    rows = prepare.with_split(train_table(spark, data_dir)).where(F.col("split") == which).drop("split")
    return rows.where(F.col(CREDIT.label).isNotNull()) if labelled else rows


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID and split ('train' or 'valid') of every credit_train row, by a seeded hash of ID."""
    return prepare.with_split(train_table(spark, data_dir)).select(CREDIT.key, "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, defaults and distinct IDs of the train, valid and test splits."""
    train = prepare.with_split(train_table(spark, data_dir))
    test = test_table(spark, data_dir).withColumn("split", F.lit("test"))
    return prepare.split_counts(train.unionByName(test))


def categorical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level dictionary of the categorical features, built from the train split only."""
    return prepare.level_dictionary(train_split(spark, data_dir), CREDIT.categorical)


def feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table's input columns with their role and position."""
    return prepare.feature_roles(spark.read.parquet(table_path(data_dir, "credit_train")))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature columns found by type."""
    return prepare.numeric_columns(spark.read.parquet(table_path(data_dir, "credit_train")))


def column_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """credit_test with PAY_0 set to 0 on every row."""
    return prepare.overwrite_column(test_table(spark, data_dir), "PAY_0", 0)


def record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record to explain: every credit_test row with the smallest ID."""
    return prepare.first_records(test_table(spark, data_dir), CREDIT.key)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """credit_train then credit_test, every row kept, with their source."""
    return prepare.append_rows(train_table(spark, data_dir), test_table(spark, data_dir))


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six monthly bill amounts added up per credit_test row (NULL if any is NULL)."""
    return test_table(spark, data_dir).select(CREDIT.key, row_total(BILL_AMOUNTS).alias("total_bill"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write credit_train as delimited text with a header and read it back with the declared
    schema; the result is the input multiset, NULLs and doubles intact."""
    path = fresh_path(spark, "csv_scan")
    write_delimited(train_table(spark, data_dir), path)
    return read_delimited(spark, path, CREDIT_SCHEMA)


def load_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both tables with the declared schema, tag source and split, set rows without a
    label aside in a quarantine table and write the prepared table."""
    train = prepare.with_split(train_table(spark, data_dir)).withColumn("source", F.lit("train"))
    test = test_table(spark, data_dir).withColumn("source", F.lit("test")).withColumn("split", F.lit("test"))
    cols = [*CREDIT_SCHEMA.names, "source", "split"]
    rows = train.select(*cols).unionByName(test.select(*cols))
    label = F.col(CREDIT.label)
    stored(rows.where(label.isNull()), "credit_quarantine")
    return stored(rows.where(label.isNotNull()), "credit_prepared")
