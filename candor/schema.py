"""Column roles and declared schemas of the credit data, the application feed and the
two model tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "ID"
LABEL = "DEFAULT_PAYMENT_NEXT_MONTH"

# Coded columns that are categories, not numbers; a level is the decimal text of the code.
CATEGORICAL = ("SEX", "EDUCATION", "MARRIAGE", "PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6")
BILL_AMOUNTS = tuple(f"BILL_AMT{i}" for i in range(1, 7))
PAY_AMOUNTS = tuple(f"PAY_AMT{i}" for i in range(1, 7))
NUMERIC = ("LIMIT_BAL", "AGE") + BILL_AMOUNTS + PAY_AMOUNTS

# Feature columns in the order the credit files deliver them.
FEATURES = (
    ("LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE", "PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6")
    + BILL_AMOUNTS
    + PAY_AMOUNTS
)

_INT_FEATURES = set(CATEGORICAL) | {"AGE"}


def _feature_fields():
    return [StructField(c, IntegerType() if c in _INT_FEATURES else DoubleType()) for c in FEATURES]


CREDIT_SCHEMA = StructType(
    [StructField(KEY, LongType())] + _feature_fields() + [StructField(LABEL, IntegerType())]
)

APPLICATION_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField(KEY, LongType()),
        StructField("applied_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("channel", StringType()),
    ]
    + _feature_fields()
)

NODE_SCHEMA = StructType(
    [
        StructField("tree_id", IntegerType()),
        StructField("node_id", IntegerType()),
        StructField("left_id", IntegerType()),
        StructField("right_id", IntegerType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("left_inclusive", BooleanType()),
        StructField("left_levels", ArrayType(StringType())),
        StructField("right_levels", ArrayType(StringType())),
        StructField("na_left", BooleanType()),
        StructField("value", DoubleType()),
        StructField("cover", DoubleType()),
        StructField("gain", DoubleType()),
    ]
)

COEFFICIENT_SCHEMA = StructType(
    [
        StructField("feature", StringType()),
        StructField("level", StringType()),
        StructField("coefficient", DoubleType()),
        StructField("impute_value", DoubleType()),
    ]
)


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of a modelling table: one key, one label, and features that
    are either categorical (matched by level text) or numeric."""

    key: str = KEY
    label: str = LABEL
    categorical: tuple = CATEGORICAL
    numeric: tuple = NUMERIC
    order: tuple = field(default=FEATURES)

    @property
    def features(self) -> tuple:
        return self.order

    def is_categorical(self, name: str) -> bool:
        return name in self.categorical


CREDIT = FeatureSpec()
