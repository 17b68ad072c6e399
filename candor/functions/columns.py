"""Scalar column functions: probabilities, hashing splits, level and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """Log-odds to probability. exp overflows to +inf for margins below about -709, which
    gives exactly 0, and underflows to 0 for large margins, which gives 1: never NULL or NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def seeded_fraction(key: Column, seed: int | str = 12345) -> Column:
    """A number in [0, 1) fixed by the key and the seed only: the first 8 hex digits of
    md5('<seed>:<key>') read as an unsigned 32-bit integer, over 2^32. Unlike randomSplit it
    does not depend on partitioning, order or the other rows."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def seeded_split(key: Column, seed: int | str = 12345, train_fraction: float = 0.7) -> Column:
    """'train' for about train_fraction of the keys, else 'valid'; equal keys share a split."""
    return F.when(seeded_fraction(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("valid")
    )


def level_text(value: Column) -> Column:
    """The level of a coded categorical value: its decimal text, such as '-2'."""
    return value.cast("string")


def number_text(value: Column, significant: int = 15) -> Column:
    """Print a double with up to `significant` significant digits, without trailing zeros
    and without an exponent, as tree labels and report values show numbers. NULL stays NULL."""
    a = F.abs(value)
    exponent = F.floor(F.log10(a))
    decimals = F.greatest(F.lit(significant - 1) - exponent, F.lit(0)).cast("int")
    fmt = F.concat(F.lit("%."), decimals.cast("string"), F.lit("f"))
    raw = _format_dynamic(fmt, value)
    trimmed = F.regexp_replace(F.regexp_replace(raw, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    cleaned = F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
    # More digits before the point than may be shown: the rest become zeros.
    rounded = F.format_string(f"%.{significant - 1}e", value).try_cast("decimal(38,0)").cast("string")
    cleaned = F.when(exponent >= significant, F.coalesce(rounded, cleaned)).otherwise(cleaned)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(a == 0, F.lit("0")).otherwise(cleaned)


def _format_dynamic(fmt: Column, value: Column) -> Column:
    return F.call_function("format_string", fmt, value)


def row_total(columns) -> Column:
    """Sum across columns for each row; a NULL in any of them makes the total NULL."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total
