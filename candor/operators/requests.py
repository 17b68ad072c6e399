"""Scoring requests from the application feed.

A request is a distinct request_id. Its row is the one with the earliest received_at: exact
repeats and later re-sends of the same request merge into it, and late arrivals count like
any other row. `min_by` over a group is a mergeable aggregate, so the merge happens partly
inside each task before the shuffle; a request has few copies, and the heavy monitoring
account is spread over many request ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_channel(c: Column) -> Column:
    """Trimmed, lower-case channel; NULL stays NULL."""
    return F.lower(F.trim(c))


def current_requests(apps: DataFrame, key: str = "request_id", order: str = "received_at") -> DataFrame:
    """One row per request: the earliest-received row, all columns unchanged, with `copies`,
    the number of input rows of the request."""
    cols = [c for c in apps.columns if c != key]
    first = F.min_by(F.struct(*cols), F.col(order))
    return apps.groupBy(key).agg(first.alias("_r"), F.count(F.lit(1)).alias("copies")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols], "copies"
    )
