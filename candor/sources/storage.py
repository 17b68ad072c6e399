"""The shared folder where jobs write their tables and stream checkpoints.

On a cluster this must be storage every executor can reach, so it comes from the session's
`spark.checkpoint.dir` (or the SparkContext's checkpoint directory). Only a session whose master
is `local`, where driver and executors are one process, gets a temporary folder when none is set.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: written tables and stream "
            "checkpoints go there"
        )
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location for a named output under the shared folder, stable across runs so that
    reruns and restarts find earlier output."""
    return posixpath.join(shared_root(spark), "candor", *parts)


def source_path(spark: SparkSession, name: str, source: str) -> str:
    """The same for an output that belongs to one input, so that two inputs never share it."""
    return output_path(spark, name, hashlib.sha1(source.encode()).hexdigest()[:12])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder, for one run's intermediate tables."""
    return posixpath.join(shared_root(spark), "candor", *parts, uuid.uuid4().hex)


def stored(df, *parts: str):
    """Write `df` to a new Parquet table in the shared folder and return that table: a result
    that several later steps read is computed once and survives the loss of executors."""
    path = fresh_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _versions(spark: SparkSession, path: str, prefix: str = "version=") -> list[int]:
    """The numbers of the complete folders `<prefix><number>` in `path`, sorted."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, path: str):
    """The latest complete version of a table written by `upsert`, or None."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(posixpath.join(path, f"version={versions[-1]}"))


def upsert(spark: SparkSession, path: str, new, key: str, order: str):
    """Merge `new` into the table at `path` by `key`, keeping for each key the row with the
    smallest `order`, of equal ones that of `new`, and write the result as the next version (copy on write: readers of
    the previous version are never disturbed, and a failed write leaves no partial version).
    Returns the new version."""
    from pyspark.sql import functions as F

    current = read_current(spark, path)
    merged = new.withColumn("_old", F.lit(0))
    if current is not None:
        merged = merged.unionByName(current.withColumn("_old", F.lit(1)))
    cols = [c for c in new.columns if c != key]
    merged = merged.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct(order, "_old")).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
    versions = _versions(spark, path)
    target = posixpath.join(path, f"version={(versions[-1] + 1) if versions else 0}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def merge_batches(spark: SparkSession, log: str, path: str, key: str):
    """Merge the batches of `log` (folders batch_id=<n>) that the table at `path` doesn't have yet into
    it by `key`; later batches win. A version is named after its last batch, so a run that fails before
    the version is complete merges the same batches again. Returns the current table, or None without
    any batch."""
    from pyspark.sql import functions as F

    batches, versions = _versions(spark, log, "batch_id="), _versions(spark, path)
    done = versions[-1] if versions else -1
    if batches and batches[-1] > done:
        new = spark.read.parquet(log).where(F.col("batch_id") > done)
        cols = [c for c in new.columns if c not in (key, "batch_id")]
        current = read_current(spark, path)
        if current is not None:
            new = new.unionByName(current.withColumn("batch_id", F.lit(-1)))
        merged = new.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r")).select(key, "_r.*")
        merged.write.mode("overwrite").parquet(posixpath.join(path, f"version={batches[-1]}"))
    return read_current(spark, path)


def materialize(df):
    """Compute `df` once and cut its lineage, for a result read several times: a reliable
    checkpoint in the shared checkpoint folder (it survives the loss of executors)."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
