"""Streaming jobs over the application feed.

Every job reads the feed with its declared schema as a file stream and keeps one row per
request in Spark's state store: a streaming aggregation by request_id holds the earliest
received row (`min_by`) and the number of copies seen, so repeats and re-sends arriving in
any later batch merge into the same request, and late rows are never dropped (no watermark:
state is kept per request; use the RocksDB state store provider at scale). The same
`current_requests` operator serves the batch jobs.

In update mode each micro-batch hands over the requests it changed. `foreachBatch` scores
them and writes the batch to `<output>/batch_id=<n>`, overwriting that folder when a batch
is replayed after a failure, so each batch lands exactly once. The current table is the row
of each key from its latest batch. Progress and state live in the checkpoint folder, so a
stopped job restarts where it stopped without losing or repeating requests.

Output and checkpoint folders live under the shared folder of `spark.checkpoint.dir`, named
after the job and its source, so reruns on the same source find their earlier progress.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.functions.columns import sigmoid
from candor.operators.requests import clean_channel, current_requests
from candor.operators.shapley import contributions_long
from candor.plans.explain import forest_scorer
from candor.plans.requests import declined_reasons, request_contributions, score_requests
from candor.schema import APPLICATION_SCHEMA, CREDIT
from candor.sources.storage import folder_exists, materialize, merge_batches, output_path
from candor.sources.tables import table_path

REQUEST = "request_id"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current row and copy count of every request of a file stream of applications.
    `source` is a folder that receives Parquet files, or a single Parquet file."""
    reader = spark.readStream.schema(APPLICATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        folder, name = posixpath.split(source)
        return current_requests(reader.option("pathGlobFilter", name).parquet(folder))
    return current_requests(reader.parquet(source))


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return output_path(spark, "streams", job, digest)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by=None) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites the same folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch_id={batch_id}")


def latest(spark: SparkSession, folder: str, keys, whole_set: bool = False) -> DataFrame | None:
    """The rows of each key from the latest batch that wrote it (all of that batch's rows of
    the key when `whole_set`)."""
    if not folder_exists(spark, folder):
        return None
    log = spark.read.parquet(folder)
    order = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    rank = F.dense_rank() if whole_set else F.row_number()
    return log.withColumn("_rank", rank.over(order)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


def run(updates: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available, in as many micro-batches as the source allows, then stop."""
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _feed(data_dir: str) -> str:
    return table_path(data_dir, "applications")


# ---- jobs over any source ---------------------------------------------------------------
def ingest(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the feed into a clean table: one row per request, channel normalised, copies. Each
    micro-batch lands in a log; at the end of the run the new batches are merged into the table."""
    changes = f"{folder}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("channel", clean_channel(F.col("channel"))), changes, batch_id)

    run(request_stream(spark, source, max_files_per_trigger), sink, f"{folder}/checkpoint")
    out = merge_batches(spark, changes, f"{folder}/clean", REQUEST)
    cols = [REQUEST, *[c for c in APPLICATION_SCHEMA.names if c != REQUEST], "copies"]
    return out.select(*cols)


def stream_scores(spark: SparkSession, source: str, folder: str, scorer, max_files_per_trigger: int | None = None) -> DataFrame:
    """One durable score per request, by request_id."""
    scores = f"{folder}/scores"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_requests(batch, scorer), scores, batch_id)

    run(request_stream(spark, source, max_files_per_trigger), sink, f"{folder}/checkpoint")
    return latest(spark, scores, [REQUEST]).select(
        REQUEST, CREDIT.key, "applied_at", "received_at", "channel", "margin", "p1", "predict"
    )


def stream_reasons(spark: SparkSession, source: str, folder: str, scorer, max_files_per_trigger: int | None = None) -> DataFrame:
    """Top three reason codes of every declined request."""
    reasons = f"{folder}/reasons"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Every request gets a row without a rank too: it takes the place of an earlier decline.
        batch = materialize(batch)
        found = declined_reasons(batch, scorer)
        write_batch(found.unionByName(batch.select(REQUEST), allowMissingColumns=True), reasons, batch_id)

    run(request_stream(spark, source, max_files_per_trigger), sink, f"{folder}/checkpoint")
    out = latest(spark, reasons, [REQUEST], whole_set=True)
    if out is None:
        return spark.createDataFrame(
            [], "request_id bigint, ID bigint, p1 double, rank int, feature string, contribution double, value string"
        )
    return out.where("rank is not null").select(REQUEST, CREDIT.key, "p1", "rank", "feature", "contribution", "value")


def stream_contributions(spark: SparkSession, source: str, folder: str, scorer, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shapley contributions (and bias) of every request; an earlier row that arrives late replaces them.
    A request is one row of the log, and is spread over a row for each feature only in the result."""
    folder = f"{folder}/by_request"  # logs and progress with a row for each feature lie beside it
    table = f"{folder}/contributions"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(request_contributions(batch, scorer).drop("margin"), table, batch_id)

    run(request_stream(spark, source, max_files_per_trigger), sink, f"{folder}/checkpoint")
    out = latest(spark, table, [REQUEST])
    if out is None:
        return spark.createDataFrame([], "request_id bigint, ID bigint, feature string, contribution double")
    return contributions_long(out, [REQUEST, CREDIT.key], CREDIT.features)


def stream_hourly(spark: SparkSession, source: str, folder: str, scorer, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests, mean p1 and high-risk requests per applied hour (UTC) and channel. Each batch
    re-aggregates only the days it touched, from the request log partitioned by day, so late
    requests update their own (earlier) hour."""
    log, summary = f"{folder}/requests", f"{folder}/summary"

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = scorer.with_margin(
            batch.where(F.col("applied_at").isNotNull()).select(REQUEST, "applied_at", "channel", *CREDIT.features)
        )
        rows = scored.select(
            REQUEST,
            F.timestamp_seconds(F.floor(F.unix_seconds("applied_at") / 3600) * 3600).alias("hour_start"),
            F.coalesce(clean_channel(F.col("channel")), F.lit("unknown")).alias("channel"),
            sigmoid(F.col("margin")).alias("p1"),
        ).withColumn("day", F.floor(F.unix_seconds("hour_start") / 86400).cast("int"))
        rows = materialize(rows)
        days = rows.select("day")
        if folder_exists(spark, log):
            days = days.union(spark.read.parquet(log).join(rows.select(REQUEST), REQUEST, "left_semi").select("day"))
        touched = [r["day"] for r in days.distinct().collect()]
        if not touched:
            return
        write_batch(rows, log, batch_id, partition_by=["day"])
        # A re-send may have moved a request to another day, so its latest row is sought in all days.
        every = spark.read.parquet(log)
        here = every.where(F.col("day").isin(touched))
        order = Window.partitionBy(REQUEST).orderBy(F.col("batch_id").desc())
        current = every.join(here.select(REQUEST).distinct(), REQUEST, "left_semi")
        current = current.withColumn("_r", F.row_number().over(order)).where((F.col("_r") == 1) & F.col("day").isin(touched))
        agg = current.groupBy("hour_start", "channel").agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("p1").alias("mean_p1"),
            F.count(F.when(F.col("p1") >= 0.5, 1)).alias("high_risk"),
        )
        # Groups that lost their last request are written with none, to replace their earlier rows.
        agg = here.select("hour_start", "channel").distinct().join(agg, ["hour_start", "channel"], "left").fillna(0, ["requests", "high_risk"])
        write_batch(agg, summary, batch_id)

    run(request_stream(spark, source, max_files_per_trigger), sink, f"{folder}/checkpoint")
    out = latest(spark, summary, ["hour_start", "channel"])
    if out is None:
        return spark.createDataFrame([], "hour_start timestamp, channel string, requests bigint, mean_p1 double, high_risk bigint")
    return out.where("requests > 0").select("hour_start", "channel", F.col("requests").cast("bigint"), "mean_p1", F.col("high_risk").cast("bigint"))


# ---- jobs over the project's folder of tables --------------------------------------------
def ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application feed into the clean one-row-per-request table."""
    source = _feed(data_dir)
    return ingest(spark, source, job_folder(spark, "ingest_applications", source))


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep one durable boosted-model score per request."""
    source = _feed(data_dir)
    return stream_scores(spark, source, job_folder(spark, "stream_score_applications", source), forest_scorer(spark, data_dir))


def stream_adverse_action_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep reason codes for every declined request."""
    source = _feed(data_dir)
    return stream_reasons(
        spark, source, job_folder(spark, "stream_adverse_action_reasons", source), forest_scorer(spark, data_dir)
    )


def stream_application_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep every request's Shapley contributions current."""
    source = _feed(data_dir)
    return stream_contributions(
        spark, source, job_folder(spark, "stream_application_contributions", source), forest_scorer(spark, data_dir)
    )


def stream_hourly_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep hourly request counts and mean scores per channel."""
    source = _feed(data_dir)
    return stream_hourly(
        spark, source, job_folder(spark, "stream_hourly_score_summary", source), forest_scorer(spark, data_dir)
    )
