"""Words of documents that also stand in a benchmark, found by winnowing.

1. Every run of `span` words has a few shorter runs in it; the smallest of their hashes is its
   fingerprint. Neighbouring windows mostly share one, so a text keeps about one hash for four words.
2. Fingerprints of documents are joined with those of the benchmark. Two equal windows have equal
   fingerprints, so no shared run of `span` words can be missed.
3. Hits are extended to the windows they stand for, and these are compared as text, so that a hash
   which two texts share by chance changes nothing.

A benchmark item with fewer words is one window of its own length; each such length adds one more set of
fingerprints. All steps are Spark's own functions. Whether a benchmark table is sent to every executor or
both sides are shuffled is left to Spark, which knows the stored tables' sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candor.sources.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Digits, letters a to z and everything beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def _words() -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _row_key() -> Column:
    """Names a document by its text and id; never NULL."""
    return F.concat_ws(":", F.sha2(F.coalesce("text", F.lit("")), 256), F.col("doc_id").cast("string"))


def _over_runs(rows: DataFrame, name: str, length: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace the array `name` by `join` over every `length` neighbours. Runs of two, four and so on are
    built from two halves, and the last step lets them overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        left = F.greatest(F.size(name) - step, F.lit(0))
        rows = rows.withColumn(name, F.zip_with(F.slice(name, 1, left), F.slice(name, step + 1, left), join))
        covered += step
    return rows


def with_marks(texts: DataFrame, span: int, name: str = "marks") -> DataFrame:
    """Add the fingerprint of every `span` words in a row of the array `words`: the smallest hash of the
    runs of about half as many words within them."""
    gram = (span + 1) // 2
    rows = texts.withColumn(name, F.transform("words", lambda word: F.xxhash64(word)))
    return _over_runs(_over_runs(rows, name, gram, lambda a, b: F.xxhash64(a, b)),
                      name, span - gram + 1, lambda a, b: F.least(a, b))


def _window(start: Column, size: int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def shared_words(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Where the words of `docs` (doc_id, text) also stand in `benchmark` (item_id, text).

    Words are compared in lower case (A to Z only). A document's word counts if it lies in any run of
    `span` words that an item has too, or in a copy of a whole item of fewer words. Returns for each row
    row_key, doc_id, n_words, spans (runs of such words: start, from 0, and end, exclusive; in order) and
    items (their item_ids as text, sorted, each once). A NULL text has no words, a NULL item_id is in no
    list although its words count, and repeated rows have equal results. Other columns are ignored; an
    empty table on either side gives no hits.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), _words().alias("words")).where("size(words) > 0"),
                   "decontamination")
    sizes = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(span)).alias("n")).distinct().collect())

    texts = docs.select(_row_key().alias("row_key"), "doc_id", _words().alias("words"))
    for size in sizes:
        texts = with_marks(texts, size, f"marks_{size}")
    texts = stored(texts.select("row_key", "doc_id", F.size("words").cast("long").alias("n_words"),
                                *[F.array_distinct(f"marks_{size}").alias(f"marks_{size}") for size in sizes]), "decontamination")
    equal = [_equal_windows(docs, texts, items, size, span) for size in sizes]
    if not equal:
        return texts.select("*", *[_none(c).alias(c) for c in EMPTY])
    equal = stored(_union(equal), "decontamination")

    in_order = Window.partitionBy("row_key").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (equal.select("row_key", "start", "end").distinct()
            .withColumn("fresh", (before.isNull() | (F.col("start") > before)).cast("int"))
            .withColumn("run", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    sources = equal.groupBy("row_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return texts.select("row_key", "doc_id", "n_words").join(runs.join(sources, "row_key"), "row_key", "left").select(
        "row_key", "doc_id", "n_words", *[F.coalesce(c, _none(c)).alias(c) for c in EMPTY])


EMPTY = {"spans": "array<struct<start: int, end: int>>", "items": "array<string>"}


def _none(column: str) -> Column:
    return F.expr(f"cast(array() as {EMPTY[column]})")


def _equal_windows(docs: DataFrame, texts: DataFrame, items: DataFrame, size: int, span: int) -> DataFrame:
    """(row_key, start, end, item) of every window of `size` words that a document and an item share."""
    # Marks are stored before they are exploded: Spark would filter by copies of their long expression.
    whole = stored(with_marks(items.where((F.size("words") == size) if size < span else (F.size("words") >= span)), size), "decontamination")
    marks = stored(whole.select(F.explode("marks").alias("mark")).distinct(), "decontamination")
    # Eight bytes name a document here, so that the list stays short; one that is in it by chance has no equal window.
    hit = stored(texts.select(F.xxhash64("row_key").alias("row"), F.explode(f"marks_{size}").alias("mark")).join(marks, "mark", "left_semi")
                 .select("row").distinct(), "decontamination")
    rows = docs.select(_row_key().alias("row_key"), "text").withColumn("row", F.xxhash64("row_key"))
    rows = rows.join(hit, "row", "left_semi").dropDuplicates(["row_key"])
    rows = stored(with_marks(rows.select("row_key", _words().alias("words")), size), "decontamination")
    places = (rows.select("row_key", F.posexplode("marks").alias("start", "mark")).join(marks, "mark", "left_semi")
              .groupBy("row_key").agg(F.collect_list("start").alias("starts")))
    windows = rows.select("row_key", "words").join(places, "row_key").select("row_key", F.explode(F.transform(
        "starts", lambda i: F.struct(i.alias("start"), _window(i + 1, size).alias("window")))).alias("w")).select("row_key", "w.*")
    known = stored(whole.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - (size - 1)), lambda i: _window(i, size))).alias("window")).distinct(), "decontamination")
    return windows.join(known, "window").select("row_key", "start", (F.col("start") + size).alias("end"), "item")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """`docs` without the rows that share words with `benchmark`, all columns unchanged."""
    hit = shared_words(docs, benchmark, span).where("size(spans) > 0").select(F.col("row_key").alias("_row_key"))
    return docs.withColumn("_row_key", _row_key()).join(hit, "_row_key", "left_anti").select(*docs.columns)
