"""Documents that are equal but for white space, found by naming blocks with integers.

1. Texts without white space are cut into blocks of a fixed size. Blocks that occur more than once
   are sorted, and each gets an integer name. A text with any other block has no equal.
2. Adjacent pairs of names are named in the same way, again and again, until each document that is
   left has one name. Equal names mean equal texts: no hash is compared, so none can collide.

All steps are joins and aggregates of Spark's own functions. A block that very many documents share
is reduced before it is shuffled, and the joins on names can split its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.sources.storage import stored

BLOCK_CHARS = 4096
SPACE = r"[\x20\x09-\x0D]+"


def _names(rows: DataFrame, *key: str) -> DataFrame:
    """Integer names for the keys that occur more than once, in the order of a short hash and then of the
    keys. Ranges are split by the hash alone, so no block's text is sampled to the driver; keys with equal
    hashes lie in one range and still get names of their own."""
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.xxhash64(*key).alias("hash"), *key)
    in_order = repeated.repartitionByRange("hash").sortWithinPartitions("hash", *key)
    return stored(in_order.select(*key, F.monotonically_increasing_id().alias("name")), "exact_copies")


def _squeezed() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, "")


def _row_key() -> Column:
    """Names a row by its doc_id, length and digest; never NULL."""
    return F.concat_ws(":", F.sha2(_squeezed(), 256), F.length(F.coalesce("text", F.lit(""))).cast("string"), F.col("doc_id").cast("string"))


def _in_order(found: str, value: str) -> Column:
    """The collected values by their positions; NULL if one of them has no name."""
    ordered = F.transform(F.array_sort(F.collect_set(F.struct("at", value))), lambda x: x[value])
    return F.when(F.min(F.col(value).isNotNull()), ordered).alias(found)


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) whose texts are equal without white space.

    Of each group the row with the most code points stays, then the one with the smallest doc_id; a
    NULL doc_id comes last. Returns for each row row_key, doc_id, keep_id (doc_id of the row that
    stays), group_size, kept and text_sha256 (of the text without white space). A NULL text counts
    as empty, and empty texts are equal. Of rows that repeat both doc_id and text, one can stay.
    Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", _row_key().alias("row_key"), F.length(F.coalesce("text", F.lit(""))).alias("points"),
                        F.regexp_extract_all(_squeezed(), F.lit(f"(?s)^$|.{{1,{block_chars}}}"), F.lit(0)).alias("blocks"))
    names = _names(texts.select(F.explode("blocks").alias("block")), "block")
    placed = texts.select("doc_id", "row_key", "points", F.posexplode("blocks").alias("at", "block")).join(names, "block", "left")
    entries = stored(
        placed.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.first("points").alias("points"),
                                      F.sum((F.col("at") == 0).cast("long")).alias("copies"), _in_order("names", "name"))
        .withColumn("entry", F.monotonically_increasing_id()), "exact_copies")

    level, named = 0, []
    left = entries.where("names is not null").select("entry", "names")
    while True:
        named.append(left.where("size(names) = 1").select("entry", F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        left = left.where("size(names) > 1")
        if left.isEmpty():
            break
        pairs = left.select("entry", F.posexplode(F.expr(
            "transform(sequence(0, size(names) - 1, 2), i -> struct(names[i] as a, coalesce(get(names, i + 1), -1) as b))")).alias("at", "pair")
        ).select("entry", "at", "pair.a", "pair.b")
        names = _names(pairs, "a", "b")
        left = stored(pairs.join(names, ["a", "b"], "left").groupBy("entry").agg(_in_order("names", "name"))
                      .where("names is not null"), "exact_copies")
        level += 1
    identity = named[0]
    for more in named[1:]:
        identity = identity.unionByName(more)

    member = identity.join(entries.select("entry", "doc_id", "points", "copies"), "entry")
    groups = member.groupBy("level", "name").agg(
        F.sum("copies").alias("group_size"),
        F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("none"), "doc_id", "entry")).alias("first"))
    decided = member.select("entry", "level", "name").join(groups, ["level", "name"]).select("entry", "group_size", "first")
    rows = entries.join(decided, "entry", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    alone = F.col("first").isNull()
    return rows.select(
        "row_key", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        ((F.col("copy") == 1) & (alone | (F.col("first.entry") == F.col("entry")))).alias("kept"),
        F.substring_index("row_key", ":", 1).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """`docs` with the row that stays of each group of equal texts, all columns unchanged."""
    stay = exact_copies(docs).where("kept").select(F.col("row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", _row_key())
    return keyed.join(stay, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)
