"""The operators of this package, each applied to its table in a folder of Parquet tables.

Every function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.llm import byte_bpe, decontamination, exact_copies, near_copies, packing, personal_data, phrases, repeated_passages, toxicity, url_rules
from candor.llm.url_rules import Rule
from candor.llm.vocabulary import tokenizer_file
from candor.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of four-word shingles and the smallest doc_id that
    links of similarity 0.8 or more lead to; kept marks the documents that no smaller one links."""
    groups = near_copies.near_copy_groups(_table(spark, data_dir, "documents"), words=4, similarity=0.8)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that also start in a document of smaller id: its
    length in bytes, how many bytes and runs went, and a digest of the rest."""
    cut = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all texts equal to it but for white space."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The crawl's rules: whole domains, and language sections that differ from them.
PAGE_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl's URL rules on every page."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data occurs in every document: counts by kind, a digest of the spans of the four
    base kinds, and all spans."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into byte-level tokens and decoded again, as digests."""
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    decimals = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(decimals, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document, or 4096-token piece of one, lies in the packed training sequences."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of four fifths of the ids; the
    others are held out to measure it."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document also stand in the benchmark, in runs of ten or as whole shorter
    items, and in which items."""
    shared = decontamination.shared_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return shared.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words whose parts belong together most, for each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
