"""Turn a table of documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder of Parquet tables) and returns what it
kept; all but the last return the columns of `docs`. `run` writes every step's result to the shared
folder and reads it again, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candor.llm import exact_copies, near_copies, packing, personal_data, toxicity
from candor.llm.vocabulary import tokenizer_file
from candor.sources.storage import stored
from candor.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what a classifier trained on the labelled documents rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word shingles."""
    return near_copies.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of 4096 tokens: every piece with its ids and
    its place."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
