"""Phrases whose words occur together more often than apart, found by Toivonen's sampling method.

1. A sample of the documents proposes phrases: those that occur at least `sample_count` times in it.
2. A pass over all documents counts every word, and every phrase whose two parts (all words but the last,
   all but the first) are proposed. These are the proposed phrases and their negative border.
3. A phrase of the border that proves frequent, or a frequent word that the sample missed, may have longer
   frequent phrases. Further passes count those, until a pass finds no new frequent part.

So every frequent phrase is counted exactly, whatever the sample holds. Tasks look known parts up in a bit
table of fixed size. A part that is found there by chance only makes a task count more phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.llm.shipping import ship_package
from candor.llm.text_arrays import LOWER, SPACES, mix, span_hashes, text_slices, word_spans
from candor.sources.storage import stored

TABLE_BITS = 26
_BUCKET = 1 << 15  # bits in one value of Spark's bitmap functions
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2000

#: Bytes after lower-casing A to Z, with every character that ends a piece of text replaced by a line feed.
_PIECES = LOWER.copy()
_PIECES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10


def _bits(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each code in the bit table."""
    codes = codes.astype(np.uint64)
    return (codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), (codes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _known(table: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    if table is None:
        return np.ones(len(codes), dtype=bool)
    found = np.ones(len(codes), dtype=bool)
    for place in _bits(codes):
        found &= (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found


def _dictionary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of each word, the distinct words and their codes."""
    ends_joined = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = np.ascontiguousarray(data[~SPACES[data]])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_joined.astype(np.int64)), pa.py_buffer(joined))
    found = words.dictionary_encode()
    numbers = found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    _, places, letters = found.dictionary.buffers()
    places = np.frombuffer(places, dtype=np.int64)[: len(found.dictionary) + 1]
    return numbers, found.dictionary, span_hashes(np.frombuffer(letters, dtype=np.uint8)[: places[-1]], places[:-1], places[1:])


def _longer(codes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of all words but the last, and of the last word."""
    return mix(codes * np.uint64(0x9E3779B97F4A7C15) + last)


def phrase_codes(phrases: pa.Array) -> np.ndarray:
    """The codes that `count_phrases` looks up for these phrases of at least one word."""
    out = []
    for _, _, data, offsets in text_slices(phrases, SLICE_BYTES):
        starts, ends, first = word_spans(data, offsets)
        word, size = span_hashes(data, starts, ends), np.diff(first)
        codes = word[first[:-1]]
        for k in range(1, int(size.max())):
            longer = np.flatnonzero(size > k)
            codes[longer] = _longer(codes[longer], word[first[longer] + k])
        out.append(codes)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def count_phrases(texts: pa.Array, max_words: int, known: np.ndarray | None = None,
                  counted: np.ndarray | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(phrases, counts) in `texts` of all phrases whose parts are in the bit table `known`, without those
    whose parts are all in `counted` too. The empty phrase stands for all words."""
    for _, _, data, offsets in text_slices(texts, SLICE_BYTES):
        data = _PIECES[data]
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        together = np.append(piece[1:] == piece[:-1], False)  # with the next word
        together[first[1:-1] - 1] = False
        word, names, codes = _dictionary(data, starts, ends)
        word_names, word_codes = names, codes
        if counted is None:
            yield pa.array([""], pa.large_string()), np.array([len(word)])
            yield names, np.bincount(word, minlength=len(names))
        # `part` numbers the phrase that starts at a word, -1 where no known phrase does.
        ok, old = _known(known, codes), _known(counted, codes) & (counted is not None)
        part = np.where(ok[word], word, -1)
        for size in range(2, max_words + 1):
            at = np.flatnonzero((part[:-1] >= 0) & (part[1:] >= 0) & together[: len(part) - 1])
            last = word[at + size - 1]
            pairs, where, counts = np.unique(part[at] * len(word_names) + last, return_inverse=True, return_counts=True)
            if not len(pairs):
                break
            left, right = pairs // len(word_names), pairs % len(word_names)
            first_at = np.zeros(len(pairs), dtype=np.int64)
            first_at[where[::-1]] = at[::-1]
            new = ~(old[left] & old[part[first_at + 1]])
            codes = _longer(codes[left], word_codes[right])
            names = pc.binary_join_element_wise(names.take(pa.array(left)), word_names.take(pa.array(right)), pa.scalar(" ", pa.large_string()))
            if new.any():
                yield names.filter(pa.array(new)), counts[new]
            if size == max_words:
                break
            # A new phrase was no part of others before, even where other phrases set its bits.
            ok, old = _known(known, codes), _known(counted, codes) & ~new
            here = np.full(len(part), -1, dtype=np.int64)
            here[at] = np.where(ok[where], where, -1)
            part = here


def _counts(docs: DataFrame, max_words: int, least: int, known=None, counted=None) -> DataFrame:
    """Phrases of `docs` (lang, text) that occur at least `least` times, stored."""
    context = docs.sparkSession.sparkContext
    tables = context.broadcast((known, counted))  # two tables of fixed size

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                langs, texts = batch.slice(start, SLICE_ROWS).columns
                for lang in pc.unique(langs).to_pylist():
                    for names, n in count_phrases(texts.filter(pc.equal(langs, lang)), max_words, *tables.value):
                        yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()).take(pa.array(np.zeros(len(names), np.int32))),
                                                          names.cast(pa.string()), pa.array(n.astype(np.int64))], ["lang", "phrase", "n"])
                pa.default_memory_pool().release_unused()

    found = docs.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1)
    return stored(found.where((F.col("n") >= least) | (F.col("phrase") == "")).withColumn("words", words), "phrases")


def _table(parts: DataFrame) -> np.ndarray:
    """The bit table of the phrases in `parts`. Spark sets the bits; the table has 8 MB whatever its input."""
    def places(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_bits(phrase_codes(batch.column(0)))))], ["place"])

    place = F.col("place")
    buckets = parts.select("phrase").mapInArrow(places, "place bigint").groupBy(F.floor(place / _BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(place % _BUCKET).alias("bits"))
    table = np.zeros((1 << TABLE_BITS) // 8, dtype=np.uint8)
    for row in buckets.collect():
        table[row.bucket * _BUCKET // 8: (row.bucket + 1) * _BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, sample: float = 0.1, sample_count: int = 2) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to `max_words` words that occurs at least `min_count`
    times in the texts of a language, with its exact count. A row without words counts all of them."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    parts = F.col("words").between(1, max_words - 1)
    known, counted = _table(_counts(docs.sample(sample, seed=1), max_words - 1, sample_count).where(parts)), None
    found = _counts(docs, max_words, min_count, known)
    out = found
    while max_words > 1:
        grown = known | _table(found.where(parts))
        if np.array_equal(grown, known):
            break
        known, counted = grown, known
        found = _counts(docs, max_words, min_count, known, counted)
        out = out.unionByName(found)
    return out.select("lang", "phrase", "words", "n")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, **sampling) -> DataFrame:
    """The `top` phrases of each language in `docs` (lang, text) by how much their parts belong together.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends; words end at spaces and tabs. A
    phrase that occurs a times is cut in two wherever it can be; with l and r occurrences of the two parts
    its score is the lowest 1000000 * a * a / (l * r), rounded down. A phrase is left out if a longer one
    that contains it occurs at least half as often. Returns lang, rank, phrase, a, l, r, n (all words of
    the language) and score. A NULL lang counts as `und` and a NULL text as empty; repeated documents count
    each time, and a table without words gives no rows.
    """
    known = stored(frequent_phrases(docs, max_words, min_count, **sampling), "phrases")
    count = known.select("lang", "phrase", "n")
    phrases = known.where("words > 1").withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(count.toDF("lang", "first", "l"), ["lang", "first"]).join(count.toDF("lang", "rest", "r"), ["lang", "rest"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), wide["l"] * wide["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    words = F.split("phrase", " ")
    inner = phrases.where("words > 2").select("lang", "a", words.alias("w"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("size") + 1), lambda i: F.array_join(F.slice("w", i, F.col("size")), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    # First the best of each of 64 parts of a language, then the best of those.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = known.where("words = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                           F.col("score").cast("long").alias("score"))
