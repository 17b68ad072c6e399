"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of word shingles. Two small collections of MinHash rows are computed, and
every pair of a row from the left and a row from the right collection forms one table key: 12
and 12 rows of 3 hashes give 144 keys from 72 hashes, where separate bands would need 864. Two
sets of similarity 0.8 share no key with a probability below 0.0004.

Documents that meet in a table are only candidates; links are confirmed on the full sets:

1. Documents with equal sets form one node, so exact copies cost nothing further.
2. In each table cell the smallest node is compared with the others (a star, not all pairs).
3. Nodes of one cell that are still in different groups afterwards are compared with each other. A
   large cell is dealt into blocks, and each pair of blocks is a piece of work of its own.
   Pairs whose sizes or shingle parities already rule out the similarity are left out, which
   loses none: the parity vectors of two sets differ in at most as many places as the sets do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.components import connected_components
from candor.llm.shipping import ship_package
from candor.llm.text_arrays import LOWER, mix, span_hashes, text_slices, word_spans
from candor.sources.storage import stored

SIDE_ROWS, ROW_HASHES = 12, 3
PARITY_WORDS = 8
_BLOCK = 4096
#: The most nodes of a cell that are compared with each other in one task, about 10 MB of rows.
CELL_NODES = 1 << 15


def _odd_numbers(seed: int, count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Letters A to Z count as lower case. A text
    of fewer than `words` words has its whole sequence as one shingle; one without words, none."""
    factors = _odd_numbers(1, words)
    for first, end, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, begin = word_spans(data, offsets)
        word = span_hashes(data, starts, ends)
        count = max(len(word) - words + 1, 0)
        shingle = np.zeros(count, dtype=np.uint64)
        for k in range(words):
            shingle += word[k : k + count] * factors[k]
        shingle = mix(shingle)
        for lo, hi in zip(begin[:-1], begin[1:]):
            if hi - lo >= words:
                yield np.unique(shingle[lo : hi - words + 1])
            elif hi > lo:
                yield mix((word[lo:hi] * factors[: hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
            else:
                yield shingle[:0]


def _digest(found: np.ndarray) -> tuple[int, int]:
    return tuple(int(x) for x in np.array([found.sum(dtype=np.uint64), mix(found ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)]).view(np.int64))


def _sketch_batches(words: int):
    multipliers = _odd_numbers(2, 2 * SIDE_ROWS * ROW_HASHES)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rows, parities = [], [], [], []
            for found in shingle_sets(batch.column("text"), words):
                least = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
                for at in range(0, len(found), _BLOCK):
                    np.minimum(least, (found[at : at + _BLOCK, None] * multipliers).min(axis=0), out=least)
                sizes.append(len(found))
                digests.append(_digest(found))
                rows.append(least)
                odd = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                parities.append(np.packbits(odd).view(np.int64))
            hashes = np.array(rows, dtype=np.uint64).reshape(len(rows), 2 * SIDE_ROWS, ROW_HASHES)
            row = np.broadcast_to(np.arange(2 * SIDE_ROWS, dtype=np.uint64), hashes.shape[:2])
            for k in range(ROW_HASHES):
                row = mix(row + hashes[:, :, k])
            low, high = np.array(digests, dtype=np.int64).reshape(-1, 2).T
            sides = row.view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                "size": pa.array(sizes, pa.int64()), "low": pa.array(low), "high": pa.array(high),
                "left": _lists(sides[:, :SIDE_ROWS]), "right": _lists(sides[:, SIDE_ROWS:]),
                "parity": _lists(np.array(parities, dtype=np.int64).reshape(-1, PARITY_WORDS)),
            })

    return sketches


def _lists(table: np.ndarray) -> pa.Array:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(table).ravel()))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by key and node: each node of a cell with the cell's first node."""
    key, hub = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([key, batch.column("key").to_numpy()])
        nodes = np.concatenate([hub, batch.column("node").to_numpy()])
        if not len(keys):
            continue
        opens = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        hubs = np.repeat(nodes[opens], np.diff(np.r_[opens, len(keys)]))
        key, hub = keys[-1:], hubs[-1:]
        others = hubs != nodes
        yield pa.record_batch({"key": pa.array(keys[others]), "hub": pa.array(hubs[others]), "node": pa.array(nodes[others])})


def _possible(size_a, parity_a, size_b, parity_b, similarity: float) -> np.ndarray:
    """Whether two sets can still be as similar, by their sizes and parities."""
    # NumPy counts the bits of a signed number's absolute value, so the words are read as unsigned.
    apart = np.bitwise_count((parity_a ^ parity_b).view(np.uint64)).sum(axis=-1)
    return apart * (1 + similarity) <= (1 - similarity) * (size_a + size_b) + 1e-9


def _rivals(similarity: float):
    """Over rows sorted by key and work: pairs of one cell whose groups differ and that may be similar. A
    row is compared with those whose block is its partner. A pair that meets in several cells is returned
    by the first of them only."""

    def pairs_of(keys, work, nodes, groups, sizes, blocks, partners, parities, left, right) -> Iterator[np.ndarray]:
        for i in range(len(nodes) - 1):
            rest = i + 1 + np.flatnonzero((groups[i + 1 :] != groups[i]) & (blocks[i + 1 :] == partners[i]))
            rest = rest[_possible(sizes[i], parities[i], sizes[rest], parities[rest], similarity)]
            first = left[i][(left[rest] == left[i]).argmax(axis=1)] ^ right[i][(right[rest] == right[i]).argmax(axis=1)]
            rest = rest[first == keys[i]]
            yield np.column_stack([np.minimum(nodes[i], nodes[rest]), np.maximum(nodes[i], nodes[rest])])

    def rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in chain(batches, [None]):
            if batch is not None:
                if not batch.num_rows:
                    continue
                rows = [batch.column(c).to_numpy() for c in ("key", "work", "node", "label", "size", "block", "partner")]
                rows += [batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("parity", "left", "right")]
                waiting = rows if waiting is None else [np.concatenate(x) for x in zip(waiting, rows)]
            if waiting is None or not len(waiting[0]):
                continue
            keys, work = waiting[:2]
            bounds = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (work[1:] != work[:-1]), batch is None])
            found = [p for lo, hi in zip(bounds[:-1], bounds[1:]) for p in pairs_of(*(x[lo:hi] for x in waiting))]
            waiting = [x[bounds[-1] :] for x in waiting]
            if found:
                pairs = np.unique(np.concatenate(found), axis=0)
                yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return rivals


def _set_batches(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
            yield pa.record_batch({"node": batch.column("node"), "shingles": pa.array(found, pa.binary())})

    return sets


def _confirm(similarity: float):
    percent = round(similarity * 100)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_confirm(similarity), "a long, b long"))


def row_key() -> Column:
    """Names a row by its doc_id and a hash of its text; never NULL."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def near_copy_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) that are linked by similar shingle sets.

    `similarity` is a Jaccard index in whole hundredths. Returns for each row doc_id, row_key
    (doc_id and a hash of the text, which tells rows of a repeated doc_id apart), n_shingles, component_id
    (the smallest doc_id of the group) and stays (true for one document of the group). A NULL text
    counts as empty; rows without words are linked with nothing and stay. Other columns of `docs`
    are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    rows = stored(texts.mapInArrow(_sketch_batches(words), (
        "doc_id long, row_key string, size long, low long, high long, "
        "left array<long>, right array<long>, parity array<long>")), "near_copies")
    same_set = ["size", "low", "high"]
    nodes = stored(
        rows.where("size > 0").groupBy(*same_set)
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key", "left", "right", "parity")).alias("first"))
        .select(*same_set, "first.*", F.monotonically_increasing_id().alias("node")), "near_copies")

    cells = (nodes.select("node", "right", F.explode("left").alias("l"))
             .select("node", "l", F.explode("right").alias("r"))
             .select(F.col("l").bitwiseXOR(F.col("r")).alias("key"), "node"))
    met = stored(cells.repartition("key").sortWithinPartitions("key", "node")
                 .mapInArrow(_stars, "key long, hub long, node long"), "near_copies")

    members = met.select("key", F.col("hub").alias("node")).distinct().unionByName(met.select("key", "node"))
    wanted = members.select("node").distinct().join(nodes.select("node", "row_key"), "node")
    sets = stored(texts.join(wanted, "row_key").select("node", "text").mapInArrow(_set_batches(words), "node long, shingles binary"), "near_copies")

    bounds = nodes.select("node", "size", "parity")
    apart = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    stars = (met.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
             .join(bounds.toDF("a", "size_a", "parity_a"), "a").join(bounds.toDF("b", "size_b", "parity_b"), "b")
             .where(apart * (1 + similarity) <= (F.col("size_a") + F.col("size_b")) * (1 - similarity) + 1e-9)
             .select("a", "b"))
    links = stored(_links(stars, sets, similarity), "near_copies")
    labels = connected_components(links)

    placed = members.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    split = (placed.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count(F.lit(1)).alias("n"))
             .where("x <> y").select("key", F.ceil(2 * F.col("n") / CELL_NODES).alias("blocks")))
    dealt = (placed.join(split, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("work", F.least("block", "partner") * F.col("blocks") + F.greatest("block", "partner")))
    rivals = (dealt.join(nodes.select("node", "size", "parity", "left", "right"), "node")
              .repartition("key", "work").sortWithinPartitions("key", "work")
              .mapInArrow(_rivals(similarity), "a long, b long"))
    more = stored(_links(rivals, sets, similarity), "near_copies")
    labels = connected_components(links.unionByName(more))

    grouped = nodes.join(labels, "node", "left").select(
        *same_set, "doc_id", "row_key", F.coalesce("label", "node").alias("label"))
    heads = grouped.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("head"))
    grouped = stored(grouped.join(heads, "label").select(*same_set, "head"), "near_copies")
    alone = F.col("head").isNull()
    return rows.select("doc_id", "row_key", *same_set).join(grouped, same_set, "left").select(
        "doc_id", "row_key", F.col("size").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        (alone | F.struct("doc_id", "row_key").eqNullSafe(F.struct("head.doc_id", "head.row_key"))).alias("stays"))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """`docs` with one document of each near-copy group, all columns unchanged. Rows that repeat
    both doc_id and text count as one document."""
    stay = near_copy_groups(docs, words, similarity).where("stays").select(F.col("row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", row_key())
    return keyed.join(stay, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)
