"""Remove passages that also occur in an earlier document, by sorting suffixes.

Every 50-byte string is assigned to its least 24-byte hash, so equal strings always meet in the same
place, whatever surrounds them. A first pass over these hashes finds those that occur in more than
one text. Only the stretches around them, a few dozen bytes each, are sent out and sorted:

1. Suffixes that are smaller than their successors are sorted directly.
2. The others are induced by scanning the buckets of first bytes in order: the predecessor of each
   suffix scanned goes to the next free place of its own bucket.
3. Neighbours with a common prefix of 50 bytes or more hold the same string; all but those of the
   smallest doc_id are marked.

Texts that are equal as a whole are sorted once. Hashes only decide which strings are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.shipping import ship_package
from candor.llm.text_arrays import byte_slices, running_hashes
from candor.sources.storage import stored

LENGTH = 50
GRAM = 24
RUN = LENGTH - GRAM + 1
_WIDTH = RUN + LENGTH - 1
_HASH_BYTES = 6
_SORT_SEGMENTS = 1 << 15


def string_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each 50-byte string inside one text starts, and its least 24-byte hash (48 bits)."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = running_hashes(data, GRAM) >> np.uint64(64 - 8 * _HASH_BYTES)
    width = 1
    while width * 2 <= RUN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (RUN - width)], least[RUN - width :])
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    sizes = np.diff(offsets)
    full = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[: len(least)]))
    return starts, least[starts]


def _packed(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]).tobytes()


def _unpacked(parts: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, _HASH_BYTES)
    full = np.zeros((len(short), 8), dtype=np.uint8)
    full[:, :_HASH_BYTES] = short
    return full.view("<u8").ravel().astype(np.uint64)


def _bucket_slices(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that groups `hashes` by bucket, and (bucket, first, end) in it."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return order, [(b, lo, hi) for b, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])) if hi > lo]


def _hash_batches(buckets: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("text_key").to_numpy()
            for first, _, data, offsets in byte_slices(batch.column("text")):
                starts, keys = string_keys(data, offsets)
                doc = np.searchsorted(offsets, starts, side="right") - 1
                new = np.r_[True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])][: len(keys)]
                keys, doc = keys[new], doc[new]
                order, slices = _bucket_slices(keys, buckets)
                rows = []
                for bucket, lo, hi in slices:
                    at = order[lo:hi]
                    opens = np.flatnonzero(np.r_[True, np.diff(doc[at]) != 0])
                    rows.append((bucket, _packed(keys[at]), names[first + doc[at][opens]].tobytes(),
                                 np.diff(np.r_[opens, len(at)]).astype(np.int32).tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["bucket", "hashes", "texts", "counts"])

    return hashes


def _shared_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over all rows of some buckets: each hash of each text that another text has as well."""
    packed, texts, counts = [], [], []
    for batch in batches:
        for held, column in ((packed, "hashes"), (texts, "texts"), (counts, "counts")):
            held += batch.column(column).to_pylist()
    if not packed:
        return
    keys = _unpacked(packed)
    text = np.repeat(np.frombuffer(b"".join(texts), np.int64), np.frombuffer(b"".join(counts), np.int32))
    del packed
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], text[order]
    opens = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    mixed = np.minimum.reduceat(text, opens) != np.maximum.reduceat(text, opens)
    shared = np.repeat(mixed, np.diff(np.r_[opens, len(keys)]))
    keys, text = keys[shared], text[shared]
    order = np.lexsort((text, keys))
    keys, text = keys[order], text[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]  # copies of a text count once
    yield pa.record_batch({"text_key": pa.array(text[new]), "hash": pa.array(keys[new].view(np.int64))})


def _segment_batches(buckets: int):
    """Cut the stretches around shared hashes out of each text, packed by bucket."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.column_stack([batch.column(c).to_numpy() for c in ("place", "text_key", "check_key")])
            for first, end, data, offsets in byte_slices(batch.column("text")):
                starts, keys = string_keys(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                wanted = np.zeros(len(keys), dtype=bool)
                for row in range(end - first):
                    lo, hi = bounds[row], bounds[row + 1]
                    wanted[lo:hi] = np.isin(keys[lo:hi], batch.column("hashes")[first + row].values.to_numpy().view(np.uint64))
                starts, keys = starts[wanted], keys[wanted]
                if not len(starts):
                    continue
                doc = np.searchsorted(offsets, starts, side="right") - 1
                new = np.r_[True, (np.diff(starts) != 1) | (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])]
                run = np.flatnonzero(new)
                within = np.arange(len(starts)) - np.repeat(run, np.diff(np.r_[run, len(starts)]))
                run = np.flatnonzero(within % RUN == 0)
                length = np.diff(np.r_[run, len(starts)])
                starts, keys, doc = starts[run], keys[run], doc[run]
                order, slices = _bucket_slices(keys, buckets)
                rows = []
                for bucket, lo, hi in slices:
                    at = order[lo:hi]
                    size = length[at] + LENGTH - 1
                    places = np.repeat(starts[at] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
                    opens = np.flatnonzero(np.r_[True, np.diff(doc[at]) != 0])
                    rows.append((bucket, _packed(keys[at]), ids[first + doc[at][opens]].tobytes(),
                                 np.diff(np.r_[opens, len(at)]).astype(np.int32).tobytes(),
                                 (starts[at] - offsets[doc[at]]).tobytes(), length[at].astype(np.uint8).tobytes(), data[places].tobytes()))
                kinds = (pa.int32(), *[pa.binary()] * 6)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["bucket", "hashes", "docs", "counts", "starts", "lengths", "bytes"])

    return segments


def sorted_suffixes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort the suffixes of many short strings by their first 50 bytes, in two stages.

    `rows` holds one string a row, filled up with the byte 255, which UTF-8 never uses; the first
    `lengths` places of each row are to be sorted. Returns flat places (row * width + column),
    equal strings next to each other. Some places after the wanted ones may be among them.
    """
    count, width = rows.shape
    column = np.arange(width)
    follow = np.full_like(rows, 255)
    follow[:, :-1] = rows[:, 1:]
    # A suffix is smaller than its successor if its next different byte is larger.
    differs = rows != follow
    differs[:, -1] = True
    nearest = np.minimum.accumulate(np.where(differs, column, width)[:, ::-1], axis=1)[:, ::-1]
    ahead = np.take_along_axis(follow, nearest, axis=1)
    smaller = (rows < ahead) | (rows == 255) | (ahead == 255)
    # The wanted places, and those after them up to the first that is sorted directly.
    stop = np.where(smaller & (column >= lengths[:, None] - 1), column, width).min(axis=1)
    taken = column <= stop[:, None]

    flat = np.full(rows.size + LENGTH + 6, 255, dtype=np.uint8)
    flat[: rows.size] = rows.ravel()
    direct = np.flatnonzero((smaller & taken).ravel())
    span = np.lib.stride_tricks.sliding_window_view(flat, 56)[direct]
    inside = width - direct % width
    if (inside < 56).any():
        span = np.where(np.arange(56) < inside[:, None], span, np.uint8(255))
    words = np.ascontiguousarray(span).view(">u8").astype(np.uint64)
    direct = direct[np.lexsort(words.T[::-1])]

    first = flat[: rows.size]
    induced = (~smaller & taken).ravel()
    bounds = np.searchsorted(first[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for byte in range(256):
        bucket = waiting[byte]
        grown = bucket[-1:] and [np.concatenate(bucket)]
        while grown and len(grown[-1]):
            before = grown[-1][grown[-1] % width > 0] - 1
            grown.append(before[induced[before] & (first[before] == byte)])
        scanned = np.concatenate([*grown, direct[bounds[byte] : bounds[byte + 1]]])
        if not len(scanned):
            continue
        done.append(scanned)
        before = scanned[scanned % width > 0] - 1
        before = before[induced[before] & (first[before] > byte)]
        order = np.argsort(first[before], kind="stable")
        before = before[order]
        cuts = np.flatnonzero(np.diff(first[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[first[part[0]]].append(part)
    return np.concatenate(done) if done else np.zeros(0, np.int64)


def repeated_starts(rows: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Flat places whose 50-byte string also starts in a row with a smaller value in `places`."""
    width = rows.shape[1]
    order = sorted_suffixes(rows, lengths)
    order = order[order % width < lengths[order // width]]
    if not len(order):
        return order
    strings = np.lib.stride_tricks.sliding_window_view(rows.ravel(), LENGTH)[order]
    opens = np.flatnonzero(np.r_[True, (strings[1:] != strings[:-1]).any(axis=1)])
    place = places[order // width]
    least = np.repeat(np.minimum.reduceat(place, opens), np.diff(np.r_[opens, len(order)]))
    return np.sort(order[place > least])


def _mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {c: [] for c in ("hashes", "docs", "counts", "starts", "lengths", "bytes")}
    for batch in batches:
        for column, parts in held.items():
            parts += batch.column(column).to_pylist()
    if not held["hashes"]:
        return
    keys = _unpacked(held["hashes"])
    array = lambda column, kind: np.frombuffer(b"".join(held.pop(column)), dtype=kind)
    docs = np.repeat(array("docs", np.int64).reshape(-1, 3), array("counts", np.int32), axis=0)
    starts, lengths, data = array("starts", np.int64), array("lengths", np.uint8).astype(np.int64), array("bytes", np.uint8)
    sizes = lengths + LENGTH - 1
    ends = np.cumsum(sizes)
    order = np.argsort(keys, kind="stable")
    opens = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0, True])
    lo = 0
    while lo < len(order):
        hi = int(opens[min(np.searchsorted(opens, lo + _SORT_SEGMENTS), len(opens) - 1)])
        at = order[lo:hi]
        lo = hi
        rows = np.full((len(at), _WIDTH), 255, dtype=np.uint8)
        filled = np.arange(_WIDTH) < sizes[at][:, None]
        rows[filled] = data[np.repeat(ends[at] - sizes[at] - np.r_[0, np.cumsum(sizes[at])[:-1]], sizes[at]) + np.arange(sizes[at].sum())]
        found = repeated_starts(rows, lengths[at], docs[at, 0])
        if not len(found):
            continue
        new = np.flatnonzero(np.r_[True, np.diff(found) != 1] | (found % _WIDTH == 0))
        last = found[np.r_[new[1:], len(found)] - 1]
        segment = at[found[new] // _WIDTH]
        begin = starts[segment] + found[new] % _WIDTH
        yield pa.record_batch({
            "text_key": pa.array(docs[segment, 1]), "check_key": pa.array(docs[segment, 2]),
            "start": pa.array(begin), "end": pa.array(begin + (last - found[new]) + LENGTH)})


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the marked stretches of each text and cut them out."""
    for batch in batches:
        texts = batch.column("text")
        spans, kept = [], []
        for text, copy, marks in zip(texts, batch.column("copy").to_pylist(), batch.column("marks")):
            data = text.as_buffer()
            data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
            steps = np.zeros(len(data) + 1, dtype=np.int32)
            if copy and len(data) >= LENGTH:
                steps[0] = 1
            elif marks.is_valid:
                np.add.at(steps, marks.values.field("start").to_numpy(), 1)
                np.add.at(steps, marks.values.field("end").to_numpy(), -1)
            gone = np.cumsum(steps[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            kept.append(data[~gone].tobytes() if len(edges) else data.tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "removed": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text of `docs` (doc_id, text) every byte covered by a 50-byte string that also
    starts in a text with a smaller doc_id.

    Texts count as UTF-8 bytes; strings are judged on the input, not on what is left. Returns for each
    row doc_id, removed (start and end of each maximal removed run, in bytes) and kept (the other
    bytes). A NULL text counts as empty; texts under 50 bytes stay whole. A NULL doc_id counts as the
    largest. Rows of one doc_id never remove each other's bytes, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"), F.xxhash64(text).alias("text_key"),
                        F.xxhash64(F.lit(1), text).alias("check_key"), text.cast("binary").alias("text"))
    same = ["text_key", "check_key"]
    earliest = stored(texts.groupBy(*same).agg(F.min("place").alias("earliest")), "repeats")
    hashes = texts.select("text_key", "text").mapInArrow(_hash_batches(buckets), "bucket int, hashes binary, texts binary, counts binary")
    shared = (hashes.repartition(buckets, "bucket").mapInArrow(_shared_hashes, "text_key long, hash long")
              .groupBy("text_key").agg(F.collect_list("hash").alias("hashes")))
    shared = stored(earliest.join(shared, "text_key").select(*same, "earliest", "hashes"), "repeats")
    segments = (texts.join(shared, same).where("place <= earliest")
                .select("place", *same, "text", "hashes")
                .mapInArrow(_segment_batches(buckets), (
                    "bucket int, hashes binary, docs binary, counts binary, starts binary, lengths binary, bytes binary")))
    marks = stored(segments.repartition(buckets, "bucket").mapInArrow(
        _mark_repeats, "text_key long, check_key long, start long, end long")
        .groupBy(*same).agg(F.collect_list(F.struct("start", "end")).alias("marks")), "repeats")
    judged = earliest.join(marks, same, "left")
    return (texts.join(judged, same).select("doc_id", "text", (F.col("place") > F.col("earliest")).alias("copy"), "marks")
            .mapInArrow(_cut_batches, "doc_id long, removed array<struct<start: bigint, end: bigint>>, kept binary"))
