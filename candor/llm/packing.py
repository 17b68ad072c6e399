"""Pack tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit. If a gap is left, its
shortest piece gives way to two unpacked pieces that fill the gap more tightly.

Sequences are filled in groups of some thousand pieces, each in one task. A group can leave one
sequence half empty, so the result stays within a few hundredths of a percent of packing all at once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from candor.llm.shipping import ship_package
from candor.llm.text_arrays import span_hashes, text_slices, word_spans
from candor.llm.vocabulary import word_tokenizer
from candor.sources.storage import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 1 << 14
_SEQUENCES_BITS = 20

_LETTER, _DIGIT, _MARK = 1, 2, 3
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = _MARK
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[ord("|")] = 0  # special tokens end in it and must stay whole


class WordTokens:
    """The ids of words seen so far, so that each word is tokenised once. At most `limit` are kept, or
    those of one batch if it has more."""

    def __init__(self, path: str, limit: int = 300_000) -> None:
        self.tokenizer, self.limit = word_tokenizer(path), limit
        self._clear()

    def _clear(self) -> None:
        self.names = np.zeros(0, np.uint64)  # hashes of the words, sorted
        self.begin = self.size = np.zeros(0, np.int64)  # where the ids of each word lie in self.ids
        self.ids = np.zeros(0, np.uint32)

    def _known(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.names, words)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == words[known]
        return known

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        names = np.concatenate([self.names, words])
        order = np.argsort(names)
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum())])
        self.names = names[order]

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words data[start:end] in a row, and how many each word has."""
        seen = pa.array(span_hashes(data, starts, ends)).dictionary_encode()
        words, which = seen.dictionary.to_numpy(), seen.indices.to_numpy()
        if len(self.names) + len(words) > self.limit:
            self._clear()
        fresh = np.flatnonzero(~self._known(words))
        if len(fresh):
            sample = np.zeros(len(words), np.int64)
            sample[which] = np.arange(len(which))
            spans = zip(starts[sample[fresh]].tolist(), ends[sample[fresh]].tolist())
            whole = data.tobytes()
            self._learn(words[fresh], [whole[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.names, words)
        sizes = self.size[at][which]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.begin[at][which] - (ends - sizes), sizes) + np.arange(sizes.sum())], sizes


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _breaks(data: np.ndarray) -> np.ndarray:
    """Places inside words where the tokenizer always splits: after a letter before a mark, and on
    both sides of a digit. Only between ASCII characters, which no normalisation joins."""
    kind = _KIND[data]
    before, after = kind[:-1], kind[1:]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (before > 0) & (after > 0) & ((before == _DIGIT) | (after == _DIGIT) | ((before == _LETTER) & (after == _MARK)))
    return cut


def document_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text, without special tokens around it; equal to those of the tokenizer, which
    never merges across white space or the places of `_breaks`."""
    tokens = _word_tokens(path)
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets, _breaks(data))
        ids, sizes = tokens.look_up(data, starts, ends)
        bounds = np.r_[0, np.cumsum(sizes)][first]
        yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _piece_batches(path: str, limit: int):
    kinds = (("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, source = [], []

            def flush() -> pa.RecordBatch:
                columns = [batch.column("doc_id").take(pa.array(source, pa.int64()))]
                columns += [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), kinds)]
                return pa.record_batch(columns, names=["doc_id", *(name for name, _ in kinds)])

            size = 0
            for row, ids in enumerate(document_ids(batch.column("text"), path)):
                ids = np.append(ids, np.uint32(END_ID))
                for piece, start in enumerate(range(0, len(ids), limit)):
                    part = ids[start : start + limit]
                    rows.append((piece, start, len(part), part.astype("<u4").tobytes()))
                    source.append(row)
                size += len(ids)
                if size > 1 << 20:
                    yield flush()
                    rows, source, size = [], [], 0
            if rows:
                yield flush()

    return pieces


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every whole text of `docs` (doc_id, text), end it with id 1 and cut what is longer than
    `limit` tokens into pieces of that length; the last piece may be shorter.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ids (unsigned
    32-bit integers, little-endian). A NULL or empty text is the end id alone. Repeated rows each have
    their pieces, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _piece_batches(vocabulary, limit), "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: list[int], limit: int) -> list[list[int]]:
    """Bins of positions in `lengths`, each with a total of at most `limit`."""
    unpacked: dict[int, list[int]] = {}
    for position, length in enumerate(lengths):
        unpacked.setdefault(length, []).append(position)
    sizes = sorted(unpacked)

    def take(length: int) -> int:
        positions = unpacked[length]
        position = positions.pop()
        if not positions:
            del unpacked[length]
            sizes.remove(length)
        return position

    bins = []
    while sizes:
        held, gap = [], limit
        while k := bisect_right(sizes, gap):
            held.append(take(sizes[k - 1]))
            gap -= lengths[held[-1]]
        if gap and sizes:
            room = gap + lengths[held[-1]]
            one = np.array(sizes[: bisect_right(sizes, room)])
            at = np.searchsorted(one, room - one, side="right") - 1
            two = one[np.maximum(at, 0)]
            alone = (two == one) & (np.array([len(unpacked[s]) for s in one.tolist()]) < 2)
            total = np.where((at < 0) | alone, 0, one + two)
            best = int(total.argmax()) if len(total) else 0
            if len(total) and total[best] > lengths[held[-1]]:
                back = held.pop()
                held += [take(int(one[best])), take(int(two[best]))]
                length = lengths[back]
                if length not in unpacked:
                    unpacked[length] = []
                    sizes.insert(bisect_right(sizes, length), length)
                unpacked[length].append(back)
        bins.append(held)
    return bins


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place `pieces` (doc_id, piece, length of 1 to `limit`, any other columns) into as few sequences
    as best-two-fit finds. Adds sequence_id and offset, the place in the sequence, without gaps from 0.
    Pieces keep their columns and are never cut; an empty table gives an empty result."""
    ship_package(pieces.sparkSession)
    columns = pieces.columns
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing")
    groups = pieces.count() // GROUP_PIECES + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = table.column("group")[0].as_py() << _SEQUENCES_BITS
        for number, held in enumerate(best_two_fit(lengths, limit)):
            at = 0
            for position in held:
                sequence[position], offset[position] = first + number, at
                at += lengths[position]
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    # Only numbers go through the packing tasks; ids and texts, which can be large, are joined to them later.
    numbers = pieces.select([f.name for f in pieces.schema if isinstance(f.dataType, NumericType)])
    schema = ", ".join(f"`{name}` {kind}" for name, kind in numbers.dtypes) + ", sequence_id long, offset long"
    grouped = numbers.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = grouped.groupBy("group").applyInArrow(pack, schema)
    large = [c for c in pieces.columns if c not in numbers.columns]
    if large:
        packed = packed.join(pieces.select("_row", *large), "_row")
    return packed.select(*columns, "sequence_id", "offset")
