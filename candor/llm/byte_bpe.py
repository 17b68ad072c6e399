"""Byte-level BPE over whole texts, as a reduction over a tree of parts.

A text is halved until its parts are short. Each part keeps the ids of its stable middle and the
raw text at both ends. Two neighbours join by encoding the window between their stable middles.
A middle begins and ends where a character that is no white space precedes white space: no match
of the split pattern crosses such a place, whatever text surrounds it, so tokens outside the window
cannot change. A part without such a place has no middle, and the window grows over it.

Decoding concatenates the bytes of the halves up the same kind of tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from candor.llm.shipping import ship_package
from candor.llm.vocabulary import byte_ranks

PART_CHARS = 1 << 10
_BATCH_CHARS = 1 << 21
_STABLE = re.compile(r"\S(?=[ \t\n])")


class Part(NamedTuple):
    """Text `head`, then the ids of a stable middle, then text `tail`. Without a middle, ids is
    None and all text is in head."""

    head: str
    ids: list[np.ndarray] | None
    tail: str


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=())


def _leaf(encoding: tiktoken.Encoding, text: str) -> Part:
    first = _STABLE.search(text)
    if first is None:
        return Part(text, None, "")
    last = next(i for i in range(len(text) - 1, 0, -1) if text[i] in " \t\n" and not text[i - 1].isspace())
    return Part(text[: first.end()], [_ids(encoding, text[first.end() : last])], text[last:])


def join(encoding: tiktoken.Encoding, left: Part, right: Part) -> Part:
    """The part for both texts in a row. Joining is associative; Part("", None, "") changes nothing."""
    if left.ids is None:
        return Part(left.head + right.head, right.ids, right.tail)
    if right.ids is None:
        return Part(left.head, left.ids, left.tail + right.head)
    return Part(left.head, left.ids + [_ids(encoding, left.tail + right.head)] + right.ids, right.tail)


def _reduce(encoding: tiktoken.Encoding, text: str, part_chars: int) -> Part:
    if len(text) <= part_chars:
        return _leaf(encoding, text)
    half = len(text) // 2
    return join(encoding, _reduce(encoding, text[:half], part_chars), _reduce(encoding, text[half:], part_chars))


def encode_text(encoding: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
    """The ids of `text`, equal to those of encoding it in one go."""
    whole = _reduce(encoding, text, part_chars)
    if whole.ids is None:
        return _ids(encoding, whole.head)
    return np.concatenate([_ids(encoding, whole.head), *whole.ids, _ids(encoding, whole.tail)])


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray, part_ids: int = PART_CHARS) -> bytes:
    if len(ids) <= part_ids:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_ids(encoding, ids[:half], part_ids) + decode_ids(encoding, ids[half:], part_ids)


def id_lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    flat = np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _encode_batches(vocabulary: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_ranks(vocabulary)
        for batch in batches:
            names, found, decoded, chars = [], [], [], 0
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found.append(encode_text(encoding, text))
                decoded.append(decode_ids(encoding, found[-1]))
                names.append(row)
                chars += len(text)
                if chars >= _BATCH_CHARS or row == batch.num_rows - 1:
                    yield pa.record_batch({
                        "doc_id": batch.column("doc_id").slice(names[0], len(names)),
                        "ids": id_lists(found), "decoded": pa.array(decoded, pa.binary())})
                    names, found, decoded, chars = [], [], [], 0

    return encode


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text of `docs` (doc_id, text) by the rank file `vocabulary`.

    Returns doc_id, ids and decoded: the bytes that the ids stand for, which equal the text in
    UTF-8. A NULL text counts as empty and has no ids. Other columns are ignored; repeated rows
    each keep their row.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _encode_batches(vocabulary), "doc_id long, ids array<int>, decoded binary")
