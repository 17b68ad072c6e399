"""Chat formatting at the level of tokens.

Roles and texts are encoded separately and reserved ids are spliced between them, so that no text
can produce a control token. A turn reads `[INST]role[/INST]text</s>`, and `<s>` opens a
conversation. Control strings that occur inside a role or text get a backslash before their last
bracket, one more than they had, so the written form can be read back exactly.

The loss mask covers the texts of assistant turns: +1 where such a text begins and -1 where it
ends, summed up along the tokens.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.byte_bpe import encode_text
from candor.llm.shipping import ship_package
from candor.llm.vocabulary import byte_ranks

#: Control strings; their ids follow the last id of the vocabulary, in this order.
CONTROLS = ("<s>", "[INST]", "[/INST]", "</s>")
OPEN, ROLE, TEXT, END = range(4)
TRAINED_ROLE = "assistant"
_CONTROL = re.compile(r"(</?s|\[/?INST)(\\*)([>\]])")
_ESCAPED = re.compile(r"(</?s|\[/?INST)\\(\\*)([>\]])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _format_batches(vocabulary: str):
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_ranks(vocabulary)
        control = [np.array([encoding.n_vocab + k], dtype=np.uint32) for k in range(len(CONTROLS))]
        before: object = control  # equals no conv_id
        for batch in batches:
            parts, trained, turns = [], [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                opening = [control[OPEN]] if conv != before else []
                before = conv
                turn = [*opening, control[ROLE], encode_text(encoding, escape(role or "")), control[TEXT],
                        encode_text(encoding, escape(text or "")), control[END]]
                trained += [False] * (len(turn) - 2) + [role == TRAINED_ROLE, False]
                parts += turn
                turns.append(len(turn))
            if not turns:
                continue
            ends = np.cumsum([len(p) for p in parts])
            starts = ends - [len(p) for p in parts]
            steps = np.zeros(int(ends[-1]) + 1, dtype=np.int32)
            np.add.at(steps, starts[trained], 1)
            np.add.at(steps, ends[trained], -1)
            mask = np.cumsum(steps[:-1]) > 0
            offsets = pa.array(np.r_[0, ends[np.cumsum(turns) - 1]].astype(np.int32))
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"), "turn": batch.column("turn"),
                "ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(np.int32))),
                "loss": pa.ListArray.from_arrays(offsets, pa.array(mask))})

    return form


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) by the rank file `vocabulary`.

    Returns one row for each turn: conv_id, turn, ids and loss, the mask for these ids. The rows of
    a conversation follow each other in one partition, in the order of turn, role and text; their
    ids in a row are its training sequence. So a conversation may be of any length: it is streamed,
    never held. A NULL role or text counts as empty, rows with a NULL conv_id form one conversation,
    repeated rows are turns of their own, and other columns are ignored.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    kind = dict(turns.dtypes)
    return (turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_format_batches(vocabulary),
                        f"conv_id {kind['conv_id']}, turn {kind['turn']}, ids array<int>, loss array<boolean>"))


class _Reader:
    """Reads one conversation back from its ids, a turn at a time."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self, conv) -> tuple:
        return conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _read_batches(vocabulary: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_ranks(vocabulary)
        size = encoding.n_vocab
        decode = lambda ids: encoding.decode_bytes(ids.tolist()).decode()
        schema = None
        current, reader = None, None
        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()),
                                ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            done = []
            for conv, ids, loss in zip(batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("loss")):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                if ids[0] == size + OPEN:
                    if reader:
                        done.append(reader.row(current))
                    current, reader = conv, _Reader()
                marks = np.flatnonzero(ids >= size)
                at = {int(ids[m]) - size: m for m in marks}
                role, text = decode(ids[at[ROLE] + 1 : at[TEXT]]), decode(ids[at[TEXT] + 1 : at[END]])
                reader.turns += 1
                reader.chars += len(role) + len(text) + sum(len(CONTROLS[k]) for k in at)
                reader.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(decode(ids[loss]))
                reader.loss_chars += len(trained)
                reader.loss.update(trained.encode())
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
        if reader:
            yield pa.record_batch([pa.array([c], t) for c, t in zip(reader.row(current), schema.types)], schema=schema)

    return read


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read the output of `format_conversations` back and summarise each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars (of the whole
    written form). `formatted` must keep the partitions and order it was returned in.
    """
    return formatted.mapInArrow(_read_batches(vocabulary), (
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"))
