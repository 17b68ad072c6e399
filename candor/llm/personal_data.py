"""Find personal data by anchors: one Aho-Corasick pass over a text finds at-signs, plus signs,
digits, URL schemes and identifier cues, and a small parser for each expands the anchor to the
exact boundaries and validates what it found.

Kinds, in the order of the result:

- email: local part, at-sign and a domain of two or more labels
- ip: four numbers of at most 255, joined by dots
- card: 16 to 19 digits, single spaces or hyphens between them, with a valid Luhn checksum
- phone: a plus sign and 8 to 15 digits with the usual punctuation
- login: user name and password before the host of a URL
- iban: a bank account number after the cue IBAN, with a valid mod-97 checksum
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.shipping import ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_IBAN = re.compile(r"[ :]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), ("://", "login"), ("IBAN", "iban"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, kind)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of the personal data in `text`, by kind and start. Spans of one kind do
    not overlap; what a parser consumed is not searched again, valid or not."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= after["ip"]:
                if dotted := _DOTTED.match(text, last):
                    # Digits may be many; a part above 255 has more than three after its zeros.
                    parts = [part.lstrip("0") for part in dotted[0].split(".")]
                    take("ip", *dotted.span(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts))
                else:
                    after["ip"] = _DIGITS.match(text, last).end()
            if last >= after["card"]:
                grouped = _GROUPED.match(text, last)
                digits = grouped[0].replace(" ", "").replace("-", "")
                take("card", *grouped.span(), 16 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "email":
            start = last
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                take("email", start, domain.end())
        elif anchor == "phone":
            if phone := _PHONE.match(text, last):
                take("phone", *phone.span(), 8 <= sum(c.isdigit() for c in phone[0]) <= 15)
        elif anchor == "login":
            if login := _LOGIN.match(text, last + 1):
                take("login", *login.span())
        elif last >= after["iban"] and (account := _IBAN.match(text, last + 1)):
            take("iban", *account.span(1), _mod97(account[1].replace(" ", "")))
    return [span for kind in KINDS for span in spans[kind]]


def redact(text: str) -> str:
    """`text` with each span replaced by its kind in angle brackets; overlapping spans are replaced
    as one, by the kind of the first."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def _spans_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for column in texts:
        yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in column], kind)


def _redacted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        yield pa.array([t.as_py() and redact(t.as_py()) for t in column], pa.string())


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every whole text of `docs` (doc_id, text).

    Returns doc_id and spans: an array of kind, start and end (exclusive), in code points, ordered
    by kind and start. A NULL or empty text has no spans. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = F.arrow_udf(_spans_of, "array<struct<kind: string, start: bigint, end: bigint>>")
    return docs.select("doc_id", found("text").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in text replaced by its kind; NULL stays NULL. If there is a column
    n_chars, it gets the new length. All other columns and all rows stay."""
    ship_package(docs.sparkSession)
    changed = docs.withColumn("text", F.arrow_udf(_redacted, "string")("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return changed.select(*docs.columns)
