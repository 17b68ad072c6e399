"""Allow and block rules for URLs, matched by a trie over reversed host labels and path segments.

A rule names a host and the beginning of a path. It fits the host and all its subdomains. Of the
rules that fit, the one with the most host labels wins, and among those the longest path; a rule
given twice takes the last verdict. URLs that no rule fits get the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.shipping import ship_package

MAX_RULES = 1_000_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


class _Node:
    __slots__ = ("below", "paths", "ends")

    def __init__(self) -> None:
        self.below: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: dict[str, Rule] = {}


def build_trie(rules: Iterable[Rule]) -> _Node:
    """Host labels from the right lead to a node; from there whole path segments lead on, and the
    last, possibly unfinished segment is kept at the node that it ends in."""
    root = _Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.below.setdefault(label, _Node())
        node.paths = node = node.paths or _Node()
        *whole, last = rule.path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, _Node())
        node.ends[last] = rule
    return root


def _in_path(node: _Node, path: str) -> Rule | None:
    best = None
    for segment in path.split("/"):
        if node.ends:
            beginnings = (segment[:n] for n in range(len(segment), -1, -1))
            best = next((node.ends[b] for b in beginnings if b in node.ends), best)
        node = node.below.get(segment)
        if node is None:
            break
    return best


def match(root: _Node, host: str, path: str) -> Rule | None:
    """The winning rule for a host and path, or None."""
    best, node = None, root
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        if node.paths is not None:
            best = _in_path(node.paths, path) or best
    return best


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add host, path, rule (host and path of the winning rule, else NULL) and verdict to `pages`.

    The host is what follows the first `://`, up to `/`, `?`, `#` or the end, with A to Z in lower
    case; the path goes on up to `?`, `#` or the end. Both are empty for a NULL url and one without
    `://`. Columns of `pages` with the four names are replaced, all others stay. The trie goes to
    every executor, so more than MAX_RULES rules are refused.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are sent to the executors")
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast([tuple(r) for r in rules])

    def judge(hosts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = build_trie(Rule(*r) for r in shared.value)
        for host, path in hosts:
            found = [match(trie, *pair) for pair in zip(host.to_pylist(), path.to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())], ["rule", "verdict"])

    judged = F.arrow_udf(judge, "rule string, verdict string")
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, lower.alias("host"), path.alias("path"))
    found = split.withColumn("_judged", judged("host", "path"))
    return found.select(*kept, "host", "path", "_judged.rule", "_judged.verdict")
