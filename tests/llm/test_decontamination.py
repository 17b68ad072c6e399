"""Words shared with a benchmark against a search for every window. All texts are made up."""

import re

import numpy as np

from candor.llm import decontamination


def _text(seed, words, kinds=60):
    pick = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in pick.integers(0, kinds, words))


ITEMS = [("b", _text(1, 30)), ("a", _text(2, 12)), ("short", "Only Four  words é"), ("short", "one"), (None, _text(3, 15)), ("empty", " ,"), ("none", None),
         ("same", "a a a a a a a a a a a a"), ("b", _text(1, 30))]


def _docs():
    b = ITEMS[0][1].split()
    rows = [(0, _text(10, 300)), (1, " ".join(b[3:13])), (2, " ".join(b[3:12])), (3, "x " + ITEMS[1][1].upper().replace(" ", ", ") + " " + " ".join(b)),
            (4, None), (5, ""), (6, "the only four words é, here: one"), (7, "only four words e"), (8, "a " * 40), (9, "a " * 9),
            (10, _text(11, 20_000) + " " + " ".join(b[10:25])), (11, ITEMS[4][1]), (None, " ".join(b)), (1, " ".join(b[3:13])), (1, " ".join(b[3:13]))]
    return rows + [(20 + k, _text(k, 200, kinds=3)) for k in range(5)]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, span):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(span, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        out.append((doc, len(words), sorted(hit), sorted(found - {None})))
    return sorted(out, key=str)


def test_shared_words_match_a_search_for_every_window(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame(_docs(), "doc_id long, text string").select("*", F.lit(1).alias("words"), F.lit(2).alias("mark"))
    items = spark.createDataFrame(ITEMS, "item_id string, text string").select("*", F.lit(3).alias("doc_id"))
    for span in (10, 3):
        found = decontamination.shared_words(docs, items, span).collect()
        assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))
        flat = [(r.doc_id, r.n_words, [k for s in r.spans for k in range(s.start, s.end)], r["items"]) for r in found]
        assert sorted(flat, key=str) == _expected(_docs(), ITEMS, span)
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    assert clean == {doc for doc, _, hit, _ in _expected(_docs(), ITEMS, 10) if not hit}


def test_empty_tables_give_no_hits(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert [tuple(r)[1:] for r in decontamination.shared_words(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
    assert decontamination.shared_words(docs.limit(0), items).count() == 0
