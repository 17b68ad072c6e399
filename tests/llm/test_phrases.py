"""Collocations against plain counting. All texts are made up."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candor.llm import phrases


def _rows():
    pick = np.random.default_rng(5)
    words = [f"w{k}" for k in range(30)] + ["New", "york", "é", "a-b"]
    rows = []
    for lang in ("en", "de", None):
        for _ in range(60):
            text = " ".join(words[k] for k in (pick.pareto(0.7, 40).astype(int) % len(words)))
            rows.append((lang, text + " new  York\tcity, " + text[:40] + ". San\nJosé"))
    return rows + [("en", None), ("en", ""), (None, " \t"), ("fr", "one two one two"), ("en", "x y z " * 500), ("en", "x y z " * 500)]


def _expected(rows, min_count, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count.update((lang, tuple(words[k:k + size])) for k in range(len(words) - size + 1))
    longer = Counter()
    frequent = {k: a for k, a in count.items() if a >= min_count and len(k[1]) > 1}
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                longer[lang, words[k:k + size]] = max(longer[lang, words[k:k + size]], a)
    found = {}
    for (lang, words), a in frequent.items():
        if longer[lang, words] and 100 * longer[lang, words] >= 50 * a:
            continue
        cuts = [(count[lang, words[:k]], count[lang, words[k:]], k) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, k + 1, p.decode(), -a, l, r, total[lang], -s)
                  for lang, rows in found.items() for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top]))


@pytest.mark.parametrize("sample", [0.3, 0.0])
def test_collocations_match_plain_counting(spark, sample):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame(_rows(), "lang string, text string").select("*", F.lit(1).alias("phrase"), F.lit(2).alias("n"))
    found = phrases.collocations(docs.repartition(5), min_count=10, top=25, sample=sample).collect()
    expected = _expected(_rows(), 10, 25)
    assert len(expected) > 50
    assert sorted(tuple(r) for r in found) == expected


def _bit_table(*parts):
    table = np.zeros((1 << phrases.TABLE_BITS) // 8, dtype=np.uint8)
    for place in np.concatenate(phrases._bits(phrases.phrase_codes(pa.array(parts)))):
        table[place >> 3] |= 1 << (place & 7)
    return table


def test_a_phrase_found_by_chance_hides_no_longer_one():
    # The first pass didn't know "a", so it counted neither "a b" nor "a b c"; the bits of "a b" are set by chance.
    first = _bit_table("b", "c", "b c", "a b")
    found = phrases.count_phrases(pa.array(["a b c"] * 3), 3, first | _bit_table("a"), first)
    assert {p: int(n) for names, counts in found for p, n in zip(names.to_pylist(), counts)} == {"a b": 3, "a b c": 3}


def test_no_words_give_no_collocations(spark):
    docs = spark.createDataFrame([("en", None), ("en", " ,")], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
