"""Small tables, built here, against brute-force versions and exact round trips. All texts, addresses,
numbers and chat turns are made up for the tests."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from candor.llm import byte_bpe, chat, components, exact_copies, near_copies, packing, personal_data, repeated_passages, toxicity, url_rules
from candor.llm.components import connected_components
from candor.llm.text_arrays import span_hashes
from candor.llm.vocabulary import byte_ranks, tokenizer_file, word_tokenizer

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "su") for b in ("ren", "tal", "vo", "dü") for c in ("", "s", "na", "x")]


def _text(seed: int, words: int) -> str:
    pick = np.random.default_rng(seed)
    return " ".join(WORDS[k] for k in pick.integers(0, len(WORDS), words))


def _rows():
    base = _text(1, 120)
    return [
        (0, base), (1, base.replace(" ", "\n", 3)), (2, base + " end"), (3, base), (3, base), (4, None), (5, ""), (6, " \t"),
        (7, "one two"), (8, "One  two"), (9, _text(2, 3000)), (10, _text(3, 90) + " " + base[:200]), (11, "é" * 70), (12, "é" * 80),
        (None, "no id " + _text(4, 30)), (13, "a" * 9000), (14, "a" * 8999), (15, _text(2, 3000)[:9000]),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with the names that the operators use for themselves.
    frame = spark.createDataFrame(_rows(), "doc_id long, text string")
    from pyspark.sql import functions as F
    return frame.select("*", F.lit("x").alias("score"), F.lit(1).alias("kept"), F.lit(2).alias("row_key"), F.lit(3).alias("size"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_exact_copies_match_grouping_by_squeezed_text(docs, empty):
    groups = defaultdict(list)
    for n, (doc, text) in enumerate(_rows()):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, n, doc))
    expected = []
    for text, rows in groups.items():
        rows.sort()
        expected += [(r[4], rows[0][4], len(rows), k == 0, hashlib.sha256(text.encode()).hexdigest()) for k, r in enumerate(rows)]
    for size in (7, 4096):
        found = exact_copies.exact_copies(docs, block_chars=size).drop("row_key").collect()
        assert _sorted(found) == _sorted(expected)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.drop_exact_copies(empty).count() == 0


def _shingles(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_match_all_pairs(docs, empty):
    rows = _rows()
    sets = [_shingles(text, 4) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = [(rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows))]
    found = near_copies.near_copy_groups(docs, words=4).select("doc_id", "n_shingles", "component_id").collect()
    assert _sorted(found) == _sorted(expected)
    assert near_copies.drop_near_copies(docs, words=4).columns == docs.columns
    assert near_copies.drop_near_copies(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(50, 51), (60, 60)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 51: 50}


def test_a_chain_of_a_thousand_links_takes_few_steps(spark, monkeypatch):
    steps = []
    keep = components.stored
    monkeypatch.setattr(components, "stored", lambda table, *parts: steps.append(1) or keep(table, *parts))
    edges = spark.range(1, 1001).selectExpr("id as a", "id + 1 as b")
    found = components.connected_components(edges).collect()
    assert len(found) == 1001 and {r.label for r in found} == {1}
    assert len(steps) <= 14


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    # Chains of texts: neighbours are similar, ends are not, so a cell's first node isn't enough.
    words = _text(6, 260).split()
    words = [f"{w}{k}" for k, w in enumerate(words)]
    docs = spark.createDataFrame([(k, " ".join(words[4 * k : 4 * k + 60])) for k in range(40)], "doc_id long, text string")
    members = lambda: _sorted(near_copies.near_copy_groups(docs, words=4).drop("row_key").collect())
    whole = members()
    monkeypatch.setattr(near_copies, "CELL_NODES", 2)
    assert members() == whole and {r[2] for r in whole} == {0}


def test_sets_that_differ_in_few_shingles_may_be_similar():
    same, other = np.zeros(8, dtype=np.int64), np.zeros((64, 8), dtype=np.int64)
    other[:, 3] = 1 | (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)
    assert near_copies._possible(100, same, np.full(64, 100), other, 0.8).all()


def test_word_hashes_tell_patterned_words_apart():
    # Two words that hashes by powers of an odd number modulo 2**64 confuse.
    flips = [bin(k).count("1") % 2 for k in range(1024)]
    data = np.array([97 + f for f in flips] + [98 - f for f in flips] + [97] * 9, dtype=np.uint8)
    starts = np.array([0, 1024, 2048, 2048, 2049])
    ends = np.array([1024, 2048, 2057, 2056, 2057])
    hashes = span_hashes(data, starts, ends)
    assert len(set(hashes[:4].tolist())) == 4 and hashes[3] == hashes[4]


def test_repeated_strings_match_brute_force(docs, empty):
    last = (1 << 63) - 1
    rows = [(last if doc is None else doc, (text or "").encode(), doc) for doc, text in _rows()]
    first: dict[bytes, int] = {}
    for doc, data, _ in rows:
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(doc, first.get(data[k : k + 50], last))
    expected = []
    for doc, data, name in rows:
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < doc:
                gone[k : k + 50] = b"\1" * 50
        expected.append((name, sum(gone), bytes(c for c, g in zip(data, gone) if not g)))
    found = [(r.doc_id, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()]
    assert _sorted(found) == _sorted(expected)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_two_stage_sort_puts_equal_strings_together():
    pick = np.random.default_rng(5)
    rows = np.full((40, 80), 255, dtype=np.uint8)
    lengths = pick.integers(1, 28, 40)
    for row, length in zip(rows, lengths):
        row[: length + 49] = pick.integers(97, 99, length + 49)
    rows[1] = rows[0]
    lengths[1] = lengths[0]
    order = repeated_passages.sorted_suffixes(rows, lengths)
    order = [p for p in order.tolist() if p % 80 < lengths[p // 80]]
    strings = [rows[p // 80, p % 80 : p % 80 + 50].tobytes() for p in order]
    assert len(order) == lengths.sum() and strings == sorted(strings)


def test_tree_encoding_equals_encoding_in_one_go():
    encoding = byte_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [t or "" for _, t in _rows()] + ["it's  \n\n 12,5 \t end  ", "日本語のテキスト。" * 30, " " * 50, "x" * 50 + "\n" * 30 + "'s"]
    for text in texts:
        for part in (5, 16, 333):
            ids = byte_bpe.encode_text(encoding, text, part)
            assert ids.tolist() == encoding.encode_ordinary(text)
        assert byte_bpe.decode_ids(encoding, ids, 7).decode() == text


def test_word_ids_equal_the_tokenizers():
    import pyarrow as pa
    path = tokenizer_file("word_bpe_49k.json")
    texts = [t for _, t in _rows()] + ["Don't! 'S 12a3,b4 e\u0301 =\u0338 a<|endoftext|>b <|startoftext|> x||y", "naïve—“quotes”…", "\u3000wide\u00a0space"]
    whole = [word_tokenizer(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in packing.document_ids(pa.array(texts, pa.string()), path)] == whole


def test_packing_is_gapless_and_tight(spark, docs, empty):
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), limit=500)
    found = packing.pack_pieces(pieces, limit=500).collect()
    assert len(found) == pieces.count()
    sequences = defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 500
    assert len(sequences) <= sum(r.length for r in found) / 500 + 2
    assert packing.pack_pieces(packing.token_pieces(empty, tokenizer_file("word_bpe_49k.json"))).count() == 0


def test_packing_tasks_get_numbers_only(spark, docs):
    packed = packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))
    plan = packed._jdf.queryExecution().analyzed().toString().splitlines()
    tasks = [line for line in plan if "FlatMapGroupsInArrow" in line]
    assert tasks and not any("ids#" in line for line in tasks)


def test_packed_corpus_holds_the_ids(spark, docs):
    path = tokenizer_file("word_bpe_49k.json")
    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id in (0, 7, 9)"), "").orderBy("doc_id", "piece").collect()
    found = defaultdict(list)
    for r in packed:
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    texts = dict(_rows())
    assert found == {k: word_tokenizer(path).encode(texts[k], add_special_tokens=False).ids + [packing.END_ID] for k in (0, 7, 9)}


def test_two_shorter_pieces_replace_the_shortest():
    # Greedy takes 6 and 3; 2 + 2 fill the gap exactly.
    bins = packing.best_two_fit([6, 3, 2, 2], 10)
    assert sorted([6, 3, 2, 2][p] for p in bins[0]) == [2, 2, 6]


def test_url_rules():
    rules = [url_rules.Rule("net", "/", "block"), url_rules.Rule("example.net", "/en/", "allow"), url_rules.Rule("example.net", "/en/priv", "block")]
    trie = url_rules.build_trie(rules)
    judge = lambda host, path: (r := url_rules.match(trie, host, path)) and r.host + r.path
    assert judge("a.example.net", "/en/x") == "example.net/en/"
    assert judge("a.example.net", "/en/private/x") == "example.net/en/priv"
    assert judge("a.example.net", "/de/x") == "net/"
    assert judge("net", "") is None and judge("", "") is None and judge("anet", "/") is None


def test_url_parts(spark):
    urls = [(1, "HTTP://A.Net/x?y#z"), (2, None), (3, "no scheme"), (4, "a://b://c/"), (5, "x://Ä.net?/p")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, [url_rules.Rule("net", "/", "block")]).collect()}
    assert found == {1: ("a.net", "/x", "net/", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                     4: ("b:", "//c/", None, "allow"), 5: ("Ä.net", "", None, "allow")}


def test_personal_data_matches_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and personal_data._luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    pick = np.random.default_rng(8)
    texts = ["".join(pick.choice(list("a.@+-1 2(3)0é"), 60)) for _ in range(1500)]
    texts += ["4111 1111-1111 1111.", "a@b.c@d.ef", "1.2.3.4.5.6.7.8", "001.002.3.999", "+1 (017) 555-7713 +12"]
    for text in texts:
        expected = [(k, m.start(), m.end()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in patterns] == expected
    assert personal_data.redact("to a@b.cd or https://me:pw@host/") == "to <email> or https://<login>@host/"
    assert personal_data.redact("IBAN GB82 WEST 1234 5698 7654 32.") == "IBAN <iban>."


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<s\\>\\[/INST\\\\]é"), (None, 0, None, None),
             (2, 0, "assistant", ""), (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(frame, vocabulary), vocabulary).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for c, _, r, t in turns if c == 1))
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(turns[1][3]), sha(turns[1][3]))
    assert (found[2].n_turns, found[2].loss_sha256, found[None].turns_sha256) == (3, sha("xx"), sha("\n\n"))


def test_toxicity_on_held_out_rows(spark):
    rows = [(k, _text(k, 60) + (" grumblefitz" if k % 4 == 0 else "")) for k in range(240)] + [(999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {k for k, _ in rows if k % 4 or k == 999}
    one_kind = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.score(docs, one_kind).where("score >= 0.5").count() == 0


def test_near_copies_name_a_group_by_a_known_id(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (7, text), (9, text + " ")], "doc_id long, text string")
    found = near_copies.near_copy_groups(docs).collect()
    assert {(r.doc_id, r.component_id, r.stays) for r in found} == {(None, 7, False), (7, 7, True), (9, 7, False)}


def test_cut_between_toxic_and_clean_margins():
    assert toxicity.best_cut(np.array([-3.0, -1.0, 2.0, -5.0]), np.array([0, 1, 1, 0])) == -2.0
    assert toxicity.best_cut(np.array([-3.0, 1.0, 2.0, -5.0]), np.array([0, 1, 1, 0])) == 0.0
    assert toxicity.best_cut(np.array([-3.0, -1.0]), np.array([0, 0])) == 0.0
    assert toxicity.best_cut(np.zeros(0), np.zeros(0)) == 0.0
