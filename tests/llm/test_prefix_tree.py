"""The prefix tree against a tree built turn by turn. All turns are made up."""

import hashlib

import numpy as np

from candor.llm import prefix_tree


def _turns():
    pick = np.random.default_rng(3)
    rows = [(c, t, "user" if t % 2 else "assistant", "abc"[pick.integers(0, 2 + (t > 2))] * (t + 1))
            for c in range(60) for t in range(pick.integers(1, 12))]
    rows += [(100, None, None, None), (100, 0, "user", "x"), (101, None, "", ""), (101, 5, "user", "x"), (101, 5, "user", "x")]
    return rows + [(102, t, "user", "long") for t in range(70)] + [(None, 0, "user", "no conversation")]


def _expected(turns, ids):
    talks = {c: [] for c in ids}
    for c, t, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                    sum(children(n) == 0 for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return sorted(out, key=str)


def test_prefix_tree_matches_a_tree_built_turn_by_turn(spark):
    from pyspark.sql import functions as F
    turns = spark.createDataFrame(_turns(), "conv_id long, turn long, role string, text string").select("*", F.lit(1).alias("depth"), F.lit(2).alias("name"))
    ids = [7, 200, 201]
    nodes, ends = prefix_tree.prefix_tree(turns.repartition(4), spark.createDataFrame([(k,) for k in ids], "conv_id long"))
    found = nodes.join(prefix_tree.joined_ids_sha256(ends, block=7), "node", "left").drop("node").collect()
    assert sorted((tuple(r) for r in found), key=str) == _expected(_turns(), ids)


def test_empty_table_has_no_nodes(spark):
    nodes, ends = prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0
