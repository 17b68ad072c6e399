"""The tree evaluator and TreeSHAP against hand-worked golden values and brute force."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from candor.models import forest
from candor.models.forest import Forest


def node(t, n, f=None, lv=None, rv=None, thr=None, na=False, l=None, r=None, val=None, cov=0.0, gain=None, incl=False):
    return dict(tree_id=t, node_id=n, left_id=l, right_id=r, feature=f, threshold=thr, left_inclusive=incl,
                left_levels=lv, right_levels=rv, na_left=na, value=val, cover=cov, gain=gain)


# A two-tree ensemble with both split kinds, both NULL directions, a feature repeated on a
# path, equal sibling labels and a level list longer than four.
TINY = [
    node(0, 0, "PAY_0", ["-2", "-1", "0", "1", "2"], ["3"], na=True, l=1, r=2, cov=100, gain=1.2),
    node(0, 1, "AMOUNT", thr=100000.5, na=False, l=3, r=4, cov=80, gain=0.2),
    node(0, 2, "AMOUNT", thr=250000.5, na=True, l=5, r=6, cov=20, gain=0.25),
    node(0, 3, val=-0.5, cov=20), node(0, 4, val=-1.5, cov=60), node(0, 5, val=2.0, cov=10), node(0, 6, val=1.0, cov=10),
    node(1, 0, "AMOUNT", thr=200000.5, na=True, l=1, r=2, cov=100, gain=0.06), node(1, 1, val=0.25, cov=40),
    node(1, 2, "AMOUNT", thr=400000.5, na=False, l=3, r=4, cov=60, gain=0.05),
    node(1, 3, val=0.0, cov=40), node(1, 4, val=-0.5, cov=20),
]
ROWS = {
    "PAY_0": pa.array([0, 3, None, 3, 2, 9], pa.int32()),
    "AMOUNT": pa.array([50000, 300000, None, 100000.5, 100000.5, 450000], pa.float64()),
}
MARGINS = [-0.25, 1.0, -1.25, 2.25, -1.25, -2.0]
PHI_PAY0 = [-0.525, 2.1, -0.625, 2.5, -0.625, -0.525]
PHI_AMOUNT = [0.975, -0.4, 0.075, 0.45, 0.075, -0.775]


def tiny():
    cf = Forest(TINY).compile(["PAY_0", "AMOUNT"], {"PAY_0": "categorical"})
    return cf, cf.encode(pa.RecordBatch.from_pydict(ROWS))


def test_margins_follow_the_routing_rule():
    cf, X = tiny()
    assert np.allclose(cf.margin(X), MARGINS)


def test_string_levels_route_like_int_codes():
    cf = Forest(TINY).compile(["PAY_0", "AMOUNT"], {"PAY_0": "categorical"})
    rows = dict(ROWS, PAY_0=pa.array(["0", "3", None, "3", "2", "9"]))
    assert np.allclose(cf.margin(cf.encode(pa.RecordBatch.from_pydict(rows))), MARGINS)


def test_contributions_match_golden_values_and_add_up():
    cf, X = tiny()
    phi = cf.contributions(X)
    assert cf.shap_tables().bias == pytest.approx(-0.7)
    assert np.allclose(phi[:, 0], PHI_PAY0)
    assert np.allclose(phi[:, 1], PHI_AMOUNT)
    assert np.allclose(phi.sum(axis=1) + cf.shap_tables().bias, cf.margin(X))


def test_perturbed_margins_equal_rescoring_edited_rows():
    cf, X = tiny()
    for level in ["0", "2", "3", "7"]:
        got = cf.perturbed_margins(X, [{"PAY_0": cf.encode_value("PAY_0", level)}])[:, 0]
        edited = dict(ROWS, PAY_0=pa.array([int(level)] * 6, pa.int32()))
        assert np.allclose(got, cf.margin(cf.encode(pa.RecordBatch.from_pydict(edited))))


def test_leaves_and_threshold_tie_goes_right():
    cf, X = tiny()
    leaves = cf.leaves(X)
    assert leaves[3].tolist() == [5, 1]  # PAY_0=3, AMOUNT at 100000.5 < 250000.5
    assert leaves[4].tolist() == [4, 1]  # PAY_0=2, AMOUNT exactly at 100000.5 goes right


def test_single_leaf_tree_is_a_constant():
    cf = Forest([node(0, 0, val=0.3, cov=10)]).compile(["x"])
    X = cf.encode(pa.RecordBatch.from_pydict({"x": pa.array([1.0, None])}))
    assert np.allclose(cf.margin(X), [0.3, 0.3])
    assert np.allclose(cf.contributions(X), 0.0)
    assert cf.shap_tables().bias == pytest.approx(0.3)


def _expected_value(tree, nid, x, known):
    n = tree[nid]
    if n["left_id"] is None:
        return Fraction(n["value"])
    if n["feature"] in known:
        v = x[n["feature"]]
        left = n["na_left"] if v is None else v < n["threshold"]
        return _expected_value(tree, n["left_id"] if left else n["right_id"], x, known)
    lc, rc = tree[n["left_id"]]["cover"], tree[n["right_id"]]["cover"]
    return (Fraction(lc) * _expected_value(tree, n["left_id"], x, known)
            + Fraction(rc) * _expected_value(tree, n["right_id"], x, known)) / Fraction(n["cover"])


def _brute_shapley(trees, feats, x):
    d = len(feats)
    phi = {f: Fraction(0) for f in feats}
    for tree in trees:
        for i in feats:
            others = [f for f in feats if f != i]
            for k in range(d):
                w = Fraction(math.factorial(k) * math.factorial(d - k - 1), math.factorial(d))
                for S in itertools.combinations(others, k):
                    phi[i] += w * (_expected_value(tree, 0, x, set(S) | {i}) - _expected_value(tree, 0, x, set(S)))
    return phi


def _random_tree(rng, tid, feats, depth):
    nodes, counter = [], [0]

    def grow(d, cover):
        nid = counter[0]
        counter[0] += 1
        if d == depth or cover < 2 or rng.random() < 0.2:
            nodes.append(node(tid, nid, val=round(rng.uniform(-2, 2), 3), cov=cover))
            return nid
        idx = len(nodes)
        nodes.append(None)
        lc = rng.randint(1, cover - 1)
        left = grow(d + 1, lc)
        right = grow(d + 1, cover - lc)
        nodes[idx] = node(tid, nid, rng.choice(feats), thr=rng.choice([0.5, 1.5, 2.5]), na=rng.random() < 0.5,
                          l=left, r=right, cov=cover, gain=1.0)
        return nid

    grow(0, 64)
    return nodes


def test_contributions_equal_brute_force_shapley_on_random_trees():
    rng = random.Random(7)
    feats = ["a", "b", "c", "d"]
    for trial in range(12):
        nodes = []
        for t in range(2):
            nodes += _random_tree(rng, t, feats, depth=4)
        forest = Forest(nodes)
        cf = forest.compile(feats)
        rows = [{f: rng.choice([None, 0.0, 1.0, 2.0, 3.0]) for f in feats} for _ in range(4)]
        X = cf.encode(pa.RecordBatch.from_pydict({f: pa.array([r[f] for r in rows], pa.float64()) for f in feats}))
        phi = cf.contributions(X)
        trees = [{n["node_id"]: n for n in nodes if n["tree_id"] == t} for t in range(2)]
        for r, x in enumerate(rows):
            exact = _brute_shapley(trees, feats, x)
            for j, f in enumerate(feats):
                assert phi[r, j] == pytest.approx(float(exact[f]), abs=1e-9), (trial, r, f)


def test_interactions_equal_brute_force_on_random_trees():
    rng = random.Random(11)
    feats = ["a", "b", "c", "d"]
    nodes = _random_tree(rng, 0, feats, depth=4) + _random_tree(rng, 1, feats, depth=3)
    cf = Forest(nodes).compile(feats)
    rows = [{f: rng.choice([None, 0.0, 1.0, 2.0, 3.0]) for f in feats} for _ in range(5)]
    found = cf.interactions(cf.encode(pa.RecordBatch.from_pydict({f: pa.array([r[f] for r in rows], pa.float64()) for f in feats})))
    trees = [{n["node_id"]: n for n in nodes if n["tree_id"] == t} for t in range(2)]
    for r, x in enumerate(rows):
        for q, (i, j) in enumerate(cf.feature_pairs):
            exact = Fraction(0)
            for k in range(3):
                for S in map(set, itertools.combinations([f for f in feats if f not in (i, j)], k)):
                    change = [sum(_expected_value(t, 0, x, S | more) for t in trees) for more in ({i, j}, {i}, {j}, set())]
                    weight = Fraction(math.factorial(k) * math.factorial(2 - k), math.factorial(3))
                    exact += weight * (change[0] - change[1] - change[2] + change[3])
            assert found[r, q] == pytest.approx(float(exact), abs=1e-9)


def test_interactions_of_a_constant_are_zero():
    cf = Forest([node(0, 0, val=0.3, cov=10)]).compile(["x", "y"])
    assert np.allclose(cf.interactions(cf.encode(pa.RecordBatch.from_pydict({"x": pa.array([1.0]), "y": pa.array([2.0])}))), 0.0)


def test_deep_trees_and_many_levels():
    """A chain of 40 splits over a few features, and a split on 70 levels."""
    rng = random.Random(3)
    feats = ["a", "b", "c"]
    nodes = []
    for d in range(40):
        nodes.append(node(0, 2 * d, feats[d % 3], thr=rng.choice([0.5, 1.5, 2.5]), na=d % 2 == 0, l=2 * d + 1, r=2 * d + 2, cov=2 ** 41 - d))
        nodes.append(node(0, 2 * d + 1, val=rng.uniform(-1, 1), cov=1))
        nodes[-2]["cover"] = 41 - d
    nodes.append(node(0, 80, val=1.0, cov=1))
    cf = Forest(nodes).compile(feats)
    rows = [{f: rng.choice([None, 0.0, 1.0, 2.0, 3.0]) for f in feats} for _ in range(6)]
    X = cf.encode(pa.RecordBatch.from_pydict({f: pa.array([r[f] for r in rows], pa.float64()) for f in feats}))
    phi, tree = cf.contributions(X), {n["node_id"]: n for n in nodes}
    assert np.allclose(phi.sum(axis=1) + cf.shap_tables().bias, cf.margin(X))
    for r, x in enumerate(rows):
        exact = _brute_shapley([tree], feats, x)
        assert phi[r] == pytest.approx([float(exact[f]) for f in feats], abs=1e-9)

    levels = [str(k) for k in range(70)]
    wide = Forest([node(0, 0, "c", levels[::2], levels[1::2], na=False, l=1, r=2, cov=2), node(0, 1, val=1.0, cov=1), node(0, 2, val=-1.0, cov=1)])
    cf = wide.compile(["c"], {"c": "categorical"})
    found = cf.margin(cf.encode(pa.RecordBatch.from_pydict({"c": pa.array([0, 1, 68, 69, 70, None])})))
    assert found.tolist() == [1, -1, 1, -1, -1, -1]


def test_equal_records_are_evaluated_once(monkeypatch):
    cf, X = tiny()
    seen = []
    monkeypatch.setattr(type(cf), "go_left", lambda self, rows, f=type(cf).go_left: (seen.append(len(rows)), f(self, rows))[1])
    assert np.allclose(cf.margin(np.repeat(X, 500, axis=0)), np.repeat(MARGINS, 500))
    assert np.allclose(cf.contributions(np.tile(X, (500, 1)))[:, 0], np.tile(PHI_PAY0, 500))
    assert sum(seen) == 2 * len(X)


def test_a_tree_that_loops_is_an_error():
    with pytest.raises(ValueError):
        Forest([node(0, 0, "x", thr=1.0, l=1, r=0, cov=2), node(0, 1, val=0.0, cov=1)]).compile(["x"])


def test_shares_are_worked_out_once_for_each_combination(monkeypatch):
    cf, _ = tiny()
    X = cf.encode(pa.RecordBatch.from_pydict({"PAY_0": pa.array([0, 3] * 2000, pa.int32()), "AMOUNT": pa.array(range(0, 480_000, 120), pa.float64())}))
    widths, integrate = [], forest._Paths._integrate
    monkeypatch.setattr(forest._Paths, "_integrate", lambda paths, met: widths.append(met.shape[2]) or integrate(paths, met))
    looked_up = cf.contributions(X)
    assert widths == [4]
    monkeypatch.setattr(forest, "_TABLE_FEATURES", 0)
    assert np.array_equal(cf.contributions(X), looked_up) and sum(widths) == 4 + len(X)
