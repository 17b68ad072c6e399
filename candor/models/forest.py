"""A tree ensemble held as a node table, and its vectorised evaluator.

The node table (`candor.schema.NODE_SCHEMA`) is the one model format of the library: fitted
MLlib models are exported to it, given models are read from it, and scoring, curves,
segments and Shapley contributions all read it. It is model-sized (trees times nodes), so it
is collected once to the driver, checked against a size limit, compiled into NumPy arrays and
shipped inside the task closure. Rows never leave Spark's executors: the evaluator runs on
Arrow batches inside `mapInArrow`.

Routing rule, for every tree from node 0: at a numeric split a NULL goes the `na_left` way,
otherwise left when `x < threshold` (or `x <= threshold` when `left_inclusive`). At a
categorical split the level is the decimal text of the code: left if in `left_levels`, right
if in `right_levels`, else (NULL or unseen) the `na_left` way. The margin is the sum of the
leaf values reached.

Shapley contributions use path-dependent TreeSHAP (Lundberg, Erion and Lee 2018): for a leaf
with value v whose path tests the distinct features U, let z_j be the product of the child-to-parent
cover ratios at the splits on j and o_j be 1 when the row meets every path condition on j. The leaf adds
v * prod(z) to the bias and, to feature i, v * (o_i - z_i) times the integral over t from 0 to 1 of the
product over the other features of (1 - t) * z_j + t * o_j. That is a polynomial in t, so a few
Gauss-Legendre points give it exactly, and the cost grows with the square of the features on a path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, wraps
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_MODEL_NODES = 2_000_000
_CHUNK_CELLS = 1 << 21  # rows * trees * nodes evaluated at once, to bound task memory
_TABLE_FEATURES = 6  # features on a path up to which its shares are looked up


@dataclass(frozen=True)
class Node:
    tree_id: int
    node_id: int
    left_id: int | None
    right_id: int | None
    feature: str | None
    threshold: float | None
    left_inclusive: bool
    left_levels: tuple
    right_levels: tuple
    na_left: bool
    value: float | None
    cover: float
    gain: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left_id is None or self.right_id is None

    @property
    def is_categorical(self) -> bool:
        return not self.is_leaf and self.threshold is None


def _as_node(r) -> Node:
    d = r.asDict() if hasattr(r, "asDict") else dict(r)
    left = d.get("left_id")
    return Node(
        tree_id=int(d["tree_id"]),
        node_id=int(d["node_id"]),
        left_id=None if left is None else int(left),
        right_id=None if d.get("right_id") is None else int(d["right_id"]),
        feature=d.get("feature"),
        threshold=d.get("threshold"),
        left_inclusive=bool(d.get("left_inclusive") or False),
        left_levels=tuple(d.get("left_levels") or ()),
        right_levels=tuple(d.get("right_levels") or ()),
        na_left=bool(d.get("na_left") or False),
        value=d.get("value"),
        cover=float(d["cover"]) if d.get("cover") is not None else 0.0,
        gain=d.get("gain"),
    )


class Forest:
    """The trees of a node table, by tree id and node id."""

    def __init__(self, nodes):
        self.trees: dict[int, dict[int, Node]] = {}
        for n in nodes:
            n = n if isinstance(n, Node) else _as_node(n)
            self.trees.setdefault(n.tree_id, {})[n.node_id] = n
        self.tree_ids = sorted(self.trees)
        for tid in self.tree_ids:
            tree = self.trees[tid]
            if 0 not in tree:
                raise ValueError(f"tree {tid} has no root node 0")
            for nid, n in list(tree.items()):
                if not n.is_leaf and (n.left_id not in tree or n.right_id not in tree):
                    tree[nid] = Node(**{**n.__dict__, "left_id": None, "right_id": None})
        kinds: dict[str, str] = {}
        for n in self.nodes():
            if n.is_leaf or n.feature is None:
                continue
            if n.threshold is not None:
                kinds[n.feature] = "numeric"
            elif n.left_levels or n.right_levels:
                kinds.setdefault(n.feature, "categorical")
        self.kinds = kinds

    @classmethod
    def from_dataframe(cls, nodes_df, max_nodes: int = MAX_MODEL_NODES) -> "Forest":
        """Collect a node table; it must be model-sized."""
        rows = nodes_df.limit(max_nodes + 1).collect()
        if len(rows) > max_nodes:
            raise ValueError(f"node table has more than {max_nodes} rows; not a model-sized table")
        return cls(rows)

    def nodes(self):
        for tid in self.tree_ids:
            yield from self.trees[tid].values()

    @property
    def used_features(self) -> list[str]:
        return sorted({n.feature for n in self.nodes() if not n.is_leaf and n.feature is not None})

    def walk(self, tree_id: int):
        """Nodes of a tree depth first, left before right, with parent id and depth."""
        tree = self.trees[tree_id]
        stack, seen = [(0, None, 0, None)], set()
        while stack:
            nid, parent, depth, side = stack.pop()
            if nid in seen:
                raise ValueError(f"tree {tree_id} reaches node {nid} twice")
            seen.add(nid)
            n = tree[nid]
            yield n, parent, depth, side
            if not n.is_leaf:
                stack.append((n.right_id, nid, depth + 1, "R"))
                stack.append((n.left_id, nid, depth + 1, "L"))

    def compile(self, features, kinds: dict | None = None) -> "CompiledForest":
        """Arrays for the evaluator. `features` names the input columns, in output order;
        every split feature must be among them."""
        return CompiledForest(self, list(features), kinds or {})


def _level_code_tables(forest: Forest, features: list[str]):
    """Per categorical feature: the sorted level texts used by any split."""
    vocab: dict[str, list[str]] = {}
    for n in forest.nodes():
        if n.is_categorical:
            vocab.setdefault(n.feature, set()).update(n.left_levels, n.right_levels)
    return {f: sorted(v) for f, v in vocab.items()}


def _canonical_int(text: str):
    try:
        v = int(text)
    except (TypeError, ValueError):
        return None
    return v if str(v) == text else None


def _once_per_record(evaluate):
    """Evaluate equal records once: a few accounts often send most of a batch."""

    @wraps(evaluate)
    def run(self, X, *args):
        records = np.ascontiguousarray(X).view(np.dtype((np.void, X.itemsize * X.shape[1]))).ravel()
        _, first, which = np.unique(records, return_index=True, return_inverse=True)
        return evaluate(self, X[first], *args)[which]

    return run


class CompiledForest:
    """NumPy arrays of a forest, padded to (trees, nodes) and evaluated batch by batch."""

    def __init__(self, forest: Forest, features: list[str], kinds: dict):
        missing = [f for f in forest.used_features if f not in features]
        self.nan_col = len(features)  # an always-NULL input for splits that name no feature
        if missing:
            raise ValueError(f"split features not among the input columns: {missing}")
        self.features = features
        self.fidx = {f: i for i, f in enumerate(features)}
        self.kinds = {f: kinds.get(f, forest.kinds.get(f, "numeric")) for f in features}
        self.vocab = _level_code_tables(forest, features)
        self.tree_ids = list(forest.tree_ids)
        T = len(self.tree_ids)
        slots = [sorted(forest.trees[t]) for t in self.tree_ids]
        M = max(len(s) for s in slots) if slots else 1
        V = max([len(v) for v in self.vocab.values()] + [1])
        self.T, self.M, self.V = T, M, V
        slot_of = [{nid: i for i, nid in enumerate(s)} for s in slots]
        self.node_ids = np.full((T, M), -1, dtype=np.int64)
        feat = np.full(T * M, -1, dtype=np.int64)
        self.left, self.right = np.tile(np.arange(M), (T, 1)), np.tile(np.arange(M), (T, 1))
        self.value, self.cover = np.zeros((T, M)), np.zeros((T, M))
        numeric, levels = [], []  # (node, feature, threshold, inclusive, NULL left), (node, feature, left by level code)
        steps: list[list] = []  # by depth: (child, parent, whether the child is the left one)
        leaves = []
        for ti, tid in enumerate(self.tree_ids):
            self.node_ids[ti, : len(slots[ti])] = slots[ti]
            for n, parent, depth, side in forest.walk(tid):
                s = slot_of[ti][n.node_id]
                at = ti * M + s
                self.cover[ti, s] = n.cover
                if parent is not None:
                    steps.extend([] for _ in range(depth - len(steps)))
                    steps[depth - 1].append((at, ti * M + slot_of[ti][parent], side == "L"))
                if n.is_leaf:
                    self.value[ti, s] = 0.0 if n.value is None else float(n.value)
                    leaves.append(at)
                    continue
                feat[at] = self.nan_col if n.feature is None else self.fidx[n.feature]
                self.left[ti, s], self.right[ti, s] = slot_of[ti][n.left_id], slot_of[ti][n.right_id]
                if n.feature is None:
                    numeric.append((at, self.nan_col, 0.0, False, n.na_left))
                elif n.is_categorical:
                    goes_left = np.full(V + 1, n.na_left)  # the last code stands for NULL and unseen levels
                    if self.kinds.get(n.feature) == "categorical":
                        codes = {lv: i for i, lv in enumerate(self.vocab[n.feature])}
                        goes_left[[codes[lv] for lv in n.right_levels]] = False
                        goes_left[[codes[lv] for lv in n.left_levels]] = True
                    levels.append((at, self.fidx[n.feature], goes_left))
                else:
                    numeric.append((at, self.fidx[n.feature], float(n.threshold), n.left_inclusive, n.na_left))
        self.depth = len(steps)
        self.steps = [tuple(np.array(column) for column in zip(*level)) for level in steps]
        self.feat, self.leaf_slots = feat, np.array(leaves, dtype=np.int64)
        self.num_idx, self.num_feat = (np.array([n[k] for n in numeric], dtype=np.int64) for k in (0, 1))
        self.num_thr = np.array([n[2] for n in numeric], dtype=float)
        self.num_incl, self.num_nal = (np.array([n[k] for n in numeric], dtype=bool) for k in (3, 4))
        self.cat_idx, self.cat_feat = (np.array([n[k] for n in levels], dtype=np.int64) for k in (0, 1))
        self.cat_left = np.array([n[2] for n in levels], dtype=bool).ravel()
        self._paths = None

    # ---- input encoding -------------------------------------------------------------
    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Feature matrix of a batch: numbers as float64 with NaN for NULL; categories as
        their level code, NaN for NULL and -1 for a level no split knows."""
        n = batch.num_rows
        X = np.zeros((n, len(self.features) + 1))
        X[:, self.nan_col] = np.nan
        names = batch.schema.names
        for f, i in self.fidx.items():
            if f not in names:
                raise ValueError(f"input has no column {f}")
            col = batch.column(names.index(f))
            if self.kinds.get(f) == "categorical":
                X[:, i] = self._encode_levels(f, col)
            else:
                X[:, i] = pc.cast(col, pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        return X

    def _encode_levels(self, f: str, col: pa.Array) -> np.ndarray:
        vocab = self.vocab.get(f, [])
        if pa.types.is_integer(col.type):
            pairs = [(v, i) for i, t in enumerate(vocab) if (v := _canonical_int(t)) is not None]
            vals = pc.cast(col, pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            out = np.full(len(vals), -1.0)
            out[np.isnan(vals)] = np.nan
            if pairs:
                keys = np.array([p[0] for p in pairs], dtype=np.float64)
                codes = np.array([p[1] for p in pairs], dtype=np.float64)
                order = np.argsort(keys)
                keys, codes = keys[order], codes[order]
                pos = np.clip(np.searchsorted(keys, vals), 0, len(keys) - 1)
                hit = keys[pos] == vals
                out[hit] = codes[pos[hit]]
            return out
        texts = pc.cast(col, pa.string()).to_pylist()
        index = {t: i for i, t in enumerate(vocab)}
        return np.array([np.nan if t is None else float(index.get(t, -1)) for t in texts])

    def encode_value(self, feature: str, value) -> float:
        """Encode one grid value (level text or number) as the evaluator sees it."""
        if value is None:
            return np.nan
        if self.kinds.get(feature) == "categorical":
            vocab = self.vocab.get(feature, [])
            text = value if isinstance(value, str) else _number_level(value)
            return float(vocab.index(text)) if text in vocab else -1.0
        return float(value)

    # ---- routing ----------------------------------------------------------------------
    def _chunks(self, X: np.ndarray, cells: int | None = None):
        """Slices of rows, sized so that `cells` values for each row stay within task memory."""
        step = max(16, _CHUNK_CELLS // max(1, cells or self.T * self.M))
        for s in range(0, X.shape[0], step):
            yield slice(s, s + step)

    def go_left(self, X: np.ndarray) -> np.ndarray:
        """Whether each row goes left at each split node, (rows, trees * nodes); False at leaves."""
        gl = np.zeros((X.shape[0], self.T * self.M), dtype=bool)
        if len(self.num_idx):
            x = X[:, self.num_feat]
            with np.errstate(invalid="ignore"):
                lt = np.where(self.num_incl, x <= self.num_thr, x < self.num_thr)
            gl[:, self.num_idx] = np.where(np.isnan(x), self.num_nal, lt)
        if len(self.cat_idx):
            x = X[:, self.cat_feat]
            code = np.where((x >= 0) & (x < self.V), x, self.V).astype(np.int64)  # NaN compares false
            gl[:, self.cat_idx] = self.cat_left[np.arange(len(self.cat_idx)) * (self.V + 1) + code]
        return gl

    def route(self, gl: np.ndarray) -> np.ndarray:
        """Leaf slot reached in each tree, (rows, trees), by gathers along each row's path only."""
        flat = gl.reshape(-1)
        tree = np.arange(self.T)[None, :] * self.M
        row = np.arange(gl.shape[0])[:, None] * (self.T * self.M) + tree
        left, right = self.left.reshape(-1), self.right.reshape(-1)
        node = np.zeros((gl.shape[0], self.T), dtype=np.int64)
        for _ in range(self.depth):
            node = np.where(flat[row + node], left[tree + node], right[tree + node])
        return node

    def _tree_values(self, gl: np.ndarray) -> np.ndarray:
        return self.value[np.arange(self.T)[None, :], self.route(gl)]

    @_once_per_record
    def margin(self, X: np.ndarray) -> np.ndarray:
        out = np.zeros(X.shape[0])
        for rows in self._chunks(X):
            out[rows] = self._tree_values(self.go_left(X[rows])).sum(axis=1)
        return out

    @_once_per_record
    def tree_values(self, X: np.ndarray) -> np.ndarray:
        """Each tree's output, (rows, trees)."""
        out = np.zeros((X.shape[0], self.T))
        for rows in self._chunks(X):
            out[rows] = self._tree_values(self.go_left(X[rows]))
        return out

    @_once_per_record
    def leaves(self, X: np.ndarray) -> np.ndarray:
        """Node id of the leaf reached in each tree, (rows, trees)."""
        out = np.zeros((X.shape[0], self.T), dtype=np.int64)
        for rows in self._chunks(X):
            out[rows] = self.node_ids[np.arange(self.T)[None, :], self.route(self.go_left(X[rows]))]
        return out

    # ---- forced features ----------------------------------------------------------------
    def _reached(self, gl: np.ndarray, free: np.ndarray, steps) -> np.ndarray:
        """Whether each row meets all conditions above each node, those at `free` nodes aside. `gl` and the
        result are (trees * nodes, rows); only nodes that `steps` lead to are looked at."""
        found = np.ones(gl.shape, dtype=bool)
        for child, parent, side in steps:
            found[child] = found[parent] & ((gl[parent] == side) | free[parent][:, None])
        return found

    def forced(self, settings) -> list[tuple]:
        """Prepare `forced_margins`: settings that force the same features share one set of leaves and
        the value of each leaf under each setting. A setting is a dict {feature: encoded value}."""
        groups: dict[tuple, list[int]] = {}
        for k, setting in enumerate(settings):
            groups.setdefault(tuple(sorted(setting)), []).append(k)
        plans = []
        for names, members in groups.items():
            on = np.isin(self.feat, [self.fidx[f] for f in names])
            trees = on.reshape(self.T, self.M).any(axis=1)
            leaves = self.leaf_slots[trees[self.leaf_slots // self.M]]
            used = [trees[child // self.M] for child, _, _ in self.steps]
            steps = [(child[keep], parent[keep], side[keep][:, None]) for keep, (child, parent, side) in zip(used, self.steps)]
            probe = np.full((len(members), len(self.features) + 1), np.nan)
            for row, k in enumerate(members):
                for f, v in settings[k].items():
                    probe[row, self.fidx[f]] = v
            meets = self._reached(self.go_left(probe).T, ~on, steps)[leaves].T
            plans.append((members, on, trees, steps, leaves, meets * self.value.reshape(-1)[leaves]))
        return plans

    @_once_per_record
    def forced_margins(self, X: np.ndarray, plans: list[tuple]) -> np.ndarray:
        """Margins with features forced to fixed values, (rows, settings). A row's leaf under a setting is
        the one where the row meets the conditions on all other features and the setting meets the rest. So
        trees are walked once for each set of forced features, and each setting costs one product."""
        out = np.zeros((X.shape[0], sum(len(members) for members, *_ in plans)))
        for rows in self._chunks(X):
            gl = self.go_left(X[rows])
            values, gl = self._tree_values(gl), np.ascontiguousarray(gl.T)
            for members, on, trees, steps, leaves, leaf_values in plans:
                passes = self._reached(gl, on, steps)[leaves].astype(float)
                out[rows, members] = values[:, ~trees].sum(axis=1)[:, None] + (leaf_values @ passes).T
        return out

    def perturbed_margins(self, X: np.ndarray, settings) -> np.ndarray:
        return self.forced_margins(X, self.forced(settings))

    # ---- Shapley contributions ----------------------------------------------------------
    def shap_tables(self) -> "_Paths":
        if self._paths is None:
            self._paths = _Paths(self)
        return self._paths

    @_once_per_record
    def contributions(self, X: np.ndarray) -> np.ndarray:
        """Shapley contributions, (rows, features); the bias is `shap_tables().bias`."""
        paths = self.shap_tables()
        out = np.zeros((X.shape[0], len(self.features)))
        for rows in self._chunks(X, 16 * paths.D * paths.L):
            total = paths.shares(paths.met(self.go_left(X[rows])))
            paths.add_up(total.reshape(paths.D * paths.L, -1), paths.feature, out[rows])
        return out

    @_once_per_record
    def interactions(self, X: np.ndarray) -> np.ndarray:
        """Shapley interactions, (rows, pairs of features in the order of `feature_pairs`)."""
        paths = self.shap_tables()
        out = np.zeros((X.shape[0], len(self.feature_pairs)))
        pairs = list(combinations(range(paths.D), 2))
        for rows in self._chunks(X, (4 * paths.D + len(pairs)) * paths.L):
            met = paths.met(self.go_left(X[rows])).astype(float)
            total = np.zeros((len(pairs), *met.shape[1:]))
            for t, weight in zip(*_quadrature(paths.D - 2)):
                g = paths.z * (1 - t) + t * met
                for q, pair in enumerate(pairs):
                    rest = [k for k in range(paths.D) if k not in pair]
                    total[q] += weight * g[rest].prod(axis=0)
            gain = met - paths.z
            for q, (a, b) in enumerate(pairs):
                total[q] *= gain[a] * gain[b] * paths.values
            if pairs:
                paths.add_up(total.reshape(len(pairs) * paths.L, -1), paths.pair, out[rows])
        return out

    @property
    def feature_pairs(self) -> list[tuple[str, str]]:
        return list(combinations(self.features, 2))


def _number_level(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _quadrature(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre points and weights on [0, 1], exact for polynomials of this degree."""
    points, weights = np.polynomial.legendre.leggauss(max(degree, 0) // 2 + 1)
    return (points + 1) / 2, weights / 2


class _Paths:
    """The leaves of a forest, each with the features that its path tests.

    D is the largest number of features on a path, L the number of leaves. Shorter paths are filled up
    with features that every row meets and that count for nothing.
    """

    def __init__(self, cf: CompiledForest):
        leaves = []  # (value, {feature: [z, [(node, left)]]})
        self.bias = 0.0
        for ti in range(cf.T):
            stack = [(0, 1.0, {})]
            while stack:
                slot, scale, path = stack.pop()
                f = int(cf.feat[ti * cf.M + slot])
                if f < 0:
                    value = cf.value[ti, slot] * scale
                    self.bias += value * math.prod(z for z, _ in path.values())
                    leaves.append((value, path))
                    continue
                cover = cf.cover[ti, slot]
                for child, side in ((cf.left[ti, slot], True), (cf.right[ti, slot], False)):
                    share = float(cf.cover[ti, child] / cover) if cover > 0 else 0.0
                    if f == cf.nan_col:  # a split on no feature: both children, by cover
                        stack.append((child, scale * share, path))
                        continue
                    z, steps = path.get(f, (1.0, ()))
                    stack.append((child, scale, path | {f: (z * share, (*steps, (ti * cf.M + slot, side)))}))
        self.bias = float(self.bias)
        self.L = L = max(1, len(leaves))
        self.D = D = max([len(p) for _, p in leaves] + [1])
        self.z, self.values = np.ones((D, L, 1)), np.zeros((L, 1))
        self.feature = np.full((D, L), -1, dtype=np.int64)
        steps: list[list] = []  # the n-th condition of each feature on a path: (place, leaf, node, left)
        for leaf, (value, path) in enumerate(leaves):
            self.values[leaf] = value
            for k, (f, (z, conditions)) in enumerate(path.items()):
                self.z[k, leaf], self.feature[k, leaf] = z, f
                steps.extend([] for _ in range(len(conditions) - len(steps)))
                for n, (node, side) in enumerate(conditions):
                    steps[n].append((k, leaf, node, side))
        self.steps = [tuple(np.array(column) for column in zip(*level)) for level in steps]
        number = {pair: k for k, pair in enumerate(combinations(range(len(cf.features)), 2))}
        self.pair = np.array([[number.get((min(a, b), max(a, b)), -1) for a, b in zip(self.feature[i], self.feature[j])]
                              for i, j in combinations(range(D), 2)], dtype=np.int64)

    def met(self, gl: np.ndarray) -> np.ndarray:
        """Whether a row meets all conditions of a path on a feature, (D, L, rows)."""
        gl = np.ascontiguousarray(gl.T)
        found = np.ones((self.D, self.L, gl.shape[1]), dtype=bool)
        for k, leaf, node, side in self.steps:
            found[k, leaf] &= gl[node] == side[:, None]
        return found

    def shares(self, met: np.ndarray) -> np.ndarray:
        """What each feature of a path contributes through its leaf, (D, L, rows). That depends only on which
        features are met, so on short paths it is looked up."""
        if self.D > _TABLE_FEATURES:
            return self._integrate(met.astype(float))
        code = np.zeros(met.shape[1:], np.uint8)
        for k in range(self.D):
            code |= met[k].view(np.uint8) << np.uint8(k)
        return np.take(self._table, (np.arange(self.L)[:, None] << self.D) + code, axis=1)

    @cached_property
    def _table(self) -> np.ndarray:
        """The shares of every leaf for each combination of met features, (D, L * 2**D)."""
        met = (np.arange(1 << self.D) >> np.arange(self.D)[:, None, None]) & 1
        return self._integrate(np.repeat(met.astype(float), self.L, axis=1)).reshape(self.D, -1)

    def _integrate(self, met: np.ndarray) -> np.ndarray:
        total = np.zeros(met.shape)
        for t, weight in zip(*_quadrature(self.D - 1)):
            g = met * t  # (features of a path, leaves, rows)
            g += self.z * (1 - t)
            before = [np.full(g.shape[1:], weight)]
            for k in range(self.D - 1):
                before.append(before[k] * g[k])
            after = None
            for k in range(self.D - 1, -1, -1):
                total[k] += before[k] if after is None else before[k] * after
                after = g[k] if after is None else after * g[k]
        total *= (met - self.z) * self.values
        return total

    @staticmethod
    def add_up(parts: np.ndarray, target: np.ndarray, out: np.ndarray) -> None:
        """Add the rows of `parts` to the columns of `out` that `target` names; -1 names none."""
        target = target.ravel()
        order = np.argsort(target, kind="stable")
        order = order[target[order] >= 0]
        if len(order):
            columns, starts = np.unique(target[order], return_index=True)
            out[:, columns] += np.add.reduceat(parts[order], starts, axis=0).T
