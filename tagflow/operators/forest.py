"""Random-forest behaviour classifier grown on the executors, with its scaler and label codes.

Features are standardised with the training rows' mean and population
deviation (a constant feature becomes 0) and missing values are set to 0,
the training mean. The scaler is a handful of numbers per feature, applied as
literal expressions. Labels are coded in ascending byte order and rows carry
balanced class weights.

Trees follow Breiman (2001): each takes its own bootstrap sample, and each node
the best Gini split among the square root of all features. Features are cut into
``BINS`` ranges, so that a training row is one byte per feature. As in PLANET
(Panda et al., 2009), a node with many rows is split by histograms that Spark
sums over all tasks. Once a node has at most ``NODE_ROWS`` rows, Spark gathers
them and one task grows the rest of that branch. Deep trees have about as many
nodes as rows, and so neither histograms nor single nodes of them are sent about.
The driver gets the finished branches as packed arrays.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators.sampling import balanced_weights

DEFAULT_TREES = 200
DEFAULT_DEPTH = 30
DEFAULT_SEED = 42
#: Training rows in a partition: fewer are not worth a task of their own, and more take too much memory.
LEAST_ROWS = 1 << 12
MOST_ROWS = 1 << 16
#: Ranges that each feature is cut into.
BINS = 32
#: A node with more rows of its tree's bootstrap sample is split by all tasks together.
NODE_ROWS = 1 << 18
#: Histogram cells that a task works on at once.
_CELLS = 1 << 18


@dataclass
class Scaler:
    """Per-feature training mean and population deviation."""

    features: list[str]
    means: dict[str, float]
    stds: dict[str, float]

    def apply(self, df: DataFrame) -> DataFrame:
        cols = {}
        for f in self.features:
            mu, sd = self.means.get(f), self.stds.get(f)
            if mu is None or sd is None or sd == 0:
                cols[f] = F.lit(0.0)
            else:
                cols[f] = F.coalesce((F.col(f) - F.lit(mu)) / F.lit(sd), F.lit(0.0))
        return df.withColumns(cols)

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "means": self.means, "stds": self.stds})

    @staticmethod
    def from_json(text: str) -> "Scaler":
        d = json.loads(text)
        return Scaler(d["features"], d["means"], d["stds"])


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Training mean and population deviation of every feature, in one aggregate."""
    aggs = [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)] + [F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]
    row = train.agg(*aggs).first()
    means = {f: row[f"m{i}"] for i, f in enumerate(features)}
    stds = {f: row[f"s{i}"] for i, f in enumerate(features)}
    return Scaler(list(features), means, stds)


def binned(values: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Range of every feature value; range ``b`` ends with the value ``cuts[b]``."""
    out = np.empty(values.shape, dtype=np.uint8)
    for i, c in enumerate(cuts):
        out[:, i] = np.searchsorted(c, values[:, i])
    return out


@dataclass
class Branch:
    """Nodes of a tree or of a part of one; ``feature`` is -1 in leaves.

    ``child`` is the first of an inner node's two children, or a leaf's row in
    ``shares``, the class shares. ``gains`` sums the gain of each feature's splits.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    shares: np.ndarray
    gains: np.ndarray

    TYPES = {"feature": np.int16, "cut": np.uint8, "child": np.int32, "shares": np.float32, "gains": np.float64}
    SCHEMA = "tree int, node int, " + ", ".join(f"{c} binary" for c in TYPES)

    def packed(self) -> list[bytes]:
        return [np.ascontiguousarray(getattr(self, c), dtype=t).tobytes() for c, t in self.TYPES.items()]

    @staticmethod
    def unpacked(row, n_classes: int) -> "Branch":
        values = {c: np.frombuffer(row[c], dtype=t) for c, t in Branch.TYPES.items()}
        return Branch(**values | {"shares": values["shares"].reshape(-1, n_classes)})

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ranges falls into."""
        at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(rows):
            feature = self.feature[at[rows]]
            inner = feature >= 0
            rows, feature = rows[inner], feature[inner]
            node = at[rows]
            at[rows] = self.child[node] + (x[rows, feature] > self.cut[node])
        return at


def best_splits(counts: np.ndarray, weights: np.ndarray, min_instances: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the best (feature, last range on the left, Gini gain times weight) for counts (class, node, feature, range)."""
    k, nodes, _, bins = counts.shape
    left = np.cumsum(counts, axis=3)
    scores, enough = 0.0, True
    for side in (left, left[..., -1:] - left):
        side = side.reshape(k, -1)
        weight, rows = np.stack([weights, np.ones(k)]) @ side
        scores = scores + (weights**2) @ (side * side) / np.maximum(weight, 1e-300)
        enough = enough & (rows >= min_instances)
    scores = np.where(enough, scores, -np.inf).reshape(nodes, -1)
    best = scores.argmax(axis=1)
    total = left[:, :, 0, -1]
    weight = weights @ total
    gain = scores[np.arange(nodes), best] - (weights**2) @ (total * total) / weight
    return best // bins, best % bins, np.where(gain > 1e-9 * weight, gain, 0.0)


def drawn_features(rng: np.random.Generator, nodes: int, d: int) -> np.ndarray:
    """The features that each node may split on."""
    m = math.ceil(math.sqrt(d))
    return rng.random((nodes, d)).argpartition(m - 1, axis=1)[:, :m]


def histograms(x: np.ndarray, y: np.ndarray, copies: np.ndarray, node: np.ndarray, drawn: np.ndarray, k: int) -> np.ndarray:
    """Bootstrapped rows by (class, node, drawn feature, range)."""
    nodes, m = drawn.shape
    cell = ((y * nodes + node)[:, None] * m + np.arange(m)) * BINS + np.take_along_axis(x, drawn[node], axis=1)
    return np.bincount(cell.ravel(), np.repeat(copies, m), k * nodes * m * BINS).reshape(k, nodes, m, BINS)


def grown(x: np.ndarray, y: np.ndarray, copies: np.ndarray, weights: np.ndarray, rng: np.random.Generator,
          max_depth: int, min_instances: int) -> list[tuple[np.ndarray, ...]]:
    """The levels of a branch over these rows; it is ``pruned`` of them."""
    k, d = len(weights), x.shape[1]
    m = math.ceil(math.sqrt(d))
    at_once = max(1, _CELLS // (k * m * BINS))
    rows, node, nodes, base, levels = np.arange(len(y)), np.zeros(len(y), dtype=np.int64), 1, 0, []
    for depth in range(max_depth + 1):
        total = np.bincount(y[rows] * nodes + node, copies[rows], k * nodes).reshape(k, nodes)
        feature, cut, child, gain = np.full(nodes, -1), np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=np.int64), np.zeros(nodes)
        levels.append((feature, cut, child, gain, total))
        open_nodes = np.flatnonzero(((total > 0).sum(axis=0) > 1) & (total.sum(axis=0) >= 2 * min_instances))
        if depth == max_depth or not len(open_nodes):
            break
        place = np.full(nodes, -1)
        place[open_nodes] = np.arange(len(open_nodes))
        kept = place[node] >= 0
        rows, node = rows[kept], node[kept]
        starts = np.searchsorted(place[node], np.arange(0, len(open_nodes) + at_once, at_once))
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            some = open_nodes[i * at_once:(i + 1) * at_once]
            drawn = drawn_features(rng, len(some), d)
            counts = histograms(x[rows[a:b]], y[rows[a:b]], copies[rows[a:b]], place[node[a:b]] - i * at_once, drawn, k)
            slot, cut[some], gain[some] = best_splits(counts, weights, min_instances)
            feature[some] = np.where(gain[some] > 0, drawn[np.arange(len(some)), slot], -1)
        split = feature >= 0
        base += nodes
        first = 2 * (np.cumsum(split) - 1)
        child[split] = base + first[split]
        kept = split[node]
        rows, node = rows[kept], node[kept]
        node = first[node] + (x[rows, feature[node]] > cut[node])
        order = np.argsort(node, kind="stable")
        rows, node, nodes = rows[order], node[order], 2 * int(split.sum())
        if not nodes:
            break
    return levels


def ended(levels: list[tuple[np.ndarray, ...]], depth: int) -> list[tuple[np.ndarray, ...]]:
    """The levels that the same branch has if it may only grow to this depth."""
    if len(levels) <= depth:
        return levels
    feature, cut, child, gain, total = levels[depth]
    return [*levels[:depth], (np.full_like(feature, -1), np.zeros_like(cut), np.zeros_like(child), np.zeros_like(gain), total)]


def pruned(levels: list[tuple[np.ndarray, ...]], weights: np.ndarray, d: int) -> Branch:
    """The branch without splits between two leaves of the same class."""
    sizes = [len(level[0]) for level in levels]
    feature, cut, child, gain, total = (np.concatenate(c, axis=-1) for c in zip(*levels))
    weighted = (total * weights[:, None]).T
    best = weighted.argmax(axis=1)
    ends = np.cumsum(sizes)
    for size, end in zip(sizes[::-1], ends[::-1]):
        inner = end - size + np.flatnonzero(feature[end - size:end] >= 0)
        a, b = child[inner], child[inner] + 1
        feature[inner[(feature[a] < 0) & (feature[b] < 0) & (best[a] == best[b])]] = -1
    kept = np.zeros(len(feature), dtype=bool)
    kept[0] = True
    for size, end in zip(sizes, ends):
        inner = end - size + np.flatnonzero(kept[end - size:end] & (feature[end - size:end] >= 0))
        kept[child[inner]] = kept[child[inner] + 1] = True
    place = np.cumsum(kept) - 1
    feature, cut, gain, child, weighted = feature[kept], cut[kept], gain[kept], place[child[kept]], weighted[kept]
    leaf = feature < 0
    child[leaf] = np.arange(leaf.sum())
    shares = weighted[leaf] / weighted[leaf].sum(axis=1, keepdims=True)
    return Branch(feature, cut, child, shares, np.bincount(feature[~leaf], gain[~leaf], d))


@dataclass
class Forest:
    """Grown trees: the top of each (node -1), whose leaves are the other branches of that tree."""

    cuts: list[np.ndarray]
    branches: dict[tuple[int, int], Branch]
    n_classes: int
    max_depth: int
    #: Branches of the same trees if they end at a smaller depth.
    shallower: dict[int, dict[tuple[int, int], Branch]] = field(default_factory=dict, repr=False)

    def part(self, num_trees: int, max_depth: int) -> "Forest":
        """The forest that grows with fewer trees or, among those in ``shallower``, a smaller depth."""
        branches = self.shallower[max_depth] if max_depth < self.max_depth else self.branches
        return Forest(self.cuts, {at: b for at, b in branches.items() if at[0] < num_trees}, self.n_classes, max_depth)

    @property
    def getNumTrees(self) -> int:
        return sum(node < 0 for _, node in self.branches)

    @property
    def total_nodes(self) -> int:
        """Inner nodes and leaves; a leaf of a tree's top is the first node of another branch."""
        return sum(int((b.feature >= 0).sum()) if node < 0 else len(b.feature) for (_, node), b in self.branches.items())

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Mean class shares over all trees for rows of scaled features."""
        x, out = binned(values, self.cuts), np.zeros((len(values), self.n_classes))
        for (tree, node), top in self.branches.items():
            if node < 0:
                below = top.leaf(x)
                for n in np.unique(below):
                    rows, branch = np.flatnonzero(below == n), self.branches[tree, int(n)]
                    out[rows] += branch.shares[branch.child[branch.leaf(x[rows])]]
        return out / out.sum(axis=1, keepdims=True)

    def importances(self) -> np.ndarray:
        """Share of each feature in the gain of a tree's splits, averaged over the trees."""
        gains: dict[int, np.ndarray] = {}
        for (tree, _), b in self.branches.items():
            gains[tree] = gains.get(tree, 0.0) + b.gains
        mean = sum((g / g.sum() for g in gains.values() if g.sum() > 0), np.zeros(len(self.cuts)))
        return mean / mean.sum() if mean.sum() > 0 else mean


def bootstrap(seed: int, block: int, tree: int, n: int) -> np.ndarray:
    """How often a tree's sample holds each row of a block."""
    return np.random.default_rng([seed, block, tree]).poisson(1.0, n)


@dataclass
class ForestGrower:
    """Grows one forest over packed training rows."""

    cuts: list[np.ndarray]
    weights: np.ndarray
    num_trees: int
    max_depth: int
    min_instances: int
    seed: int
    shallower: Sequence[int] = ()

    def fit(self, blocks: DataFrame) -> Forest:
        tops, leaves = self.tops(blocks)
        done: dict[int, dict[tuple[int, int], Branch]] = {depth: {} for depth in (*self.shallower, self.max_depth)}
        for r in self.finished(blocks, tops, leaves).collect():
            done[r.depth][r.tree, r.node] = Branch.unpacked(r, len(self.weights))
        k, d = len(self.weights), len(self.cuts)
        # A tree's sample of very few rows can be empty; then the tree favours no class.
        empty = Branch(np.array([-1]), np.array([0]), np.array([0]), np.full((1, k), 1 / k), np.zeros(d))
        rest = {(t, int(n)): empty for t, top in enumerate(tops) for n in np.flatnonzero(top.feature < 0)}
        every = {depth: {(t, -1): b for t, b in enumerate(tops)} | rest | leaves | found for depth, found in done.items()}
        return Forest(self.cuts, every.pop(self.max_depth), k, self.max_depth, every)

    def tops(self, blocks: DataFrame) -> tuple[list[Branch], dict[tuple[int, int], Branch]]:
        """The top of each tree, split until no node has more than ``NODE_ROWS`` rows, and those of its nodes that are leaves for good."""
        d, k = len(self.cuts), len(self.weights)
        nothing = np.zeros((0, k))
        tops = [Branch(np.array([-1]), np.array([0]), np.array([0]), nothing, np.zeros(d)) for _ in range(self.num_trees)]
        leaves: dict[tuple[int, int], Branch] = {}
        n_rows = blocks.agg(F.sum("n")).first()[0]
        large = [(t, 0) for t in range(self.num_trees)] if n_rows > NODE_ROWS else []
        for depth in range(self.max_depth + 1):
            if not large:
                break
            found, large = self.split_large(blocks, tops, large, last=depth == self.max_depth).collect(), []
            for r in sorted(found, key=lambda r: (r.tree, r.node)):
                top = tops[r.tree]
                if r.feature < 0:
                    share = self.weights * r.total
                    leaves[r.tree, r.node] = Branch(np.array([-1]), np.array([0]), np.array([0]), (share / share.sum())[None], np.zeros(d))
                    continue
                child = len(top.feature)
                top.feature[r.node], top.cut[r.node], top.child[r.node] = r.feature, r.cut, child
                top.gains[r.feature] += r.gain
                tops[r.tree] = Branch(np.r_[top.feature, -1, -1], np.r_[top.cut, 0, 0], np.r_[top.child, 0, 0], nothing, top.gains)
                large += [(r.tree, child + i) for i, n in enumerate(r.rows) if n > NODE_ROWS]
        return tops, leaves

    def split_large(self, blocks: DataFrame, tops: list[Branch], large: list[tuple[int, int]], last: bool) -> DataFrame:
        """Best split of each of these nodes, by histograms over all blocks; none if it is the ``last`` level."""
        d, k, grower = len(self.cuts), len(self.weights), self
        nodes: dict[int, list[int]] = {}
        for tree, node in large:
            nodes.setdefault(tree, []).append(node)

        def drawn(tree: int, node: int) -> np.ndarray:
            return drawn_features(np.random.default_rng([grower.seed, tree, node]), 1, d)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[int, int], np.ndarray] = {}
            for block, x, y in unpacked_blocks(batches, d):
                for tree, wanted in nodes.items():
                    copies, at = bootstrap(grower.seed, block, tree, len(y)), tops[tree].leaf(x)
                    for node in wanted:
                        rows = np.flatnonzero((at == node) & (copies > 0))
                        found = histograms(x[rows], y[rows], copies[rows], np.zeros(len(rows), dtype=np.int64), drawn(tree, node), k)
                        sums[tree, node] = sums.get((tree, node), 0) + found
            for (tree, node), s in sums.items():
                yield pd.DataFrame({"tree": [tree], "node": [node], "counts": [s.astype(np.int64).tobytes()]})

        def split(pdf: pd.DataFrame) -> pd.DataFrame:
            tree, node = int(pdf["tree"].iloc[0]), int(pdf["node"].iloc[0])
            counts = sum(np.frombuffer(c, dtype=np.int64) for c in pdf["counts"]).reshape(k, 1, -1, BINS).astype(np.float64)
            slot, cut, gain = (v[0] for v in best_splits(counts, grower.weights, grower.min_instances))
            of_range = counts[:, 0, slot].sum(axis=0)
            left = of_range[:cut + 1].sum()
            feature = -1 if last or gain <= 0 else int(drawn(tree, node)[0, slot])
            return pd.DataFrame({"tree": [tree], "node": [node], "feature": [feature], "cut": [cut], "gain": [gain],
                                 "rows": [[left, of_range.sum() - left]], "total": [counts[:, 0, 0].sum(axis=1)]})

        cores = blocks.sparkSession.sparkContext.defaultParallelism
        counts = blocks.coalesce(cores).mapInPandas(count, "tree int, node int, counts binary")
        return counts.groupBy("tree", "node").applyInPandas(
            split, "tree int, node int, feature int, cut int, gain double, rows array<double>, total array<double>")

    def finished(self, blocks: DataFrame, tops: list[Branch], leaves: dict[tuple[int, int], Branch]) -> DataFrame:
        """The rest of every tree: one branch for each open leaf of its top."""
        d, grower, closed = len(self.cuts), self, set(leaves)
        depths = [node_depths(top) for top in tops]

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block, x, y in unpacked_blocks(batches, d):
                for tree, top in enumerate(tops):
                    copies, at = bootstrap(grower.seed, block, tree, len(y)), top.leaf(x)
                    parts = [(n, np.flatnonzero((at == n) & (copies > 0))) for n in np.unique(at) if (tree, n) not in closed]
                    yield pd.DataFrame([(tree, n, block, x[r].tobytes(), y[r].tobytes(), copies[r].astype(np.uint8).tobytes()) for n, r in parts if len(r)],
                                       columns=["tree", "node", "block", "x", "y", "copies"])

        def finish(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("block")
            tree, node = int(pdf["tree"].iloc[0]), int(pdf["node"].iloc[0])
            x, y, copies = (np.frombuffer(b"".join(pdf[c]), dtype=t) for c, t in (("x", np.uint8), ("y", np.int64), ("copies", np.uint8)))
            above = int(depths[tree][node])
            levels = grown(x.reshape(-1, d), y, copies.astype(np.float64), grower.weights, np.random.default_rng([grower.seed, tree, node, 1]),
                           grower.max_depth - above, grower.min_instances)
            return pd.DataFrame([(depth, tree, node, *pruned(ended(levels, depth - above), grower.weights, d).packed())
                                 for depth in (*grower.shallower, grower.max_depth)], columns=["depth", "tree", "node", *Branch.TYPES])

        cores = blocks.sparkSession.sparkContext.defaultParallelism
        branches = sum(int((top.feature < 0).sum()) for top in tops)
        rows = blocks.mapInPandas(deal, "tree int, node int, block long, x binary, y binary, copies binary")
        return rows.repartition(min(branches, max(4 * cores, branches // 4)), "tree", "node").groupBy("tree", "node").applyInPandas(finish, f"depth int, {Branch.SCHEMA}")


def node_depths(top: Branch) -> np.ndarray:
    depth = np.zeros(len(top.feature), dtype=np.int64)
    for node in np.flatnonzero(top.feature >= 0):
        depth[top.child[node]:top.child[node] + 2] = depth[node] + 1
    return depth


def packed_blocks(data: DataFrame, features: Sequence[str], code: Column, cuts: list[np.ndarray]) -> DataFrame:
    """One row per partition: the ranges of its rows' features, one byte each, and their label codes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(binned(b.iloc[:, 1:].to_numpy(dtype=np.float64), cuts).tobytes(), b["_code"].to_numpy(dtype=np.int64).tobytes(), len(b)) for b in batches]
        if parts:
            x, y, n = zip(*parts)
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "n": [sum(n)], "x": [b"".join(x)], "y": [b"".join(y)]})

    return data.select(code.alias("_code"), *features).mapInPandas(pack, "block long, n long, x binary, y binary")


def unpacked_blocks(batches: Iterator[pd.DataFrame], d: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, x, y in zip(batch["block"], batch["x"], batch["y"]):
            yield block, np.frombuffer(x, dtype=np.uint8).reshape(-1, d), np.frombuffer(y, dtype=np.int64)


def forest_pipeline(
    cuts: list[np.ndarray],
    weights: np.ndarray,
    num_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    min_instances: int = 1,
    seed: int = DEFAULT_SEED,
    shallower: Sequence[int] = (),
) -> ForestGrower:
    """What grows a forest from ``packed_blocks``; ``weights`` are those of the classes.

    The forest also gets the branches of trees that end at the depths in
    ``shallower``. That is for data of up to ``NODE_ROWS`` rows, where trees have no top.
    """
    return ForestGrower(cuts, weights, num_trees, max_depth, min_instances, seed, shallower)


@dataclass
class ForestModel:
    forest: Forest
    scaler: Scaler
    labels: list[str]
    _shared: Broadcast | None = field(default=None, repr=False)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` (a label) and ``probability`` (an array in label-code order)."""
        if self._shared is None:
            self._shared = df.sparkSession.sparkContext.broadcast(self.forest)
        shared = self._shared

        @F.pandas_udf("array<double>")
        def probability(values: pd.Series) -> pd.Series:
            return pd.Series(list(shared.value.probabilities(np.stack(values.to_numpy()))) if len(values) else [], dtype=object)

        scored = self.scaler.apply(df).withColumn("probability", probability(F.array(*self.scaler.features)))
        best = F.array_position("probability", F.array_max("probability")).cast("int")
        return scored.withColumn("predicted", F.element_at(F.array(*map(F.lit, self.labels)), best))

    def importances(self, spark: SparkSession) -> DataFrame:
        rows = [(f, float(v)) for f, v in zip(self.scaler.features, self.forest.importances())]
        return spark.createDataFrame(rows, "feature string, importance double")

    def save(self, path: str) -> None:
        """Branches as Parquet, and the cuts, scaler and label codes as JSON text."""
        spark = SparkSession.getActiveSession()
        branches = [(*at, *map(bytearray, b.packed())) for at, b in self.forest.branches.items()]
        spark.createDataFrame(branches, Branch.SCHEMA).write.mode("overwrite").parquet(os.path.join(path, "branches"))
        meta = json.dumps({"labels": self.labels, "scaler": json.loads(self.scaler.to_json()), "max_depth": self.forest.max_depth,
                           "cuts": [c.tolist() for c in self.forest.cuts]})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ForestModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()["value"])
        k = len(meta["labels"])
        rows = spark.read.parquet(os.path.join(path, "branches")).collect()
        branches = {(r.tree, r.node): Branch.unpacked(r, k) for r in sorted(rows, key=lambda r: (r.tree, r.node))}
        forest = Forest([np.array(c, dtype=np.float64) for c in meta["cuts"]], branches, k, meta["max_depth"])
        return ForestModel(forest, Scaler.from_json(json.dumps(meta["scaler"])), meta["labels"])


def training_partitions(n_rows: int, cores: int) -> int:
    """Partitions of training rows: as few as keep all cores equally busy.

    Each partition makes one histogram per large node, however few of its
    rows are in the node.
    """
    if n_rows < cores * LEAST_ROWS:
        return max(1, n_rows // LEAST_ROWS)
    return cores * math.ceil(n_rows / (cores * MOST_ROWS))


def fit_forests(
    train: DataFrame,
    features: Sequence[str],
    settings: Sequence[dict] = ({},),
    label: str = "behavior",
    parallelism: int = 1,
) -> list[ForestModel]:
    """One forest per entry of ``settings`` (``num_trees``, ``max_depth``, ``min_instances``, ``seed``).

    All share the scaler and class weights of ``train``; up to ``parallelism``
    forests grow at the same time. A tree's growth depends neither on the number
    of trees nor, down to its end, on the depth it may have. So settings that
    differ only in those are parts of one forest, which is grown once.
    """
    scaler = fit_scaler(train, features)
    classes = sorted(balanced_weights(train.where(F.col(label).isNotNull()), label).collect(), key=lambda r: r[label].encode())
    labels, weights = [r[label] for r in classes], np.array([r["weight"] for r in classes])
    n_rows = sum(r["n_rows"] for r in classes)
    partitions = training_partitions(n_rows, train.sparkSession.sparkContext.defaultParallelism)
    scaled = scaler.apply(train).where(F.col(label).isNotNull())
    steps = [i / BINS for i in range(1, BINS)]
    cuts = [np.unique(np.array(c, dtype=np.float64)) for c in scaled.approxQuantile(list(features), steps, 1 / (32 * BINS))]
    code = F.array_position(F.array(*map(F.lit, labels)), F.col(label)) - 1
    # In a fixed order, so that each tree draws the same rows in every run.
    rows = scaled.select(label, *features).repartition(partitions).sortWithinPartitions(label, *features)
    data = packed_blocks(rows, features, code, cuts).persist()
    sizes = [(s.get("num_trees", DEFAULT_TREES), s.get("max_depth", DEFAULT_DEPTH)) for s in settings]
    shared: dict[tuple, list[int]] = {}
    for i, (s, (_, depth)) in enumerate(zip(settings, sizes)):
        others = {name: value for name, value in s.items() if name not in ("num_trees", "max_depth")}
        shared.setdefault((depth if n_rows > NODE_ROWS else None, *sorted(others.items())), []).append(i)

    def grow(members: list[int]) -> Forest:
        trees, depths = max(sizes[i][0] for i in members), sorted({sizes[i][1] for i in members})
        largest = settings[members[0]] | {"num_trees": trees, "max_depth": depths[-1]}
        return forest_pipeline(cuts, weights, **largest, shallower=depths[:-1]).fit(data)

    try:
        with ThreadPool(parallelism) as pool:
            grown_once = pool.map(grow, shared.values())
    finally:
        data.unpersist()
    fitted = {i: forest.part(*sizes[i]) for forest, members in zip(grown_once, shared.values()) for i in members}
    return [ForestModel(fitted[i], scaler, labels) for i in range(len(settings))]


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "behavior", **settings) -> ForestModel:
    """Fit scaler and class-weighted forest on ``train``."""
    return fit_forests(train, features, [settings], label)[0]


def cross_validated(
    table: DataFrame,
    features: Sequence[str],
    settings: Sequence[dict] = ({},),
    fold: str = "fold",
    label: str = "behavior",
    parallelism: int = 1,
) -> Iterator[tuple[int, int, DataFrame]]:
    """(fold, index of the setting, scored rows of the fold) for every fold and setting.

    Scaler, class weights and forest see the other folds only. Without rows in
    the other folds, predictions are NULL.
    """
    for k in sorted(r[fold] for r in table.select(fold).distinct().collect()):
        held, rest = table.filter(F.col(fold) == k), table.filter(F.col(fold) != k)
        if rest.isEmpty():
            yield from ((k, i, held.withColumn("predicted", F.lit(None).cast("string"))) for i in range(len(settings)))
            continue
        for i, model in enumerate(fit_forests(rest, features, settings, label, parallelism)):
            yield k, i, model.transform(held)
