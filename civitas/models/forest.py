"""Random forests of fully grown regression trees, for training tables of any size.

Each tree sees every training row as often as a seeded draw says (a Poisson bootstrap, which needs no second pass).  Nodes
of more rows than a task should hold are split first, all trees at a time: each task sums up the label of its rows by node,
feature and quantile bin, and Spark picks the best split of each node, so the driver gets one row a node.  The rows of each smaller node
then go to one task, which grows the rest of the tree to its end: every value is a possible split, there is no limit of
depth, and a leaf holds equal labels or rows that no feature tells apart.

The trees stay in a table.  Predicting sends rows to their subtrees the same way, so a forest never has to fit into one
machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.models.boosting import candidate_thresholds
from civitas.session import new_run_path

#: Rows of a node that one task grows or predicts.
NODE_ROWS = 50_000
#: Bins of each feature while a node is larger.
BINS = 256
#: Rows of a task that sums up larger nodes.
PART_ROWS = 50_000

SUBTREE = "tree int, root int, feature array<int>, threshold array<double>, left array<int>, right array<int>, value array<double>"
Nodes = dict[str, np.ndarray]


def draws(keys: pd.Series, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's sample: Poisson numbers of mean 1 that depend on the row's key alone."""
    h = pd.util.hash_array((keys.astype(str) + f":{tree}:{seed}").to_numpy(dtype=object), categorize=False)
    steps = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 15)]))
    return np.searchsorted(steps, (h >> np.uint64(11)) / 2.0**53)


def _best_cuts(node: np.ndarray, s: np.ndarray, w: np.ndarray, total: np.ndarray, heavy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes that have cuts, the largest gain of each, and the first cut that reaches it.

    The cuts are ordered by ``node``; ``s`` and ``w`` are sums of labels and weights on one side of each.
    """
    first = np.flatnonzero(np.diff(node, prepend=-1))
    gain = s * s / w + (total[node] - s) ** 2 / (heavy[node] - w)
    most = np.maximum.reduceat(gain, first) if len(first) else gain
    hits = np.flatnonzero(gain == np.repeat(most, np.diff(first, append=len(node))))
    return node[first], most, hits[np.searchsorted(hits, first)]


def grow_tree(X: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Nodes:
    """A regression tree by squared error, grown until no node can or need be split.

    All nodes of a level are split at once.  Each feature keeps the rows sorted by node and value, and dealing them to the
    children keeps that order, so rows are sorted only once.  Features of two values need no order: of them, only the rows
    with the higher value are summed up.
    """
    columns, weight, wy = np.ascontiguousarray(X.T), np.asarray(weight, float), y * weight
    lowest, highest = X.min(axis=0), X.max(axis=0)
    two = ((X == lowest) | (X == highest)).all(axis=0)
    numbers, flags = np.flatnonzero(~two), np.flatnonzero(two & (lowest < highest))
    raised, flag = np.nonzero(X[:, flags] == highest[flags])
    # The last order is that of no feature; it tells which rows a node has.
    orders = [np.argsort(columns[j], kind="stable") for j in numbers] + [np.arange(len(y))]
    names, starts, count = np.zeros(1, int), np.zeros(1, int), 1
    tree = [[np.array([-1])], [np.zeros(1)], [np.array([-1])], [np.array([-1])], [np.zeros(1)]]
    place = np.zeros(len(y), int)

    def only(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leave the rows of all other nodes out; the nodes and starts that remain."""
        nonlocal orders
        size = np.diff(starts, append=len(orders[-1]))
        if not kept.all():
            stays = np.repeat(kept, size)
            orders = [o[stays] for o in orders]
        return names[kept], np.cumsum(size[kept]) - size[kept]

    while len(names):
        rows = orders[-1]
        total, heavy = np.add.reduceat(wy[rows], starts), np.add.reduceat(weight[rows], starts)
        value = np.concatenate(tree[4])
        value[names] = total / heavy
        tree[4] = [value]
        mixed = np.maximum.reduceat(y[rows], starts) > np.minimum.reduceat(y[rows], starts)
        names, starts = only(mixed)
        if not len(names):
            break
        total, heavy, rows = total[mixed], heavy[mixed], orders[-1]
        size = np.diff(starts, append=len(rows))
        node = np.repeat(np.arange(len(names)), size)
        within = node[1:] == node[:-1]
        best, feature = np.full(len(names), -np.inf), np.full(len(names), X.shape[1])
        low, high = np.zeros(len(names)), np.zeros(len(names))

        def improve(j, at, most, below, above, best=best, feature=feature, low=low, high=high):
            better = (most > best[at]) | ((most == best[at]) & (j < feature[at]))
            for kept, found in ((best, most), (feature, j), (low, below), (high, above)):
                kept[at[better]] = np.broadcast_to(found, better.shape)[better]

        for j, order in zip(numbers, orders):
            values, s, w = columns[j][order], np.cumsum(wy[order]), np.cumsum(weight[order])
            cuts = np.flatnonzero((values[1:] > values[:-1]) & within)
            of = node[cuts]
            s, w = (c[cuts] - np.concatenate([[0], c[starts[1:] - 1]])[of] for c in (s, w))
            at, most, first = _best_cuts(of, s, w, total, heavy)
            improve(j, at, most, values[cuts[first]], values[cuts[first] + 1])
        if len(flags):
            place[:] = -1
            place[rows] = node
            stays = place[raised] >= 0
            raised, flag = raised[stays], flag[stays]
            key = place[raised] * len(flags) + flag
            w = np.bincount(key, weights=weight[raised], minlength=len(names) * len(flags))
            cuts = np.flatnonzero(w)
            s, w, of = np.bincount(key, weights=wy[raised], minlength=len(w))[cuts], w[cuts], cuts // len(flags)
            apart = w < heavy[of]
            at, most, first = _best_cuts(of[apart], s[apart], w[apart], total, heavy)
            j = flags[cuts[apart][first] % len(flags)]
            improve(j, at, most, lowest[j], highest[j])

        split = best > -np.inf
        names, starts = only(split)
        if not len(names):
            break
        feature, low, high, rows = feature[split], low[split], high[split], orders[-1]
        middle = low + (high - low) / 2
        middle = np.where(middle < high, middle, low)
        children = count + np.arange(2 * len(names)).reshape(2, -1)
        count += children.size
        tree = [[np.concatenate([*a, np.full(children.size, a[0].dtype.type(e))])] for a, e in zip(tree, (-1, 0, -1, -1, 0))]
        for (column,), found in zip(tree, (feature, middle, *children)):
            column[names] = found
        # First the left children of all nodes, then the right ones, and still in order of values.
        node = np.repeat(np.arange(len(names)), np.diff(starts, append=len(rows)))
        goes = np.zeros(len(y), bool)
        goes[rows] = columns[feature[node], rows] > middle[node]
        right = np.add.reduceat(goes[rows].astype(int), starts)
        size = np.concatenate([np.diff(starts, append=len(rows)) - right, right])
        orders = [np.concatenate([o[~side], o[side]]) for o in orders for side in [goes[o]]]
        names, starts = children.ravel(), np.cumsum(size) - size
    return dict(zip(("feature", "threshold", "left", "right", "value"), (a for a, in tree), strict=True))


def leaves(nodes: Nodes, X: np.ndarray) -> np.ndarray:
    """The leaf that each row falls into."""
    node, rows = np.zeros(len(X), int), np.arange(len(X))
    while len(rows := rows[nodes["feature"][node[rows]] >= 0]):
        at = node[rows]
        goes = X[rows, nodes["feature"][at]] > nodes["threshold"][at]
        node[rows] = np.where(goes, nodes["right"][at], nodes["left"][at])
    return node


def _root() -> Nodes:
    return {"feature": np.array([-1]), "threshold": np.zeros(1), "left": np.array([-1]), "right": np.array([-1])}


def _by_root(tree: int, root: np.ndarray, table: np.ndarray) -> pd.DataFrame:
    """The rows of ``table`` packed into one value for each root; ``at`` tells which rows those are."""
    order = np.argsort(root, kind="stable")
    roots, first = np.unique(root[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    return pd.DataFrame({"tree": tree, "root": roots, "at": parts, "rows": [table[at].T.tobytes() for at in parts]})


def _unpacked(rows: pd.Series, width: int) -> np.ndarray:
    return np.concatenate([np.frombuffer(part).reshape(width, -1).T for part in rows])


def _split_large_nodes(data: DataFrame, xcols: list[str], trees: int, node_rows: int) -> tuple[list[Nodes], list[tuple]]:
    """The upper part of each tree, and single leaves (``SUBTREE`` rows) for large nodes that can't be split."""
    tops, ended = [_root() for _ in range(trees)], []
    open_nodes = {(t, 0) for t in range(trees)} if data.count() > node_rows else set()
    thresholds = candidate_thresholds(data, xcols, BINS) if open_nodes else []
    # Sums of a node: first those of all its rows, then those of each bin but the lowest, feature by feature.
    ends = np.cumsum([1, *map(len, thresholds)])

    while open_nodes:
        wanted = {tree: np.array(sorted(n for t, n in open_nodes if t == tree)) for tree in sorted({t for t, _ in open_nodes})}

        def sums(batches: Iterator[pd.DataFrame], wanted=wanted) -> Iterator[pd.DataFrame]:
            found = {tree: np.zeros((2, len(nodes) * ends[-1])) for tree, nodes in wanted.items()}
            for pdf in batches:
                X, y, drawn = pdf[xcols].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float), _drawn(pdf)
                bins = np.column_stack([np.searchsorted(t, X[:, j], side="left") for j, t in enumerate(thresholds)])
                row, feature = np.nonzero(bins)
                place = np.concatenate([np.zeros(len(X), int), ends[feature] + bins[row, feature] - 1])
                row = np.concatenate([np.arange(len(X)), row])
                for tree, nodes in wanted.items():
                    node = leaves(tops[tree], X)
                    at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
                    weight = drawn[:, tree] * (nodes[at] == node).astype(float)
                    key = (at * ends[-1])[row] + place
                    for total, part in zip(found[tree], (weight * y, weight)):
                        total += np.bincount(key, weights=part[row], minlength=len(total))
            for tree, nodes in wanted.items():
                parts = found[tree].reshape(2, len(nodes), -1)
                yield pd.DataFrame({"tree": tree, "node": nodes, "sums": [parts[:, i].tobytes() for i in range(len(nodes))]})

        def choose(pdf: pd.DataFrame) -> pd.DataFrame:
            s, w = sum(np.frombuffer(part).reshape(2, -1) for part in pdf["sums"])
            best = (-np.inf, -1, -1, 0.0)
            for j, (low, high) in enumerate(zip(ends[:-1], ends[1:])):
                rs, rw = (np.cumsum(c[low:high][::-1])[::-1] for c in (s, w))
                cuts = np.flatnonzero((rw > 0) & (rw < w[0]))
                gain = rs[cuts] ** 2 / rw[cuts] + (s[0] - rs[cuts]) ** 2 / (w[0] - rw[cuts])
                if len(cuts) and gain.max() > best[0]:
                    k = cuts[gain.argmax()]
                    best = (gain.max(), j, k, w[0] - rw[k])
            return pd.DataFrame([(*pdf[["tree", "node"]].iloc[0], s[0], w[0], *best[1:])], columns=["tree", "node", "s", "w", "feature", "bin", "low"])

        parts = data.mapInPandas(sums, "tree int, node int, sums binary").groupBy("tree", "node")
        found = parts.applyInPandas(choose, "tree int, node int, s double, w double, feature int, bin int, low double")
        open_nodes = set()
        for row in found.collect():
            if row["feature"] < 0:
                ended.append((row["tree"], row["node"], [-1], [0.0], [-1], [-1], [row["s"] / row["w"]]))
                continue
            top, feature, bin_, low = tops[row["tree"]], row["feature"], row["bin"], row["low"]
            children = len(top["feature"]), len(top["feature"]) + 1
            for name, value in zip(top, (feature, float(thresholds[feature][bin_]), *children), strict=True):
                top[name][row["node"]] = value
                top[name] = np.append(top[name], [0, 0] if name == "threshold" else [-1, -1])
            open_nodes |= {(row["tree"], c) for c, n in zip(children, (low, row["w"] - low)) if n > node_rows}
    return tops, ended


def _drawn(pdf: pd.DataFrame) -> np.ndarray:
    """How often each row is in the sample of each tree."""
    return np.frombuffer(b"".join(pdf["drawn"]), np.uint8).reshape(len(pdf), -1)


@dataclass
class ForestModel:
    """Upper parts of the trees, and where the table with all parts lies; upper parts have the root -1 there."""

    features: list[str]
    key: str
    tops: list[Nodes]
    path: str

    @classmethod
    def load(cls, path: str, features: list[str], key: str) -> ForestModel:
        """A forest that was fitted before, from its table at ``path``."""
        rows = SparkSession.active().read.schema(SUBTREE).parquet(path).where("root < 0").orderBy("tree").collect()
        return cls(features, key, [{name: np.array(row[name]) for name in _root()} for row in rows], path)

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """``df`` with the mean prediction of all trees; its key must tell rows apart."""
        subtrees = df.sparkSession.read.schema(SUBTREE).parquet(self.path).where("root >= 0")
        rows = df.select(F.col(self.key).alias("key"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(self.features)])
        kind, tops, xcols = rows.schema["key"].dataType.simpleString(), self.tops, rows.columns[1:]

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                X = pdf[xcols].to_numpy(dtype=float)
                for tree, top in enumerate(tops):
                    root, n = np.unique(leaves(top, X), return_counts=True)
                    yield pd.DataFrame({"tree": tree, "root": root, "n": n})

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                X, keys = pdf[xcols].to_numpy(dtype=float), pdf["key"].to_numpy()
                for tree, top in enumerate(tops):
                    packed = _by_root(tree, leaves(top, X), X)
                    yield packed.assign(keys=[keys[at] for at in packed["at"]]).drop(columns="at")

        def ask(rows: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
            if not len(rows) or not len(subtree):
                return pd.DataFrame({"key": [], "p": []})
            nodes = {c: np.asarray(subtree[c].iloc[0]) for c in ("feature", "threshold", "left", "right", "value")}
            p = nodes["value"][leaves(nodes, _unpacked(rows["rows"], len(xcols)))]
            return pd.DataFrame({"key": np.concatenate(list(rows["keys"])), "p": p})

        # A subtree is sent once for so many rows that reach it.
        sizes = rows.mapInPandas(count, "tree int, root int, n long").groupBy("tree", "root").agg(F.ceil(F.sum("n") / NODE_ROWS).alias("blocks"))
        sizes = sizes.persist()
        sent = rows.mapInPandas(send, f"tree int, root int, rows binary, keys array<{kind}>").join(sizes, ["tree", "root"])
        sent = sent.withColumn("block", F.pmod(F.xxhash64("keys"), F.col("blocks"))).drop("blocks")
        parts = subtrees.join(sizes, ["tree", "root"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        place = ["tree", "root", "block"]
        asked = sent.groupBy(*place).cogroup(parts.groupBy(*place)).applyInPandas(ask, f"key {kind}, p double")
        return df.join(asked.groupBy(F.col("key").alias(self.key)).agg(F.avg("p").alias(name)), self.key, "left")


def fit_random_forest(df: DataFrame, features: Sequence[str], label: str, key: str, trees: int = 100, seed: int = 42,
                      node_rows: int = NODE_ROWS) -> ForestModel:
    """Bagged trees with every feature considered at every split; ``key`` names the rows, whatever their order."""
    xcols = [f"x{i}" for i in range(len(features))]
    data = df.select(F.col(key).cast("string").alias("key"), F.col(label).cast("double").alias("y"),
                     *[F.col(c).cast("double").alias(x) for c, x in zip(features, xcols)])
    tasks = max(trees, df.sparkSession.sparkContext.defaultParallelism)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            drawn = np.column_stack([draws(pdf["key"], tree, seed) for tree in range(trees)]).astype(np.uint8)
            place = pd.util.hash_array(pdf["key"].to_numpy(dtype=object), categorize=False) >> np.uint64(11)
            yield pdf.drop(columns="key").assign(place=place.astype(float), drawn=[row.tobytes() for row in drawn])

    # Parts of bounded size, as each one keeps sums of all large nodes.
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-data.count() // PART_ROWS))
    schema = f"y double, {', '.join(f'{x} double' for x in xcols)}, place double, drawn binary"
    data = data.repartition(parts).mapInPandas(draw, schema).persist()
    tops, ended = _split_large_nodes(data, xcols, trees, node_rows)
    done = {(t, n) for t, n, *_ in ended}

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            table, drawn = pdf[[*xcols, "y", "place"]].to_numpy(dtype=float), _drawn(pdf)
            for tree in range(trees):
                node, weight = leaves(tops[tree], table), drawn[:, tree]
                keep = (weight > 0) & ~np.isin(node, [n for t, n in done if t == tree])
                yield _by_root(tree, node[keep], np.column_stack([table[keep], weight[keep]])).drop(columns="at")

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        # A fixed order of rows gives the same tree on every run, also where sums are rounded.
        table = _unpacked(pdf["rows"], len(xcols) + 3)
        X, (y, place, w) = table[:, :-3], table[:, -3:].T
        order = np.lexsort([w, y, place])
        nodes = grow_tree(X[order], y[order], w[order])
        return pd.DataFrame([{"tree": pdf["tree"].iloc[0], "root": pdf["root"].iloc[0], **nodes}])

    samples = data.mapInPandas(sample, "tree int, root int, rows binary").repartition(tasks, "tree", "root")
    grown = samples.groupBy("tree", "root").applyInPandas(grow, SUBTREE)
    path = new_run_path(df.sparkSession, "models", "random_forest")
    upper = [(t, -1, *[top[name].tolist() for name in _root()], []) for t, top in enumerate(tops)]
    grown.unionByName(df.sparkSession.createDataFrame(ended + upper, SUBTREE)).write.parquet(path)
    data.unpersist()
    return ForestModel(list(features), key, tops, path)
