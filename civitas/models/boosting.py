"""Gradient-boosted regression trees with absolute or Huber loss, built on Spark.

Friedman's gradient boosting: start from the training median; at every stage
grow a regression tree on the loss gradient, then set each leaf to the value
the loss prefers (the median of the leaf's residuals for absolute loss; the
median plus the mean clipped deviation for Huber loss).

The running prediction is a column of the persisted training rows.  Every few
trees the rows are checkpointed to the shared checkpoint folder; in between, a
tree's rows are derived from the last checkpoint by adding the trees grown since
(at most ``CHECKPOINT_EVERY``), never from the previous tree's cached rows.  So
plans stay one step deep (cached rows nested on cached rows make planning grow
with every tree) and a lost executor recomputes from the checkpoint.

Trees are grown in two phases, after PLANET (Panda et al., 2009).  While a node
holds more than ``local_rows`` rows it is split level by level: every partition
routes its rows through the partial tree and emits gradient histograms per
(node, feature, bin); a grouped sum reduces them, and only the reduced
histograms (bounded by nodes x features x bins, not by rows) reach the driver,
which picks each node's best split by squared-error reduction.  A node with at
most ``local_rows`` rows (a size known from its histogram, so the bound is
checked, not assumed) has its rows grouped into one task, which finishes the
whole subtree in memory with the same candidate thresholds and gain rule and
sets its leaves to medians.  Leaves left over from the distributed phase get the
same exact medians from counts of the values around an approximate one.  Split
candidates are per-feature quantile thresholds computed once.

If all training rows are that few, a task grows all trees of a fit, and the fits
of a grid search run side by side.  Every path gives the same model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators.stats import SKETCH_ACCURACY, quantiles
from civitas.session import work_dir

HIST_SCHEMA = "node long, feature int, bin int, sg double, sg2 double, cnt long"
SUBTREE_SCHEMA = "node long, local int, feature int, bin int, left int, right int, count double, value double"
# A node with at most this many rows is finished inside one task (about 40 MB for 40 features, a byte for each bin).
LOCAL_ROWS = 1_000_000
# Nodes of fewer rows have the sums of all features taken at once; larger ones take less memory and time feature by feature.
WIDE_ROWS = 1_000
# Relative gain difference below which two candidate splits count as tied.
TIE = 1e-9
# Trees between checkpoints of the training rows and their running prediction; it also bounds the plan depth.
CHECKPOINT_EVERY = 10


@dataclass
class Tree:
    """A binary tree: ``x[feature] <= threshold`` goes left; leaves have feature -1 and a value."""

    feature: list[int] = field(default_factory=lambda: [-1])
    threshold: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [-1])
    right: list[int] = field(default_factory=lambda: [-1])
    value: list[float] = field(default_factory=lambda: [0.0])
    depth: list[int] = field(default_factory=lambda: [0])
    count: list[float] = field(default_factory=lambda: [0.0])

    def arrays(self):
        return (np.array(self.feature), np.array(self.threshold), np.array(self.left), np.array(self.right),
                np.array(self.value))

    def leaves(self, X: np.ndarray) -> np.ndarray:
        feat, thr, left, right, _ = self.arrays()
        node = np.zeros(len(X), dtype=np.int64)
        for _ in range(max(self.depth) + 1):
            f = feat[node]
            inner = f >= 0
            if not inner.any():
                break
            idx = np.where(inner)[0]
            go_left = X[idx, f[idx]] <= thr[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
        return node

    def split(self, node: int, feature: int, threshold: float, counts: tuple[float, float]) -> tuple[int, int]:
        ids = []
        for n in counts:
            self.feature.append(-1)
            self.threshold.append(0.0)
            self.left.append(-1)
            self.right.append(-1)
            self.value.append(0.0)
            self.depth.append(self.depth[node] + 1)
            self.count.append(float(n))
            ids.append(len(self.feature) - 1)
        self.feature[node], self.threshold[node] = feature, float(threshold)
        self.left[node], self.right[node] = ids
        return ids[0], ids[1]


@dataclass
class BoostedModel:
    """Base value, learning rate and trees; predicts inside Spark tasks with a vectorized UDF."""

    features: list[str]
    base: float
    rate: float
    trees: list[Tree] = field(default_factory=list)
    params: dict = field(default_factory=dict)

    def tree_parts(self, X: np.ndarray, trees: Sequence[int] | None = None) -> list[np.ndarray]:
        """What each tree, or each of those numbered, adds to the base."""
        some = self.trees if trees is None else [self.trees[i] for i in trees]
        return [self.rate * np.array(t.value)[t.leaves(X)] for t in some]

    def predict_array(self, X: np.ndarray) -> np.ndarray:
        out = np.full(len(X), self.base, dtype=float)
        for part in self.tree_parts(X):
            out += part
        return out

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        model = self

        @F.pandas_udf(T.DoubleType())
        def predict(*cols: pd.Series) -> pd.Series:
            X = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
            return pd.Series(model.predict_array(X))

        return df.withColumn(name, predict(*[F.col(c).cast("double") for c in self.features]))

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "base": self.base, "rate": self.rate, "params": self.params,
                           "trees": [t.__dict__ for t in self.trees]})

    @classmethod
    def from_json(cls, text: str) -> "BoostedModel":
        d = json.loads(text)
        return cls(d["features"], d["base"], d["rate"], [Tree(**t) for t in d["trees"]], d["params"])

    def save(self, path: str) -> None:
        """Write the model as one JSON text file through Spark, so any shared filesystem works."""
        spark = SparkSession.active()
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, path: str) -> "BoostedModel":
        return cls.from_json(SparkSession.active().read.text(path).first()["value"])


def sized(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Repartition to about ``rows_per_partition`` rows per task: few tasks for small inputs, many for large."""
    n = df.count()
    return df.repartition(max(1, -(-n // rows_per_partition)))


def candidate_thresholds(df: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per feature, sorted distinct quantile values at 1/bins .. (bins-1)/bins (split points ``x <= t``).

    The features are stacked into ``(feature, value)`` rows and grouped by feature, so every partition
    ships one sketch per feature and the plan stays small however many features there are.
    """
    probs = [i / bins for i in range(1, bins)]
    pairs = ", ".join(f"{i}, cast(`{c}` as double)" for i, c in enumerate(features))
    long = df.selectExpr(f"stack({len(features)}, {pairs}) as (feature, v)")
    got = {r["feature"]: (r["q"], r["m"]) for r in long.groupBy("feature").agg(
        F.percentile_approx("v", probs, 10_000).alias("q"), F.max("v").alias("m")).collect()}
    out = []
    for i in range(len(features)):
        qs, top = got.get(i, (None, None))
        vals = sorted({float(v) for v in qs or [] if v is not None and (top is None or v < top)})
        out.append(np.array(vals, dtype=float))
    return out


def _gradient(loss: str, r: np.ndarray, delta: float) -> np.ndarray:
    if loss == "huber":
        return np.where(np.abs(r) <= delta, r, delta * np.sign(r))
    return np.sign(r)


def _lower_median(r: np.ndarray) -> float:
    """The order statistic ``percentile_approx(r, 0.5)`` returns when it is exact: rank ceil(n / 2)."""
    return float(np.partition(r, (len(r) + 1) // 2 - 1)[(len(r) + 1) // 2 - 1])


def _leaf_value(loss: str, r: np.ndarray, delta: float) -> float:
    med = _lower_median(r)
    if loss == "huber":
        d = r - med
        return med + float(np.mean(np.sign(d) * np.minimum(np.abs(d), delta)))
    return med


def _best_split(sg: np.ndarray, cnt: np.ndarray, G: float, G2: float, N: float, min_split: int):
    """Best ``(feature, bin, left rows, right rows)`` of one node, or None when the node stays a leaf.

    ``sg`` and ``cnt`` hold gradient sums and row counts by feature and bin; a split at bin ``k`` sends bins
    ``0..k`` left.  The first feature and bin with the largest gain win ties, and gains within ``TIE`` of each
    other count as tied, so sums added up in a different order pick the same split.
    """
    if N < min_split or N < 2 or G2 - G * G / N <= 1e-12 * max(1.0, G2):
        return None
    cg, cn = np.cumsum(sg, axis=1), np.cumsum(cnt, axis=1)
    ok = (cn >= 1) & (N - cn >= 1)
    gain = np.where(ok, cg * cg / np.maximum(cn, 1) + (G - cg) ** 2 / np.maximum(N - cn, 1) - G * G / N, -np.inf)
    best, feature = 1e-12, None
    for j, top in enumerate(gain.max(axis=1).tolist()):
        if top > best + TIE * abs(best):
            best, feature = top, j
    if feature is None:
        return None
    k = int(np.argmax(gain[feature] >= best - TIE * abs(best)))
    return feature, k, float(cn[feature, k]), float(N - cn[feature, k])


def _grow(tree: Tree, hist, thresholds, open_nodes, max_depth: int, min_split: int) -> list[int]:
    """Split every open node at its best threshold from the reduced histograms; return the new open nodes."""
    by_node: dict[int, np.ndarray] = {}
    shape = (3, len(thresholds), max(map(len, thresholds)) + 1)
    for r in hist:
        if r["node"] not in by_node:
            by_node[r["node"]] = np.zeros(shape)
        by_node[r["node"]][:, r["feature"], r["bin"]] += (r["sg"], r["sg2"], r["cnt"])
    nxt = []
    for node in sorted(open_nodes):
        per = by_node.get(node)
        if per is None or tree.depth[node] >= max_depth:
            continue
        G, G2, N = per[:, 0].sum(axis=1)
        best = _best_split(per[0], per[2], G, G2, N, min_split)
        if best is None:
            continue
        j, k, nl, nr = best
        children = tree.split(node, j, float(thresholds[j][k]), (nl, nr))
        # A child is examined again only if it may still be split: below the depth limit, with enough rows.
        nxt += [c for c in children if tree.depth[c] < max_depth and tree.count[c] >= max(min_split, 2)]
    return nxt


def _bin_sums(B: np.ndarray, idx: np.ndarray, gi: np.ndarray, stride: int) -> np.ndarray:
    """Gradient sums and row counts of one node by feature and bin."""
    n_feat = B.shape[1]
    if len(idx) < WIDE_ROWS:
        flat = (B[idx] + np.arange(n_feat) * stride).ravel()
        sums = np.bincount(flat, weights=np.repeat(gi, n_feat), minlength=n_feat * stride)
        return np.stack([sums, np.bincount(flat, minlength=n_feat * stride)]).reshape(2, n_feat, stride)
    out = np.empty((2, n_feat, stride))
    for j in range(n_feat):
        bins = B[:, j][idx].astype(np.intp)
        out[0, j], out[1, j] = np.bincount(bins, weights=gi, minlength=stride), np.bincount(bins, minlength=stride)
    return out


def _build_subtree(B: np.ndarray, r: np.ndarray, g: np.ndarray, sizes: list[int], depth0: int, loss: str,
                   delta: float, max_depth: int, min_split: int) -> tuple[list[tuple], list[tuple[int, np.ndarray]]]:
    """Grow one node's subtree in memory from bin indices ``B``, best in column order.

    Returns rows ``(local, feature, bin, left, right, count, value)``, and each leaf with its rows.  Nodes are numbered
    breadth first, so a parent always precedes its children.  Of two large siblings only the smaller one is summed up; the
    other has the rest of their parent's sums.
    """
    stride = max(sizes)
    nodes = [[-1, 0, -1, -1, float(len(r)), 0.0]]
    frontier = [(0, np.arange(len(r)), depth0, None)]
    leaves = []
    while frontier:
        nxt = []
        for local, idx, depth, sums in frontier:
            n = len(idx)
            best = None
            if depth < max_depth and n >= max(min_split, 2):
                gi = g[idx]
                if sums is None:
                    sums = _bin_sums(B, idx, gi, stride)
                best = _best_split(*sums, float(gi.sum()), float((gi * gi).sum()), float(n), min_split)
            if best is None:
                leaves.append((local, idx))
                continue
            j, k, _, _ = best
            go_left = B[idx, j] <= k
            ids = []
            parts = [idx[go_left], idx[~go_left]]
            known = [None, None]
            small = int(len(parts[1]) < len(parts[0]))
            if depth + 1 < max_depth and len(parts[1 - small]) >= max(min_split, WIDE_ROWS):
                known[small] = _bin_sums(B, parts[small], g[parts[small]], stride)
                known[1 - small] = sums - known[small]
            for part, of_part in zip(parts, known):
                nodes.append([-1, 0, -1, -1, float(len(part)), 0.0])
                ids.append(len(nodes) - 1)
                nxt.append((ids[-1], part, depth + 1, of_part))
            nodes[local][:4] = [j, k, ids[0], ids[1]]
        frontier = nxt
    for local, idx in leaves:
        nodes[local][5] = _leaf_value(loss, r[idx], delta)
    return [(i, *row) for i, row in enumerate(nodes)], leaves


def _subtree_builder(n_feat: int, sizes: list[int], depth_of: dict[int, int], loss: str, delta: float,
                     max_depth: int, min_split: int):
    """The grouped function that grows the subtree of one frontier node from its routed rows."""

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        root = int(pdf["node"].iloc[0])
        B = np.asfortranarray(pdf[[f"b{i}" for i in range(n_feat)]].to_numpy())
        r = pdf["r"].to_numpy(dtype=float)
        out, _ = _build_subtree(B, r, _gradient(loss, r, delta), sizes, depth_of[root], loss, delta, max_depth, min_split)
        frame = pd.DataFrame(out, columns=["local", "feature", "bin", "left", "right", "count", "value"])
        frame.insert(0, "node", root)
        return frame

    return finish


@dataclass(frozen=True)
class BoostSetting:
    """Loss and shape of a fit; ``min_split`` is the fewest rows a node needs to be split (every child keeps a row)."""

    loss: str = "huber"
    max_depth: int = 3
    min_split: int = 2
    rate: float = 0.1
    trees: int = 100
    huber_quantile: float = 0.9

    def empty_model(self, features: list[str], base: float) -> BoostedModel:
        params = {"loss": self.loss, "max_depth": self.max_depth, "min_split": self.min_split, "rate": self.rate,
                  "trees": self.trees}
        return BoostedModel(features, base, self.rate, params=params)


def _boost_in_memory(B: np.ndarray, y: np.ndarray, features: list[str], thresholds, s: BoostSetting) -> BoostedModel:
    """All trees of one fit from the bin indices of rows in memory."""
    model = s.empty_model(features, float(np.median(y)))
    sizes = [len(t) + 1 for t in thresholds]
    p = np.full(len(y), model.base)
    for _ in range(s.trees):
        r = y - p
        delta = float(np.quantile(np.abs(r), s.huber_quantile)) if s.loss == "huber" else 0.0
        nodes, leaves = _build_subtree(B, r, _gradient(s.loss, r, delta), sizes, 0, s.loss, delta, s.max_depth, s.min_split)
        names = SUBTREE_SCHEMA.replace(",", "").split()[::2]
        tree = Tree(count=[float(len(y))])
        _graft(tree, [dict(zip(names, (0, *node))) for node in nodes], thresholds, set())
        model.trees.append(tree)
        for local, idx in leaves:
            p[idx] += s.rate * nodes[local][-1]
    return model


def fit_boosted_many(df: DataFrame, features: Sequence[str], label: str, fits: Sequence[tuple[BoostSetting, int | None]],
                     fold: str | None = None, bins: int = 64, local_rows: int = LOCAL_ROWS,
                     checkpoint_every: int = CHECKPOINT_EVERY) -> list[BoostedModel]:
    """Fit several settings; a fit leaves out the rows whose ``fold`` column equals its number, if it has one.

    With at most ``local_rows`` rows each fit is one task; larger tables are fitted one after the other, each by
    jobs over all its rows.
    """
    feats = list(features)
    xcols = [f"x{i}" for i in range(len(feats))]
    out_of = F.col(fold).cast("int") if fold else F.lit(None).cast("int")
    data = df.select(*[F.col(c).cast("double").alias(x) for c, x in zip(feats, xcols)],
                     F.col(label).cast("double").alias("y"), out_of.alias("fold")).persist()
    try:
        large = data.count() > local_rows
        parts = {f: data if f is None else data.where(F.col("fold") != f) for _, f in fits}
        if large:
            named = [F.col(x).alias(c) for c, x in zip(feats, xcols)]
            return [_fit_by_levels(parts[f].select(*named, F.col("y").alias("_y")), feats, "_y", s, bins, local_rows,
                                   checkpoint_every) for s, f in fits]
        thresholds = {f: candidate_thresholds(part, xcols, bins) for f, part in parts.items()}

        def fit(pdf: pd.DataFrame) -> pd.DataFrame:
            i = int(pdf["fit"].iloc[0])
            model = _boost_in_memory(np.asfortranarray(pdf[xcols].to_numpy()), pdf["y"].to_numpy(dtype=float), feats,
                                     thresholds[fits[i][1]], fits[i][0])
            return pd.DataFrame({"fit": [i], "model": [model.to_json()]})

        def binned(batches):
            for pdf in batches:
                for f, cuts in thresholds.items():
                    part = pdf if f is None else pdf[pdf["fold"].notna() & (pdf["fold"] != f)]
                    out = pd.DataFrame({x: np.searchsorted(t, part[x].to_numpy(dtype=float), side="left")
                                        for x, t in zip(xcols, cuts)}).assign(y=part["y"].to_numpy(), without=-1 if f is None else f)
                    yield out

        # Bins take a byte each, so rows are cut into them before they are copied for every fit.
        bin_type = "tinyint" if bins <= 127 else "int"
        cut = data.mapInPandas(binned, ", ".join(f"{x} {bin_type}" for x in xcols) + ", y double, without int")
        wanted = {f: F.array(*[F.lit(i) for i, (_, of) in enumerate(fits) if of == f]) for f in thresholds}
        number = F.coalesce(*[F.when(F.col("without") == (-1 if f is None else f), ids) for f, ids in wanted.items()])
        copies = cut.select(*xcols, "y", F.explode(number).alias("fit")).repartition(len(fits), "fit")
        done = {r["fit"]: r["model"] for r in copies.groupBy("fit").applyInPandas(fit, "fit int, model string").collect()}
        return [BoostedModel.from_json(done[i]) for i in range(len(fits))]
    finally:
        data.unpersist()


def fit_boosted(df: DataFrame, features: Sequence[str], label: str, bins: int = 64, local_rows: int = LOCAL_ROWS,
                checkpoint_every: int = CHECKPOINT_EVERY, **setting) -> BoostedModel:
    """Fit boosted trees of one ``BoostSetting``.

    ``local_rows`` bounds the rows of a node whose subtree is finished inside one task (0 keeps every
    split distributed); both paths grow the same trees.
    """
    fits = [(BoostSetting(**setting), None)]
    return fit_boosted_many(df, features, label, fits, None, bins, local_rows, checkpoint_every)[0]


def _fit_by_levels(df: DataFrame, features: Sequence[str], label: str, setting: BoostSetting, bins: int,
                   local_rows: int, checkpoint_every: int) -> BoostedModel:
    """One fit by jobs over all rows, a level of a tree each."""
    spark = df.sparkSession
    loss, max_depth, min_split = setting.loss, setting.max_depth, setting.min_split
    rate, trees, huber_quantile = setting.rate, setting.trees, setting.huber_quantile
    feats = list(features)
    xcols = [f"x{i}" for i in range(len(feats))]
    data = sized(df.select(*[F.col(c).cast("double").alias(x) for c, x in zip(feats, xcols)],
                           F.col(label).cast("double").alias("y"))).persist()
    n_rows = data.count()
    (base,) = quantiles(data, "y", [0.5], rows_bound=n_rows)
    model = setting.empty_model(feats, float(base))
    thresholds = candidate_thresholds(data, xcols, bins)
    n_feat = len(thresholds)
    feat_ids = np.arange(n_feat)
    sizes = [len(t) + 1 for t in thresholds]
    stride = max(sizes)
    bin_type = "tinyint" if stride <= 127 else "int"
    sub_schema = "node long, " + ", ".join(f"b{i} {bin_type}" for i in range(n_feat)) + ", r double"

    def bins_of(X: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(thr, X[:, j], side="left") for j, thr in enumerate(thresholds)])

    def unpack(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return pdf[xcols].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float) - pdf["p"].to_numpy(dtype=float)

    # Training rows with the running prediction ``p``, replaced after every tree.  The copy a new one is
    # derived from is released once the new copy has been cached by the first job that reads it.
    anchor = data.withColumn("p", F.lit(float(base)))
    rows = anchor
    since: list[Tree] = []
    stale: list[DataFrame] = []

    def settle() -> None:
        while stale:
            stale.pop().unpersist()

    if checkpoint_every:
        work_dir(spark)
    for t in range(trees):
        delta = 0.0
        if loss == "huber":
            (delta,) = quantiles(rows.select(F.abs(F.col("y") - F.col("p")).alias("a")), "a", [huber_quantile],
                                 rows_bound=n_rows)
            delta = float(delta or 0.0)
            settle()
        tree = Tree()
        tree.count[0] = float(n_rows)
        valued: set[int] = set()
        frontier = [0] if n_rows >= max(min_split, 2) and max_depth > 0 else []
        while frontier:
            small = frozenset(n for n in frontier if tree.count[n] <= local_rows)
            large = frozenset(frontier) - small
            frontier = []
            if small:
                depth_of = {n: tree.depth[n] for n in small}

                def route(batches, tree=tree, small=small):
                    for pdf in batches:
                        X, r = unpack(pdf)
                        node = tree.leaves(X)
                        keep = np.isin(node, list(small))
                        if keep.any():
                            B = bins_of(X[keep])
                            out = pd.DataFrame(B, columns=[f"b{i}" for i in range(n_feat)])
                            out.insert(0, "node", node[keep])
                            out["r"] = r[keep]
                            yield out

                finish = _subtree_builder(n_feat, sizes, depth_of, loss, delta, max_depth, min_split)
                built = (rows.mapInPandas(route, sub_schema).groupBy("node").applyInPandas(finish, SUBTREE_SCHEMA)
                         .collect())
                settle()
                _graft(tree, built, thresholds, valued)
            if large:
                def histograms(batches, tree=tree, large=large, delta=delta):
                    for pdf in batches:
                        X, r = unpack(pdf)
                        node = tree.leaves(X)
                        keep = np.isin(node, list(large))
                        if not keep.any():
                            continue
                        X, g, node = X[keep], _gradient(loss, r[keep], delta), node[keep]
                        # One key per (node, feature, bin) for all features at once, then three bincounts.
                        key = (node[:, None] * n_feat + feat_ids[None, :]) * stride + bins_of(X)
                        uniq, inv = np.unique(key.ravel(), return_inverse=True)
                        gg = np.repeat(g, n_feat)
                        yield pd.DataFrame({
                            "node": uniq // (n_feat * stride), "feature": ((uniq // stride) % n_feat).astype(np.int32),
                            "bin": (uniq % stride).astype(np.int32), "sg": np.bincount(inv, weights=gg),
                            "sg2": np.bincount(inv, weights=gg * gg), "cnt": np.bincount(inv)})

                hist = (rows.mapInPandas(histograms, HIST_SCHEMA).groupBy("node", "feature", "bin")
                        .agg(F.sum("sg").alias("sg"), F.sum("sg2").alias("sg2"), F.sum("cnt").alias("cnt")).collect())
                settle()
                frontier = _grow(tree, hist, thresholds, large, max_depth, min_split)
        _set_leaf_values(rows, xcols, tree, loss, delta, valued)
        settle()
        model.trees.append(tree)
        if t + 1 == trees:
            break
        since.append(tree)
        advanced = _advance(anchor, xcols, since, rate)
        if rows is not anchor:
            stale.append(rows)
        if checkpoint_every and len(since) == checkpoint_every:
            # Written to the shared checkpoint folder: a lost executor recomputes from here, not from tree 0.
            stale += [anchor, advanced]
            anchor = rows = advanced.checkpoint(eager=True).persist()
            since = []
        else:
            rows = advanced
    settle()
    rows.unpersist()
    anchor.unpersist()
    data.unpersist()
    return model


def _graft(tree: Tree, built, thresholds, valued: set[int]) -> None:
    """Attach subtrees grown in tasks below their frontier nodes, numbering new nodes in the tree."""
    by_root: dict[int, list] = {}
    for r in built:
        by_root.setdefault(int(r["node"]), []).append(r)
    for root in sorted(by_root):
        rows = sorted(by_root[root], key=lambda r: r["local"])
        count = {r["local"]: r["count"] for r in rows}
        ids = {0: root}
        for r in rows:
            node = ids[r["local"]]
            if r["feature"] >= 0:
                left, right = tree.split(node, int(r["feature"]), float(thresholds[r["feature"]][r["bin"]]),
                                         (count[r["left"]], count[r["right"]]))
                ids[r["left"]], ids[r["right"]] = left, right
            else:
                tree.value[node] = float(r["value"])
                valued.add(node)


def _advance(rows: DataFrame, xcols, trees: list[Tree], rate: float) -> DataFrame:
    """The same rows with the trees' contributions added to the running prediction in order, persisted."""
    trees = list(trees)

    def add(batches, trees=trees):
        values = [np.array(tree.value) for tree in trees]
        for pdf in batches:
            X = pdf[xcols].to_numpy(dtype=float)
            p = pdf["p"].to_numpy(dtype=float)
            for tree, v in zip(trees, values):
                p = p + rate * v[tree.leaves(X)]
            pdf["p"] = p
            yield pdf

    return rows.mapInPandas(add, rows.schema).persist()


def _leaf_medians(resid: DataFrame) -> dict[int, float]:
    """Exact lower median of ``r`` for each ``leaf``: values near an approximate median are counted and summed up."""
    width = 4.0 / SKETCH_ACCURACY
    near = resid.groupBy("leaf").agg(
        F.count("r").alias("n"), F.percentile_approx("r", [0.5 - width, 0.5 + width], SKETCH_ACCURACY).alias("q"))
    # One row per leaf of one tree; all values below the lower bound count as one null, which comes first.
    value = F.when(F.col("r") >= F.col("q")[0], F.col("r"))
    counts = (resid.join(F.broadcast(near), "leaf").where(F.col("r") <= F.col("q")[1])
              .groupBy("leaf", "n", value.alias("v")).agg(F.count(F.lit(1)).alias("c")))
    upto = F.sum("c").over(Window.partitionBy("leaf").orderBy(F.col("v").asc_nulls_first()))
    found = counts.withColumn("upto", upto).where(2 * F.col("upto") >= F.col("n")).groupBy("leaf").agg(F.min("v").alias("m"))
    return {r["leaf"]: float(r["m"]) for r in found.collect()}


def _set_leaf_values(rows: DataFrame, xcols, tree: Tree, loss: str, delta: float, valued: set[int]) -> None:
    """Leaf value = median residual of the leaf (absolute loss), plus the mean clipped deviation (Huber).

    Only leaves the in-task phase did not already set are computed here.
    """
    open_leaves = [i for i, f in enumerate(tree.feature) if f < 0 and i not in valued]
    if not open_leaves:
        return
    wanted = frozenset(open_leaves)

    def leaf_resid(batches, tree=tree):
        for pdf in batches:
            X = pdf[xcols].to_numpy(dtype=float)
            leaf = tree.leaves(X)
            keep = np.isin(leaf, list(wanted))
            if keep.any():
                r = pdf["y"].to_numpy(dtype=float) - pdf["p"].to_numpy(dtype=float)
                yield pd.DataFrame({"leaf": leaf[keep], "r": r[keep]})

    resid = rows.mapInPandas(leaf_resid, "leaf long, r double")
    med = _leaf_medians(resid)
    values = dict(med)
    if loss == "huber" and med:
        # A lookup array over node ids (at most 2^(depth+1) entries) turns each residual into its clipped deviation.
        lookup = np.zeros(len(tree.feature))
        for leaf, m in med.items():
            lookup[int(leaf)] = m

        def clipped(batches):
            for pdf in batches:
                d = pdf["r"].to_numpy(dtype=float) - lookup[pdf["leaf"].to_numpy()]
                yield pd.DataFrame({"leaf": pdf["leaf"], "c": np.sign(d) * np.minimum(np.abs(d), delta)})

        for r in resid.mapInPandas(clipped, "leaf long, c double").groupBy("leaf").agg(F.avg("c").alias("c")).collect():
            values[r["leaf"]] = med[r["leaf"]] + float(r["c"])
    for leaf, v in values.items():
        tree.value[int(leaf)] = v
