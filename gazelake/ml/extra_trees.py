"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006) grown on Spark.

MLlib has no such estimator: its forests search for the best threshold, while
here each node draws ``max_features`` features and *one random threshold* per
feature, uniformly between the feature's smallest and largest value among the
node's rows, and keeps the draw with the largest Gini decrease. Every tree sees
all training rows (no resampling).

In a cross-validation with rows that fit one task, each task grows some of a fold's trees on
all its rows (``_grown_votes``), all folds in one job.

Else all trees grow together, one depth level at a time, in two distributed passes
per level:

1. per (tree, node, drawn feature): the feature's min and max, and the node's
   class counts -- the driver then draws thresholds;
2. per (tree, node, drawn feature, side, class): row counts -- the driver then
   keeps the split with the lowest weighted child impurity.

Each pass maps every partition of the training rows to dense numpy partial
statistics (bounded by the forest's size, not the data's) and tree-reduces
them. The driver holds only the forest itself. Prediction broadcasts the
forest and runs vectorised in ``mapInPandas``.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazelake.ml.grown_trees import GROUP_ROWS
from gazelake.ml.trees import ScoreClasses
from gazelake.session import written_once

try:
    from pyspark import cloudpickle

    # Ship this module's task functions by value, so executors need not have
    # the package installed to grow or apply a forest.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _descend(x: np.ndarray, feat: np.ndarray, thr: np.ndarray, levels: int) -> np.ndarray:
    """Node index (per tree, per row) after ``levels`` splits; -1 once a leaf is reached."""
    t_count = feat.shape[0]
    r_count = x.shape[0]
    node = np.zeros((t_count, r_count), dtype=np.int64)
    tt = np.arange(t_count)[:, None]
    rr = np.arange(r_count)[None, :]
    for _ in range(levels):
        active = node >= 0
        safe = np.where(active, node, 0)
        f = feat[tt, safe]
        split = active & (f >= 0)
        xv = x[rr, np.where(f >= 0, f, 0)]
        go = xv > thr[tt, safe]
        node = np.where(split, 2 * safe + 1 + go, -1)
    return node


def _leaf_of(x: np.ndarray, feat: np.ndarray, thr: np.ndarray, depth: int) -> np.ndarray:
    """Leaf node index per (tree, row)."""
    t_count = feat.shape[0]
    node = np.zeros((t_count, x.shape[0]), dtype=np.int64)
    tt = np.arange(t_count)[:, None]
    rr = np.arange(x.shape[0])[None, :]
    for _ in range(depth):
        f = feat[tt, node]
        split = f >= 0
        xv = x[rr, np.where(split, f, 0)]
        go = xv > thr[tt, node]
        node = np.where(split, 2 * node + 1 + go, node)
    return node


def _draws(seed: int, trees: int, depth: int, p: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The features and the places of their thresholds (0 to 1) that each node of each tree tries, as ``_grow`` draws them."""
    rng, features, places = np.random.default_rng(seed), [], []
    for width in 2 ** np.arange(depth):
        features.append([[rng.choice(p, size=slots, replace=False) for _ in range(width)] for _ in range(trees)])
        places.append(rng.random((trees, width, slots)))
    return np.concatenate(features, 1), np.concatenate(places, 1)


def _grown_votes(x: np.ndarray, y: np.ndarray, train: np.ndarray, test: np.ndarray, classes: int, features: np.ndarray, places: np.ndarray, least: int) -> np.ndarray:
    """Grows a tree on the rows ``train``; returns the shares of the classes in the leaf of each row of ``test``.

    ``x`` holds one array per feature.
    """
    shares = np.zeros((len(y), classes))
    open_nodes = [(0, train, test)]
    while open_nodes:
        node, rows, others = open_nodes.pop()
        if not len(others):
            continue
        sizes = np.bincount(y[rows], minlength=classes)
        best = None
        if node < len(features) and len(rows) >= least and (sizes > 0).sum() > 1:
            side = np.zeros((len(features[node]), 2, classes), np.float32)
            thresholds = np.full(len(side), np.nan)
            for s, (f, place) in enumerate(zip(features[node], places[node])):
                v = x[f][rows]
                low, high = v.min(), v.max()
                if high > low:
                    thresholds[s] = low + place * (high - low)
                    side[s] = np.bincount(y[rows] + classes * (v > thresholds[s]), minlength=2 * classes).reshape(2, classes)
            n_side = side.sum(axis=2)
            with np.errstate(divide="ignore", invalid="ignore"):
                gini = 1.0 - np.nansum((side / n_side[..., None]) ** 2, axis=2)
            impurity = np.where(np.isnan(thresholds), np.inf, np.where(n_side > 0, n_side * gini, 0.0).sum(axis=1))
            best = int(np.argmin(impurity)) if np.isfinite(impurity).any() else None
        if best is None:
            shares[others] = sizes / max(1, len(rows))
            continue
        column, threshold = x[features[node][best]], thresholds[best]
        up, others_up = column[rows] > threshold, column[others] > threshold
        open_nodes += [(2 * node + 1, rows[~up], others[~others_up]), (2 * node + 2, rows[up], others[others_up])]
    return shares[test]


# Trees that one task grows.
TREES_PER_TASK = 100

# Training rows per task in the statistics passes.
ROWS_PER_TASK = 50_000


class ExtraTreesClassifier:
    def __init__(
        self,
        features: Sequence[str],
        label: str,
        trees: int = 1000,
        max_depth: int = 4,
        max_features: int = 3,
        seed: int = 0,
        min_samples_split: int = 2,
    ):
        self.features, self.label = list(features), label
        self.trees, self.max_depth, self.max_features = trees, max_depth, max_features
        self.seed, self.min_samples_split = seed, min_samples_split

    # -- distributed passes -------------------------------------------------

    def _reduce(self, rows: DataFrame, mapper, combine):
        blobs = rows.rdd.mapPartitions(mapper)
        if blobs.getNumPartitions() == 0:
            return None
        return blobs.treeReduce(combine, depth=2) if blobs.getNumPartitions() > 1 else blobs.reduce(combine)

    def fit(self, df: DataFrame, classes: ScoreClasses | None = None) -> "ExtraTreesModel":
        classes = classes or ScoreClasses(df, self.label)
        data = classes.index(df.select(*self.features, self.label), "_y").select(
            *[F.col(c).cast("double") for c in self.features], F.col("_y").cast("int")
        ).filter(F.col("_y") >= 0)
        # Each task returns statistics the size of the forest, so use only as
        # many partitions as the rows need.
        n_rows = data.count()
        parts = max(1, min(data.rdd.getNumPartitions(), -(-n_rows // ROWS_PER_TASK)))
        data = data.coalesce(parts).persist()
        try:
            return self._grow(data, classes)
        finally:
            data.unpersist()

    def _grow(self, data: DataFrame, classes: ScoreClasses) -> "ExtraTreesModel":
        p = len(self.features)
        c_count = len(classes.values)
        t_count, depth, s_count = self.trees, self.max_depth, min(self.max_features, p)
        n_nodes = 2 ** (depth + 1) - 1
        feat = np.full((t_count, n_nodes), -1, dtype=np.int64)
        thr = np.zeros((t_count, n_nodes))
        counts = np.zeros((t_count, n_nodes, c_count))
        rng = np.random.default_rng(self.seed)
        sc = data.sparkSession.sparkContext

        def rows_to_arrays(it):
            rows = list(it)
            if not rows:
                return None, None
            arr = np.array([tuple(r) for r in rows], dtype=float)
            return arr[:, :p], arr[:, p].astype(np.int64)

        for level in range(depth):
            width = 2**level
            first = width - 1
            cand = np.stack([
                np.stack([rng.choice(p, size=s_count, replace=False) for _ in range(width)])
                for _ in range(t_count)
            ])  # (T, width, S)
            b_feat, b_thr, b_cand = sc.broadcast(feat), sc.broadcast(thr), sc.broadcast(cand)

            def pass_a(it, level=level, width=width, first=first):
                x, y = rows_to_arrays(it)
                mins = np.full((t_count, width, s_count), np.inf)
                maxs = np.full((t_count, width, s_count), -np.inf)
                cnt = np.zeros((t_count, width, c_count), dtype=np.float32)
                if x is not None:
                    node = _descend(x, b_feat.value, b_thr.value, level)
                    tt, rr = np.nonzero(node >= 0)
                    loc = node[tt, rr] - first
                    np.add.at(cnt, (tt, loc, y[rr]), 1.0)
                    fs = b_cand.value[tt, loc]  # (K, S)
                    vals = x[rr[:, None], fs]
                    for s in range(s_count):
                        np.minimum.at(mins, (tt, loc, np.full_like(tt, s)), vals[:, s])
                        np.maximum.at(maxs, (tt, loc, np.full_like(tt, s)), vals[:, s])
                yield (mins, maxs, cnt)

            def comb_a(a, b):
                return (np.minimum(a[0], b[0]), np.maximum(a[1], b[1]), a[2] + b[2])

            mins, maxs, cnt = self._reduce(data, pass_a, comb_a)
            counts[:, first : first + width] = cnt
            total = cnt.sum(axis=2)
            pure = (cnt > 0).sum(axis=2) <= 1
            can = (total >= self.min_samples_split) & ~pure
            valid = can[:, :, None] & (maxs > mins) & np.isfinite(mins)
            with np.errstate(invalid="ignore"):
                draws = np.where(valid, mins + rng.random(mins.shape) * (maxs - mins), np.nan)
            b_draw = sc.broadcast(draws)

            def pass_b(it, level=level, width=width, first=first):
                x, y = rows_to_arrays(it)
                side = np.zeros((t_count, width, s_count, 2, c_count), dtype=np.float32)
                if x is not None:
                    node = _descend(x, b_feat.value, b_thr.value, level)
                    tt, rr = np.nonzero(node >= 0)
                    loc = node[tt, rr] - first
                    fs = b_cand.value[tt, loc]
                    vals = x[rr[:, None], fs]
                    th = b_draw.value[tt, loc]  # (K, S)
                    for s in range(s_count):
                        ok = ~np.isnan(th[:, s])
                        go = (vals[ok, s] > th[ok, s]).astype(np.int64)
                        np.add.at(side, (tt[ok], loc[ok], np.full(ok.sum(), s), go, y[rr[ok]]), 1.0)
                yield side

            side = self._reduce(data, pass_b, lambda a, b: a + b)
            n_side = side.sum(axis=4)  # (T, W, S, 2)
            with np.errstate(divide="ignore", invalid="ignore"):
                gini = 1.0 - np.nansum((side / n_side[..., None]) ** 2, axis=4)
            impurity = np.where(n_side > 0, n_side * gini, 0.0).sum(axis=3)  # (T, W, S)
            impurity = np.where(np.isnan(draws), np.inf, impurity)
            best = np.argmin(impurity, axis=2)  # first slot wins ties
            has = np.isfinite(np.take_along_axis(impurity, best[..., None], axis=2)[..., 0])
            tt, ww = np.nonzero(has)
            node_ids = first + ww
            feat[tt, node_ids] = cand[tt, ww, best[tt, ww]]
            thr[tt, node_ids] = draws[tt, ww, best[tt, ww]]
            if level == depth - 1:
                chosen = side[tt, ww, best[tt, ww]]  # (K, 2, C)
                counts[tt, 2 * node_ids + 1] = chosen[:, 0]
                counts[tt, 2 * node_ids + 2] = chosen[:, 1]
            for b in (b_feat, b_thr, b_cand, b_draw):
                b.unpersist()

        with np.errstate(divide="ignore", invalid="ignore"):
            prob = counts / counts.sum(axis=2, keepdims=True)
        prob = np.nan_to_num(prob)
        return ExtraTreesModel(self.features, classes, feat, thr, prob, depth)

    def cross_val_predict(self, df: DataFrame, fold_col: str = "fold") -> DataFrame:
        """Held-out predictions: one forest per fold, grown without that fold."""
        folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())
        if df.count() <= GROUP_ROWS:
            return self._predict_folds(df, fold_col, folds)
        out = None
        base_seed = self.seed
        for f in folds:
            est = ExtraTreesClassifier(
                self.features, self.label, self.trees, self.max_depth, self.max_features,
                base_seed + int(f), self.min_samples_split,
            )
            model = est.fit(df.filter(F.col(fold_col) != f))
            pred = model.transform(df.filter(F.col(fold_col) == f))
            out = pred if out is None else out.unionByName(pred)
        return out

    def _predict_folds(self, df: DataFrame, fold_col: str, folds: list) -> DataFrame:
        """All folds in one job. A task has all rows and grows some of a fold's trees."""
        values = np.array(sorted(r[0] for r in df.select(F.col(self.label).cast("double")).distinct().collect() if r[0] is not None))
        numbered = written_once(df.withColumn("_row", F.monotonically_increasing_id()), "tree-rows")
        p, trees, depth, least, seed = len(self.features), self.trees, self.max_depth, self.min_samples_split, self.seed
        slots = min(self.max_features, p)

        def votes(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            fold, first = key
            group = group.sort_values("row")
            x = np.ascontiguousarray(np.stack(group["x"].to_numpy()).T)
            label = group["label"].to_numpy(float)
            y, test = np.searchsorted(values, label), np.flatnonzero(group["fold"] == fold)
            train = np.flatnonzero((group["fold"] != fold) & ~np.isnan(label))
            features, places = _draws(seed + int(fold), trees, depth, p, slots)
            shares = np.zeros((len(test), len(values)))
            for tree in range(first, min(trees, first + TREES_PER_TASK)):
                shares += _grown_votes(x, y, train, test, len(values), features[tree], places[tree], least)
            return pd.DataFrame({"row": group["row"].to_numpy()[test], "shares": list(shares)})

        starts = range(0, trees, TREES_PER_TASK)
        rows = numbered.select(
            F.explode(F.array(*map(F.lit, folds))).alias("test"), F.col("_row").alias("row"), F.col(fold_col).alias("fold"),
            F.col(self.label).cast("double").alias("label"), F.array(*(F.col(c).cast("double") for c in self.features)).alias("x"),
        ).select("*", F.explode(F.array(*map(F.lit, starts))).alias("first"))
        parts = rows.repartition(max(1, len(folds) * len(starts)), "test", "first").groupBy("test", "first").applyInPandas(votes, "row long, shares array<double>")
        total = F.aggregate(F.collect_list("shares"), F.array_repeat(F.lit(0.0), len(values)), lambda a, b: F.zip_with(a, b, lambda u, v: u + v))
        sums = parts.groupBy("row").agg(F.transform(total, lambda v: F.round(v, 9)).alias("sums"))
        kinds = F.array(*(F.lit(float(v)) for v in values))
        best = F.element_at(kinds, F.array_position("sums", F.array_max("sums")).cast("int"))
        return numbered.join(sums.select(F.col("row").alias("_row"), best.alias("prediction")), "_row").drop("_row")


class ExtraTreesModel:
    def __init__(self, features, classes: ScoreClasses, feat, thr, prob, depth):
        self.features, self.classes = features, classes
        self.feat, self.thr, self.prob, self.depth = feat, thr, prob, depth

    def save(self) -> bytes:
        return pickle.dumps((self.features, self.classes.values, self.feat, self.thr, self.prob, self.depth))

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        sc = df.sparkSession.sparkContext
        b = sc.broadcast((self.feat, self.thr, self.prob, self.depth, np.array(self.classes.values, dtype=float)))
        feats = list(self.features)
        schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.DoubleType())])

        def predict(batches):
            feat, thr, prob, depth, values = b.value
            for pdf in batches:
                if len(pdf) == 0:
                    yield pdf.assign(**{out: pd.Series(dtype=float)})
                    continue
                x = pdf[feats].to_numpy(dtype=float)
                leaf = _leaf_of(x, feat, thr, depth)  # (T, R)
                mean_prob = prob[np.arange(feat.shape[0])[:, None], leaf].mean(axis=0)  # (R, C)
                yield pdf.assign(**{out: values[np.argmax(mean_prob, axis=1)]})

        return df.mapInPandas(predict, schema)
