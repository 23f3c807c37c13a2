"""Trees grown until their leaves are pure, for many tasks at once.

A task is a training and a test part of the same rows, with its own features: one fold of a
cross-validation, or one size of a feature set. All trees of all tasks grow in a single Spark job,
with one group of rows for every few trees. Splits are exact: every cut between two distinct
values is tried, and there is no limit on depth.

Trees on few rows grow node by node. On many rows all nodes of a level are split together, by sorting
their rows at once, so the time follows the rows and levels, not the number of nodes.

A group must fit one task's memory. Where a task trains on more than ``GROUP_ROWS`` rows, shallow MLlib trees first
deal the rows into leaves of at most that size, as the top levels of the trees, and each leaf is then
grown on. Only these top levels have binned thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelake.ml.trees import ScoreClasses, assemble
from gazelake.session import written_once

GROUP_ROWS = 1_000_000
#: Trees that grow one after the other on the same copy of the rows.
TREES_PER_GROUP = 10
#: Up to so many training rows a tree grows node by node. Another limit gives other random draws, so other forests.
NODE_ROWS = 1_000
#: Bits for a row's number within a sorting key; ``GROUP_ROWS`` must fit.
ROW_BITS = 20
#: MLlib's own limit on depth.
MOST_LEVELS = 30


@dataclass(frozen=True)
class Forest:
    """How trees grow. ``per_split`` features are tried at each split (0: all); with ``stages`` each tree
    learns what the ones before have left, times ``rate``."""

    classify: bool
    trees: int = 1
    per_split: int = 0
    bootstrap: bool = False
    seed: int = 0
    max_depth: int | None = None
    stages: int = 0
    rate: float = 0.1


@dataclass(frozen=True)
class Task:
    name: int
    test: Column
    features: Sequence[str]


def _best_cut(x: np.ndarray, y: np.ndarray, w: np.ndarray, classify: bool) -> tuple[int, float, float] | None:
    """Column, threshold and gain of the cut that leaves the purest halves, weighted by size; null if no column varies."""
    order = np.argsort(x, axis=0, kind="stable")
    v, y, w = np.take_along_axis(x, order, 0), y[order], w[order]
    cuts = v[1:] > v[:-1]
    if not cuts.any():
        return None
    n = np.cumsum(w, 0)
    if classify:  # sums of squared class sizes on either side, kept up to date row by row
        total = np.bincount(y[:, 0], w[:, 0])
        by_class = np.argsort(y, axis=0, kind="stable")
        before = np.cumsum(np.take_along_axis(w, by_class, 0), 0) - np.take_along_axis(w, by_class, 0)
        before -= (np.cumsum(total) - total)[np.take_along_axis(y, by_class, 0)]
        inside = np.empty_like(before)
        np.put_along_axis(inside, by_class, before, 0)
        left = np.cumsum(w * (2 * inside + w), 0)
        right = (total**2).sum() - 2 * np.cumsum(w * total[y], 0) + left
        whole = (total**2).sum()
    else:
        sums = np.cumsum(w * y, 0)
        left, right, whole = sums**2, (sums[-1] - sums) ** 2, sums[-1, 0] ** 2
    score = np.where(cuts, left[:-1] / n[:-1] + right[:-1] / np.maximum(n[-1] - n[:-1], 1e-300), -np.inf)
    at, column = np.unravel_index(np.argmax(score), score.shape)
    low, high = v[at, column], v[at + 1, column]
    middle = low + (high - low) / 2
    return int(column), float(middle if middle < high else low), float(score[at, column] - whole / n[-1, 0])


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, how: Forest, draw: np.random.Generator) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Grows one tree on the rows of weight above 0 and sends all rows down.

    Returns each leaf's rows with its training rows, and each column's share of the gain.
    """
    leaves, gains = [], np.zeros(x.shape[1])
    open_nodes = [(np.flatnonzero(w > 0), np.arange(len(x)), 0)]
    while open_nodes:
        train, rows, depth = open_nodes.pop()
        cut = None
        if depth != how.max_depth and (y[train] != y[train[0]]).any():
            columns = draw.permutation(x.shape[1]) if how.per_split else np.arange(x.shape[1])
            size = how.per_split or len(columns)
            for k in range(0, len(columns), size):  # goes on until a column varies
                some = columns[k : k + size]
                if cut := _best_cut(x[np.ix_(train, some)], y[train], w[train], how.classify):
                    break
        if cut is None:
            leaves.append((rows, train))
            continue
        column, threshold, gain = some[cut[0]], cut[1], cut[2]
        gains[column] += gain
        low, test_low = x[train, column] <= threshold, x[rows, column] <= threshold
        open_nodes += [(train[low], rows[test_low], depth + 1), (train[~low], rows[~test_low], depth + 1)]
    return leaves, gains / (gains.sum() or 1)


def _level_cuts(columns: np.ndarray, ranks: np.ndarray, rows: np.ndarray, node: np.ndarray, y: np.ndarray, w: np.ndarray, classify: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the gain of the best cut in its own one of ``columns`` (-inf: none), and the rows below and above the cut.

    ``ranks`` orders the values of each column. ``y`` and ``w`` belong to ``rows``.
    """
    mask, count = (1 << ROW_BITS) - 1, len(columns)
    key = (node << 2 * ROW_BITS) | (ranks[columns[node], rows] << ROW_BITS) | np.arange(len(rows))
    key.sort()
    at, node = key & mask, key >> 2 * ROW_BITS
    y, w = y[at], w[at]
    first = np.flatnonzero(np.diff(node, prepend=-1))
    own = np.repeat(np.arange(len(first)), np.diff(first, append=len(node)))

    def summed(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums up to each row within its node, and over the whole node."""
        sums = np.cumsum(v)
        sums -= (sums[first] - v[first])[own]
        return sums, sums[np.append(first[1:], len(v)) - 1][own]

    n, all_n = summed(w)
    if classify:  # sums of squared class sizes on either side, kept up to date row by row
        by_class = ((own * (int(y.max()) + 1) + y) << ROW_BITS) | np.arange(len(y))
        by_class.sort()
        place = by_class & mask
        start = np.flatnonzero(np.diff(by_class >> ROW_BITS, prepend=-1))
        length = np.diff(start, append=len(y))
        before = np.cumsum(w[place]) - w[place]
        inside, total = np.empty(len(y)), np.empty(len(y))
        inside[place] = before - np.repeat(before[start], length)
        total[place] = np.repeat(np.add.reduceat(w[place], start), length)
        left, _ = summed(w * (2 * inside + w))
        passed, whole = summed(w * total)
        right = whole - 2 * passed + left
    else:
        sums, total = summed(w * y)
        left, right, whole = sums**2, (total - sums) ** 2, total**2
    cuts = np.append((key[1:] >> ROW_BITS > key[:-1] >> ROW_BITS) & (own[1:] == own[:-1]), False)
    gain = np.where(cuts, left / n + right / np.maximum(all_n - n, 1e-300) - whole / all_n, -np.inf)
    best = np.maximum.reduceat(gain, first)
    hits = np.flatnonzero(cuts & (gain == best[own]))[::-1]  # of equal cuts the lowest is written last
    gains, low, high = np.full(count, -np.inf), np.zeros(count, np.int64), np.zeros(count, np.int64)
    gains[node[first]] = best
    low[node[hits]], high[node[hits]] = rows[at[hits]], rows[at[hits + 1]]
    return gains, low, high


def grow_by_level(x: np.ndarray, ranks: np.ndarray, y: np.ndarray, w: np.ndarray, how: Forest, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Like ``grow``, for many rows: each row's leaf, and each column's share of the gain."""
    leaf, gains, leaves, depth = np.zeros(len(x), np.int64), np.zeros(x.shape[1]), 0, 0
    rows, node, count = np.arange(len(x)), np.zeros(len(x), np.int64), 1
    if not how.classify:
        y = y - np.average(y, weights=w)  # small sums lose fewer digits
    while len(rows):
        column, threshold = np.full(count, -1), np.zeros(count)
        if depth != how.max_depth:
            inside = w[rows] > 0
            train, at = rows[inside], node[inside]
            one = np.zeros(count, y.dtype)
            one[at] = y[train]
            todo = np.bincount(at, y[train] != one[at], count) > 0
            order = np.tile(np.arange(x.shape[1]), (count, 1))
            if how.per_split:
                order[todo] = draw.random((todo.sum(), x.shape[1])).argsort(1)
            size = how.per_split or x.shape[1]
            for k in range(0, x.shape[1], size):  # goes on until a column varies
                some = todo[at]
                train, at = train[some], at[some]
                if not len(train):
                    break
                best = np.full(count, -np.inf)
                for columns in order[:, k : k + size].T:
                    gain, low, high = _level_cuts(columns, ranks, train, at, y[train], w[train], how.classify)
                    better = np.flatnonzero(gain > best)
                    of = columns[better]
                    below, above = x[low[better], of], x[high[better], of]
                    middle = below + (above - below) / 2
                    best[better], column[better], threshold[better] = gain[better], of, np.where(middle < above, middle, below)
                found = best > -np.inf
                np.add.at(gains, column[found], best[found])
                todo &= ~found
        stops = column < 0
        ends = stops[node]
        leaf[rows[ends]] = leaves + (np.cumsum(stops) - 1)[node[ends]]
        leaves += int(stops.sum())
        rows, node = rows[~ends], node[~ends]
        node = 2 * (np.cumsum(~stops) - 1)[node] + (x[rows, column[node]] > threshold[node])
        count, depth = 2 * int((~stops).sum()), depth + 1
    return leaf, gains / (gains.sum() or 1)


def _leaf_votes(leaf: np.ndarray, y: np.ndarray, w: np.ndarray, test: np.ndarray, values: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, value, share`` for the test rows: what their leaves hold. Without ``values`` that is the mean."""
    train = np.flatnonzero(w > 0)
    rows, size = np.flatnonzero(test), np.bincount(leaf[train], w[train])
    if values is None:
        mean = np.bincount(leaf[train], (w * y)[train]) / size
        return rows, mean[leaf[rows]], np.ones(len(rows))
    kinds, of = np.unique(leaf[train] * len(values) + y[train], return_inverse=True)
    share = np.bincount(of, w[train]) / size[kinds // len(values)]
    first = np.searchsorted(kinds, np.arange(len(size) + 1) * len(values))
    n = np.diff(first)[leaf[rows]]
    at = np.arange(n.sum()) + np.repeat(first[leaf[rows]] - np.cumsum(n) + n, n)
    return np.repeat(rows, n), values[kinds[at] % len(values)], share[at]


def _grown(how: Forest, tasks: dict[int, list[int]], values: np.ndarray):
    """Votes for a group's test rows: ``value`` with ``share``, added up over the group's trees; and a row of importances (``row`` -1) per tree."""

    def votes(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        task, first, leaf_key = key
        group = group.sort_values("row")
        x = np.stack(group["x"].to_numpy())[:, tasks[task]]
        test, label = group["test"].to_numpy(), group["label"].to_numpy(float)
        y = np.searchsorted(values, label) if how.classify else label
        train = np.flatnonzero(~test)
        if not len(train):
            return pd.DataFrame(columns=["task", "tree", "row", "label", "value", "share", "importances"])
        by_level = len(train) > NODE_ROWS
        ranks = np.stack([np.unique(c, return_inverse=True)[1] for c in x.T]) if by_level else None

        def grown(y: np.ndarray, w: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
            if by_level:
                return grow_by_level(x, ranks, y, w, how, draw)
            leaves, gains = grow(x, y, w, how, draw)
            leaf = np.zeros(len(x), np.int64)
            for k, (rows, _) in enumerate(leaves):
                leaf[rows] = k
            return leaf, gains

        found, importances = [], []
        for tree in range(first, first + int(group["trees"].iloc[0])):
            draw = np.random.default_rng([how.seed, int(task), int(tree), int(leaf_key)])
            w = (~test).astype(float)
            if how.stages:
                fitted = np.full(len(y), y[train].mean())
                for _ in range(how.stages):
                    left = y - fitted
                    leaf, gains = grown(left, w, draw)
                    for k in range(leaf.max() + 1):
                        fitted[leaf == k] += how.rate * left[(leaf == k) & ~test].mean()
                found.append((np.flatnonzero(test), fitted[test], np.ones(test.sum())))
                gains = np.zeros(x.shape[1])
            else:
                if how.bootstrap:
                    w = np.bincount(draw.choice(train, len(train)), minlength=len(y)).astype(float)
                leaf, gains = grown(y, w, draw)
                found.append(_leaf_votes(leaf, y, w, test, values if how.classify else None))
            importances.append(gains.tolist())
        rows, value, share = (np.concatenate(c) for c in zip(*found))
        if how.classify:
            kinds, of = np.unique(rows * len(values) + np.searchsorted(values, value), return_inverse=True)
            rows, value, share = kinds // len(values), values[kinds % len(values)], np.bincount(of, share)
        else:
            share = np.bincount(rows, minlength=len(y)).astype(float)
            value = np.bincount(rows, value, len(y)) / np.maximum(share, 1)
            rows = np.flatnonzero(share)
            value, share = value[rows], share[rows]
        cast = pd.DataFrame({"task": task, "tree": first, "row": group["row"].to_numpy()[rows], "label": label[rows], "value": value, "share": share, "importances": None})
        trees = pd.DataFrame({"task": task, "tree": range(first, first + len(importances)), "row": -1, "label": np.nan, "value": np.nan, "share": float(len(train)), "importances": importances})
        return pd.concat([cast, trees]) if len(cast) else trees

    return votes


def _leaves(rows: DataFrame, size: int, task: Task, how: Forest) -> DataFrame:
    """Rows once for each group of trees: its first ``tree``, their number ``trees``, and the ``leaf`` of its top levels.

    A leaf has at most ``GROUP_ROWS`` training rows. With fewer rows in all, no top levels are needed and trees share a group.
    """
    n = size if size <= GROUP_ROWS else rows.where(~task.test).count()
    if n <= GROUP_ROWS:
        groups = [F.struct(F.lit(k).alias("tree"), F.lit(min(TREES_PER_GROUP, how.trees - k)).alias("trees")) for k in range(0, how.trees, TREES_PER_GROUP)]
        return rows.select("*", F.explode(F.array(*groups)).alias("group")).select(*rows.columns, "group.*", F.lit(0.0).alias("leaf"))
    data = assemble(rows.withColumn("target", F.col("label")), task.features)
    if how.classify:
        data = ScoreClasses(rows, "label").index(data, "target")
    levels = int(np.ceil(np.log2(n / GROUP_ROWS))) + 1
    while True:
        forest = RandomForestClassifier if how.classify else RandomForestRegressor
        subset = str(how.per_split) if how.per_split else "all"
        top = forest(labelCol="target", numTrees=how.trees, maxDepth=min(levels, MOST_LEVELS), featureSubsetStrategy=subset, bootstrap=how.bootstrap, seed=how.seed, leafCol="leaf")
        dealt = top.fit(data.where(~task.test)).transform(data).withColumn("leaves", vector_to_array("leaf")).select(*rows.columns, "leaves")
        dealt = written_once(dealt, "tree-leaves")
        sizes = dealt.where(~task.test).select(F.posexplode("leaves")).groupBy("pos", "col").count()
        if levels >= MOST_LEVELS or (sizes.agg(F.max("count")).first()[0] or 0) <= GROUP_ROWS:
            return dealt.select(*rows.columns, F.posexplode("leaves").alias("tree", "leaf"), F.lit(1).alias("trees"))
        levels += 2


def tree_votes(rows: DataFrame, label: str, tasks: Sequence[Task], how: Forest) -> DataFrame:
    """``task, tree, row, label, value, share, importances`` of all trees of all tasks.

    Test rows have the values that their leaves hold, with their shares; trees that grow together have added
    them up, under the first one's number. Regression trees' values are means, and shares their numbers. One row with ``row`` -1
    per tree (and leaf of its top levels) holds the features' importances, in the task's order, and in ``share`` the training rows.
    """
    features = list(dict.fromkeys(f for t in tasks for f in t.features))
    values = np.array(sorted(r[0] for r in rows.select(F.col(label).cast("double")).distinct().collect())) if how.classify else np.zeros(0)
    numbered = written_once(rows.withColumns({"row": F.monotonically_increasing_id(), "label": F.col(label).cast("double")}), "tree-rows")
    x = F.array(*(F.col(f).cast("double") for f in features)).alias("x")
    parts, size = None, numbered.count()
    for task in tasks:
        dealt = _leaves(numbered, size, task, how)
        part = dealt.select(F.lit(task.name).alias("task"), "row", "label", task.test.alias("test"), x, "tree", "trees", "leaf")
        parts = part if parts is None else parts.unionByName(part)
    columns = {t.name: [features.index(f) for f in t.features] for t in tasks}
    schema = "task int, tree int, row long, label double, value double, share double, importances array<double>"
    groups = len(tasks) * -(-how.trees // TREES_PER_GROUP) * -(-size // GROUP_ROWS)  # growing takes long, however few bytes the rows have
    return parts.repartition(groups, "task", "tree", "leaf").groupBy("task", "tree", "leaf").applyInPandas(_grown(how, columns, values), schema)


def tree_predictions(rows: DataFrame, label: str, tasks: Sequence[Task], how: Forest) -> DataFrame:
    """``task, label, prediction`` for each task's test rows: the value with most votes (the smallest, if tied), or the mean."""
    votes = tree_votes(rows, label, tasks, how).where("row >= 0")
    if not how.classify:
        return votes.groupBy("task", "row", "label").agg((F.sum(F.col("value") * F.col("share")) / F.sum("share")).alias("prediction")).drop("row")
    sums = votes.groupBy("task", "row", "label", "value").agg(F.round(F.sum("share"), 9).alias("share"))
    return sums.groupBy("task", "row", "label").agg(F.max_by("value", F.struct("share", -F.col("value"))).alias("prediction")).drop("row")
