"""Fully grown trees against an exhaustive search and against one fit at a time."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gazelake.ml import grown_trees
from gazelake.ml.grown_trees import Forest, Task, tree_predictions, tree_votes


def impurity(y, w, classify):
    if not len(y):
        return 0.0
    if classify:
        return w.sum() - (np.bincount(y, w) ** 2).sum() / w.sum()
    return (w * (y - np.average(y, weights=w)) ** 2).sum()


@pytest.mark.parametrize("classify", [True, False])
def test_the_best_cut_is_that_of_all_cuts(classify):
    draw = np.random.default_rng(3)
    for n in [2, 3, 10, 40] * 10:
        x, w = draw.integers(0, 6, (n, 3)).astype(float), draw.integers(1, 4, n).astype(float)
        y = draw.integers(0, 3, n)
        cuts = {(f, t): impurity(y[x[:, f] <= t], w[x[:, f] <= t], classify) + impurity(y[x[:, f] > t], w[x[:, f] > t], classify)
                for f in range(3) for t in np.unique(x[:, f])[:-1]}
        found = grown_trees._best_cut(x, y if classify else y.astype(float), w, classify)
        if not cuts:
            assert found is None
            continue
        column, threshold, gain = found
        low = x[:, column] <= threshold
        left = impurity(y[low], w[low], classify) + impurity(y[~low], w[~low], classify)
        assert left == pytest.approx(min(cuts.values()), abs=1e-9)
        assert gain == pytest.approx(impurity(y, w, classify) - left, abs=1e-9)


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": draw.permutation(900) / 7, "b": draw.normal(size=900), "y": np.arange(900) % 37 + 0.5, "fold": np.arange(900) % 3})
    return spark.createDataFrame(pdf)


@pytest.mark.parametrize("classify", [True, False])
@pytest.mark.parametrize("group_rows", [200_000, 200])
def test_one_tree_tells_900_values_apart(rows, classify, group_rows, monkeypatch):
    monkeypatch.setattr(grown_trees, "GROUP_ROWS", group_rows)
    both = rows.withColumn("test", F.lit(False)).unionByName(rows.withColumn("test", F.lit(True)))
    got = tree_predictions(both, "y", [Task(0, F.col("test"), ["a"])], Forest(classify))
    assert got.count() == 900 and got.where("abs(prediction - label) > 1e-9").isEmpty()


def test_folds_grown_together_equal_separate_ones(rows):
    how = Forest(True, trees=5, per_split=1, bootstrap=True, seed=4)
    tasks = [Task(f, F.col("fold") == f, ["a", "b"]) for f in range(3)]
    together = sorted(map(tuple, tree_predictions(rows, "y", tasks, how).collect()))
    apart = sorted(tuple(r) for t in tasks for r in tree_predictions(rows, "y", [t], how).collect())
    assert together == apart and len(together) == 900


def test_a_forest_finds_the_feature_that_matters_and_boosting_follows_a_step(spark):
    draw = np.random.default_rng(2)
    pdf = pd.DataFrame({"noise": draw.normal(size=400), "signal": draw.normal(size=400), "test": np.arange(400) % 4 == 0})
    pdf["y"] = np.where(pdf.signal > 0, 10.0, 20.0)
    df, task = spark.createDataFrame(pdf), [Task(0, F.col("test"), ["noise", "signal"])]
    trees = tree_votes(df, "y", task, Forest(True, trees=20, per_split=1, bootstrap=True)).where("row < 0").collect()
    assert len(trees) == 20 and all(r.importances[1] > 0.5 and sum(r.importances) == pytest.approx(1) for r in trees)
    boosted = tree_predictions(df, "y", task, Forest(False, max_depth=3, stages=100)).toPandas()
    assert len(boosted) == 100 and (boosted.prediction - boosted.label).abs().mean() < 0.3


@pytest.mark.parametrize("classify", [True, False])
def test_levels_split_like_nodes(classify):
    draw = np.random.default_rng(6)
    x, w = draw.normal(size=(3000, 4)), draw.integers(0, 3, 3000).astype(float)
    total = x[:, 0] + 2 * x[:, 1] + x[:, 2]
    y = np.digitize(total, [-2, -1, 0, 1, 2]) if classify else total
    ranks, how = np.stack([np.unique(c, return_inverse=True)[1] for c in x.T]), Forest(classify, max_depth=3)
    leaf, gains = grown_trees.grow_by_level(x, ranks, y, w, how, draw)
    leaves, expected = grown_trees.grow(x, y, w, how, draw)
    assert sorted(map(tuple, (np.sort(rows) for rows, _ in leaves))) == sorted(tuple(np.flatnonzero(leaf == k)) for k in range(leaf.max() + 1))
    assert gains == pytest.approx(expected)
    leaf, _ = grown_trees.grow_by_level(x, ranks, y, w, Forest(classify, per_split=2), draw)
    assert all(len(set(y[(leaf == k) & (w > 0)])) == 1 for k in range(leaf.max() + 1))


def test_a_few_thousand_rows_are_split_by_level(monkeypatch):
    monkeypatch.setattr(grown_trees, "grow", None)
    n, draw = 3000, np.random.default_rng(0)
    x = draw.random((n, 2))
    rows = pd.DataFrame({"row": range(n), "x": list(x), "label": np.floor(4 * x[:, 0]), "test": np.arange(n) % 3 == 0, "trees": 1})
    votes = grown_trees._grown(grown_trees.Forest(classify=True), {0: [0, 1]}, np.arange(4.0))((0, 0, 0.0), rows)
    assert (votes["value"] == votes["label"])[votes["row"] >= 0].mean() > 0.99
