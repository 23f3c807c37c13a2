"""The extremely randomised forest learns a planted rule and keeps its structure valid."""

import numpy as np
import pandas as pd

from gazelake.ml import extra_trees
from gazelake.ml.extra_trees import ExtraTreesClassifier, _leaf_of


def _planted(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5))
    y = np.where(x[:, 0] > 0.3, 110.0, np.where(x[:, 1] > 0, 105.0, 100.0))
    pdf = pd.DataFrame(x, columns=[f"f{i}" for i in range(5)]).assign(y=y, fold=np.arange(n) % 4)
    return spark.createDataFrame(pdf).repartition(3), pdf


def test_forest_beats_chance_on_held_out_rows(spark):
    df, pdf = _planted(spark)
    est = ExtraTreesClassifier([f"f{i}" for i in range(5)], "y", trees=60, max_depth=4, max_features=3, seed=1)
    pred = est.cross_val_predict(df, "fold").toPandas()
    acc = float((pred["prediction"] == pred["y"]).mean())
    chance = float((pdf["y"].value_counts(normalize=True) ** 2).sum())
    assert len(pred) == len(pdf)
    assert set(pred["prediction"]) <= set(pdf["y"])
    assert acc > chance + 0.25, (acc, chance)


def test_forest_structure(spark):
    df, pdf = _planted(spark, n=120)
    model = ExtraTreesClassifier([f"f{i}" for i in range(5)], "y", trees=20, max_depth=3, seed=2).fit(df)
    assert model.feat.shape == (20, 15)
    leaves = _leaf_of(pdf[[f"f{i}" for i in range(5)]].to_numpy(), model.feat, model.thr, model.depth)
    # Every training row lands on a leaf holding a class distribution.
    sums = model.prob[np.arange(20)[:, None], leaves].sum(axis=2)
    assert np.allclose(sums, 1.0)
    # Children exist only below split nodes.
    for t in range(20):
        for node in range(7):
            if model.feat[t, node] < 0:
                assert model.feat[t, 2 * node + 1] < 0 or 2 * node + 1 >= 15


def test_folds_grown_in_tasks_equal_forests_grown_by_passes(spark, monkeypatch):
    df, _ = _planted(spark, n=200, seed=5)
    est = ExtraTreesClassifier([f"f{i}" for i in range(5)], "y", trees=120, max_depth=4, max_features=3, seed=1)
    together = est.cross_val_predict(df, "fold").toPandas().sort_values("f0")
    monkeypatch.setattr(extra_trees, "GROUP_ROWS", 0)
    passes = est.cross_val_predict(df, "fold").toPandas().sort_values("f0")
    assert together.prediction.tolist() == passes.prediction.tolist() and len(together) == 200
