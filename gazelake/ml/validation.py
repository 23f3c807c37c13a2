"""Cross-validation, metrics and model comparison as Spark jobs.

A fold column on a persisted training frame drives every fit. Each fold's
model scores its held-out rows; the predictions of all folds are unioned and
one grouped aggregation yields the per-fold metric, so metrics never pass
through the driver row by row.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Independent model fits submitted at once from driver threads.
DEFAULT_PARALLELISM = 4


def accuracy(df: DataFrame, label: str, prediction: str = "prediction", by: str | None = "fold") -> DataFrame:
    """Share of rows whose prediction equals the label, per ``by``."""
    g = df.groupBy(by) if by else df.groupBy()
    return g.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )


def regression_error(df: DataFrame, label: str, prediction: str = "prediction", by: str | None = "fold") -> DataFrame:
    """Rows, MSE and RMSE per ``by``."""
    g = df.groupBy(by) if by else df.groupBy()
    mse = F.avg(F.pow(F.col(label) - F.col(prediction), 2))
    return g.agg(F.count(F.lit(1)).cast("long").alias("test_rows"), mse.alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


_inside = threading.local()


def parallel_map(fn: Callable, items: list, parallelism: int = DEFAULT_PARALLELISM) -> list:
    """Apply ``fn`` to each item from driver threads, so independent fits run as concurrent jobs.

    Calls nested inside another ``parallel_map`` run sequentially, which keeps
    the number of concurrent fits at ``parallelism``.
    """
    if parallelism <= 1 or len(items) <= 1 or getattr(_inside, "active", False):
        return [fn(i) for i in items]

    def run(item):
        _inside.active = True
        try:
            return fn(item)
        finally:
            _inside.active = False

    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(run, items))


def cross_val_predict(
    df: DataFrame,
    fit: Callable[[DataFrame], object],
    fold_col: str = "fold",
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Held-out predictions: for each fold, a model fitted without it predicts its rows.

    The fold fits are independent, so they are submitted from several driver
    threads and Spark schedules their jobs side by side.
    """
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())
    models = parallel_map(lambda f: fit(df.filter(F.col(fold_col) != f)), folds, parallelism)
    parts = [m.transform(df.filter(F.col(fold_col) == f)) for f, m in zip(folds, models)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Bayesian ridge search space: round cap, the four Gamma priors, and the two
# starting precisions (None keeps the default start).
BAYESIAN_RIDGE_GRID = {
    "n_iter": [100, 200, 300],
    "alpha_1": [1e-7, 1e-6, 1e-5],
    "alpha_2": [1e-7, 1e-6, 1e-5],
    "lambda_1": [1e-7, 1e-6, 1e-5],
    "lambda_2": [1e-7, 1e-6, 1e-5],
    "alpha_init": [1e-7, 1e-6, 1e-5, None],
    "lambda_init": [1e-7, 1e-6, 1e-5, None],
}


def sample_grid(grid: dict, n: int, seed: int) -> list[dict]:
    """``n`` distinct combinations of ``grid``, drawn without replacement."""
    names = list(grid)
    combos = list(itertools.product(*[grid[k] for k in names]))
    rng = np.random.default_rng(seed)
    picks = rng.choice(len(combos), size=min(n, len(combos)), replace=False)
    return [dict(zip(names, combos[i])) for i in picks]
