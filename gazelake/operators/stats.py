"""Statistics operators: scaling, pairwise correlations, fold-score summaries, box plots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_standardizer(df: DataFrame, cols: Sequence[str], fit_on: Column | None = None) -> dict:
    """Means and population standard deviations of ``cols`` (one aggregation, one row back)."""
    src = df if fit_on is None else df.filter(fit_on)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = src.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_standardizer(df: DataFrame, params: dict) -> DataFrame:
    """(x - mean) / std per column, and 0 where the deviation is 0 (a constant column)."""
    out = {}
    for c, (m, s) in params.items():
        if m is None or s is None or s == 0:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def standardize(df: DataFrame, cols: Sequence[str], fit_on: Column | None = None) -> DataFrame:
    return apply_standardizer(df, fit_standardizer(df, cols, fit_on))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, over rows where both are non-null.

    Every partition reads its rows once and gives the pairs' moments, taken around the columns'
    means so that they don't cancel out. r is null with fewer than two complete rows, or where either
    column is constant on them. Returns ``(col_a, col_b, r)``, one row per ordered pair.
    """
    names = list(cols)
    value = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in names]
    data = df.select(*value)
    means = [m or 0.0 for m in data.agg(*(F.avg(c) for c in names)).first()]

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = (len(names), len(names))
        sums, low, high = np.zeros((4, *shape)), np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            x = batch.to_numpy(float)
            there = ~np.isnan(x)
            centred = np.where(there, x - means, 0.0)
            mask = there.astype(float)
            sums += mask.T @ mask, centred.T @ mask, (centred**2).T @ mask, centred.T @ centred
            for k in range(len(names)):  # of each column, where column k isn't null
                some = x[there[:, k]]
                low[:, k] = np.fmin(low[:, k], np.fmin.reduce(some, initial=np.inf))
                high[:, k] = np.fmax(high[:, k], np.fmax.reduce(some, initial=-np.inf))
        a, b = np.indices(shape).reshape(2, -1)
        parts = dict(zip(("n", "x", "xx", "xy", "low", "high"), [*sums, low, high]))
        yield pd.DataFrame({"a": a, "b": b} | {k: v.ravel() for k, v in parts.items()})

    schema = "a int, b int, n double, x double, xx double, xy double, low double, high double"
    total = data.mapInPandas(moments, schema).groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")), F.min("low").alias("low"), F.max("high").alias("high"))
    rows = {(r.a, r.b): r for r in total.collect()}  # one per pair of columns

    def r(a: int, b: int) -> float | None:
        one, other = rows.get((a, b)), rows.get((b, a))
        if one is None or one.n < 2 or one.low >= one.high or other.low >= other.high:
            return None
        spread = (one.xx - one.x**2 / one.n) * (other.xx - other.x**2 / one.n)
        return max(-1.0, min(1.0, (one.xy - one.x * other.x / one.n) / spread**0.5)) if spread > 0 else None

    pairs = [(names[a], names[b], r(a, b)) for a in range(len(names)) for b in range(len(names))]
    return df.sparkSession.createDataFrame(pairs, "col_a string, col_b string, r double")


def score_summary(scores: DataFrame, by: str, value: str, prefix: str) -> DataFrame:
    """Mean and population deviation of fold scores per model."""
    return scores.groupBy(by).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg(value).alias(f"mean_{prefix}"),
        F.stddev_pop(value).alias(f"std_{prefix}"),
    )


def box_stats(scores: DataFrame, by: str, value: str) -> DataFrame:
    """Box-plot statistics per group: interpolated quartiles, 1.5 IQR whiskers, outliers."""
    q = scores.groupBy(by).agg(
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    j = scores.join(q, by)
    q1, q3 = F.col("q")[0], F.col("q")[2]
    lo = q1 - 1.5 * (q3 - q1)
    hi = q3 + 1.5 * (q3 - q1)
    v = F.col(value)
    return j.groupBy(by).agg(
        F.first(q1).alias("q1"),
        F.first(F.col("q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).cast("long").alias("outliers"),
    )


def pick_best(df: DataFrame, metric: str, order: str, highest: bool = False) -> DataFrame:
    """Flag the single best row by ``metric`` (first in ``order`` on ties) as ``best``."""
    m = F.desc(metric) if highest else F.asc(metric)
    # One row per candidate model: a handful of rows.
    w = Window.orderBy(m, F.asc(order))
    return df.withColumn("best", F.row_number().over(w) == 1)
