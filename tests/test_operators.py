"""Operators against brute-force versions and hand-worked values on small built rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gazelake.functions.columns import duration_period, parse_pupil
from gazelake.ml.validation import regression_error
from gazelake.operators import sequence
from gazelake.operators.folds import (
    kfold_assign,
    largest_remainder_quotas,
    stratified_kfold_assign,
    stratified_split,
)
from gazelake.operators.ranking import dense_position
from gazelake.operators.sequence import ordered_context, with_earlier
from gazelake.operators.stats import box_stats, correlation_matrix, standardize


def test_pupil_text_parsing(spark):
    df = spark.createDataFrame([("3,25",), ("0,00",), ("0.00",), ("0,0",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_pupil("t")).collect()]
    assert got == [3.25, None, None, 0.0, None, None]
    bad = spark.createDataFrame([("abc",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_pupil("t")).collect()
    assert bad.select(parse_pupil("t", strict=False)).first()[0] is None


def test_duration_periods(spark):
    df = spark.createDataFrame([(150.0,), (151.0,), (899.0,), (900.0,), (None,)], "d double")
    assert [r[0] for r in df.select(duration_period("d")).collect()] == [
        "short", "medium", "medium", "long", "medium"
    ]


def test_dense_position_matches_sort(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 500), "v": rng.permutation(500)})
    # One group holds most rows, as a hot key would.
    pdf.loc[:300, "g"] = 0
    df = spark.createDataFrame(pdf).repartition(7)
    got = dense_position(df, ["v"], groups=["g"]).toPandas().sort_values(["g", "v"])
    exp = pdf.sort_values(["g", "v"]).groupby("g").cumcount() + 1
    assert list(got["position"]) == list(exp)
    glob = dense_position(df, ["v"]).toPandas().sort_values("v")
    assert list(glob["position"]) == list(range(1, 501))


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_earlier_rows_are_carried_over_ranges_and_keys(spark, keys):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"k": rng.integers(0, 3, 300), "o": rng.permutation(300), "n": rng.integers(1, 9, 300)})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.col("n") > 6, F.struct("o"))).repartition(5)
    got = with_earlier(df, keys, ["o"], {"sum": "n"}, {"last": "v"}, "more").orderBy("o").collect()
    assert len(got) == 300
    for k in range(3) if keys else [None]:
        group = [r for r in got if k in (None, r.k)]
        total, last = 0, None
        for i, r in enumerate(group):
            assert (r["sum"], r["last"] and r["last"].o, r["more"] is not None) == (total, last, i < len(group) - 1)
            total, last = total + r.n, r.o if r.n > 6 else last


def test_kfold_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(13)], "i int")
    sizes = kfold_assign(df, ["i"], 5).groupBy("fold").count().orderBy("fold").toPandas()
    assert list(sizes["count"]) == [3, 3, 3, 2, 2]


def _stratified_reference(labels: list, k: int) -> list:
    # Direct statement of the rule: number labels by first appearance, deal the
    # label-sorted positions to folds in turn, then fill folds per label in order.
    order = []
    for v in labels:
        if v not in order:
            order.append(v)
    code = [order.index(v) for v in labels]
    dealt = sorted(code)
    alloc = [[0] * len(order) for _ in range(k)]
    for i, c in enumerate(dealt):
        alloc[i % k][c] += 1
    out = [None] * len(labels)
    for c in range(len(order)):
        folds = [f for f in range(k) for _ in range(alloc[f][c])]
        idx = [i for i, x in enumerate(code) if x == c]
        for i, f in zip(idx, folds):
            out[i] = f
    return out


def test_stratified_kfold_matches_rule(spark):
    rng = np.random.default_rng(3)
    labels = list(rng.choice([100.0, 105.0, 110.0, 120.0], size=97, p=[0.5, 0.2, 0.2, 0.1]))
    df = spark.createDataFrame([(f"id{i:03d}", float(v)) for i, v in enumerate(labels)], "id string, y double")
    got = stratified_kfold_assign(df, "y", ["id"], 10).toPandas().sort_values("id")
    assert list(got["fold"]) == _stratified_reference(labels, 10)


def test_stratified_split_counts(spark):
    rows = [(f"p{i:02d}", "r", float(100 + 5 * (i % 2))) for i in range(20)]
    df = spark.createDataFrame(rows, "participant string, recording string, y double")
    s1 = stratified_split(df, "y", ["participant", "recording"]).toPandas()
    s2 = stratified_split(df, "y", ["participant", "recording"]).toPandas()
    assert (s1.sort_values("participant")["split"].values == s2.sort_values("participant")["split"].values).all()
    per = s1[s1.split == "test"].groupby("y").size()
    assert list(per) == [3, 3]
    assert largest_remainder_quotas({"a": 5, "b": 3, "c": 2}, 7) == {"a": 4, "b": 2, "c": 1}
    with pytest.raises(ValueError):
        stratified_split(spark.createDataFrame([("a", "r", 1.0), ("b", "r", 2.0), ("c", "r", 2.0)],
                                               "participant string, recording string, y double"),
                         "y", ["participant", "recording"])


def test_standardize_population(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = standardize(df, ["a", "b"]).orderBy("a").toPandas()
    assert np.allclose(got["a"], [-1.224745, 0.0, 1.224745], atol=1e-6)
    assert list(got["b"]) == [0.0, 0.0, 0.0]


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 2.0), (2.0, 3.0, 2.0), (3.0, 4.0, 2.0), (None, 9.0, 2.0), (7.0, None, 2.0)],
        "x double, y double, c double",
    )
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(got) == 9
    assert math.isclose(got[("x", "y")], 0.981981, abs_tol=1e-6)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "c")] is None and got[("c", "c")] is None
    assert math.isclose(got[("x", "x")], 1.0)


def test_box_stats(spark):
    df = spark.createDataFrame([("m", float(v)) for v in (1, 2, 3, 4, 100)], "model string, v double")
    r = box_stats(df, "model", "v").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_regression_error(spark):
    df = spark.createDataFrame([(1.0, 1.0), (3.0, 2.0), (4.0, 3.0)], "y double, prediction double")
    assert math.isclose(regression_error(df, "y", by=None).first().rmse, 0.816497, abs_tol=1e-6)


def _planted(n=200, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x = np.column_stack([x, 1.0 - x[:, 0] - x[:, 1]])  # collinear with the first two
    y = 3 * x[:, 0] - 2 * x[:, 2] + 0.5 + rng.normal(scale=0.3, size=n)
    return x, y


def _bayesian_ridge_reference(x, y, n_iter=300, tol=1e-3, a1=1e-6, a2=1e-6, l1=1e-6, l2=1e-6):
    # The evidence-maximisation iteration written directly on the centred rows.
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    n = len(y)
    u, s, vh = np.linalg.svd(xc, full_matrices=False)
    ev = s**2
    alpha, lam = 1.0 / (np.var(y) + np.finfo(float).eps), 1.0
    old = None
    for it in range(n_iter):
        w = vh.T @ ((vh @ (xc.T @ yc)) / (ev + lam / alpha))
        sse = np.sum((yc - xc @ w) ** 2)
        gamma = np.sum(alpha * ev / (lam + alpha * ev))
        lam = (gamma + 2 * l1) / (np.sum(w**2) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (sse + 2 * a2)
        if old is not None and np.sum(np.abs(old - w)) < tol:
            break
        old = w.copy()
    w = vh.T @ ((vh @ (xc.T @ yc)) / (ev + lam / alpha))
    return w, ym - xm @ w, alpha, lam


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_constant_columns_correlate_with_nothing(spark, partitions):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"one": 1.0, "tenth": 0.1, "x": rng.normal(1e6, 1, 147), "y": rng.normal(size=147)})
    pdf.loc[::5, "y"] = np.nan
    pdf["x_where_y"] = np.where(pdf["y"].isna(), pdf["x"], 3.3)  # constant only where y is there
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(spark.createDataFrame(pdf).repartition(partitions), list(pdf)).collect()}
    want = pdf.corr()
    for (a, b), r in got.items():
        if {a, b} & {"one", "tenth"} or {a, b} == {"y", "x_where_y"}:
            assert r is None, (a, b)
        else:
            assert r == pytest.approx(want.loc[a, b], abs=1e-6)
    assert len(got) == 25


def test_more_lines_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(sequence, "MOST_TASK_LINES", 500)
    written = []
    monkeypatch.setattr(sequence, "written_in_buckets", lambda df, *_: written.append(df) or df)
    lines = spark.range(20_000).select((F.col("id") % 400).alias("k"), (F.col("id") % 400).cast("string").alias("file"), "id")
    ordered_context(lines, keys=["k"], majors=["file"], minor="id", state="file")
    sizes = [r["count"] for r in written[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) > 30 and max(sizes) < 2_000


def test_a_long_recording_is_spread_over_tasks(spark, monkeypatch):
    shares, save = [], sequence.written_in_buckets

    def written(df, name, buckets):
        shares.extend(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        return save(df, name, buckets)

    monkeypatch.setattr(sequence, "written_in_buckets", written)
    lines = spark.range(250_000).select(F.format_string("%.0s.csv", "id").alias("file"), F.col("id").alias("line"))
    found = ordered_context(lines, keys=["file"], majors=[], minor="line", with_seq=True)
    assert found.where("seq = line + 1").count() == sum(shares) == 250_000
    assert max(shares) < 125_000


def test_lines_are_read_in_small_parts(spark, monkeypatch, tmp_path):
    path, name = str(tmp_path / "lines"), "spark.sql.files.minPartitionNum"
    spark.range(0, 40_000, 1, 40).select(F.lit("a.csv").alias("file"), F.col("id").alias("line")).write.parquet(path)
    lines, parts, save = spark.read.parquet(path), [], sequence.written_in_buckets

    def written(df, name, buckets):
        parts.append(spark.read.parquet(path).rdd.getNumPartitions())
        return save(df, name, buckets)

    monkeypatch.setattr(sequence, "written_in_buckets", written)
    monkeypatch.setattr(sequence, "MOST_TASK_LINES", 500)
    before = spark.conf.get(name, None), lines.rdd.getNumPartitions()
    assert ordered_context(lines, keys=["file"], majors=[], minor="line", with_seq=True).where("seq = line + 1").count() == 40_000
    assert parts[0] >= 20 > before[1]
    assert (spark.conf.get(name, None), spark.read.parquet(path).rdd.getNumPartitions()) == before
