"""Grown inputs, unreadable stores, many classes, boosting stages and constant columns."""

import shutil

import pytest
from pyspark.sql import functions as F

from gazelake.functions.columns import is_decimal_text
from gazelake.ml.trees import MLlibClassifier, MLlibRegressor
from gazelake.operators.stats import correlation_matrix
from gazelake.plans import features
from gazelake.plans.labels import ScoreTable


def test_a_second_run_sees_files_added_since_the_first(spark, sf_odd, tmp_path):
    folder = tmp_path / "gaze_samples.parquet"
    lines = spark.read.parquet(f"{sf_odd}/gaze_samples.parquet").where("participant IS NOT NULL")
    half = F.xxhash64("recording") % 2 == 0
    lines.where(half).write.parquet(str(folder))
    before = features.fixation_events(spark, str(tmp_path)).count()
    lines.where(~half).write.parquet(str(tmp_path / "more"))
    for part in (tmp_path / "more").glob("*.parquet"):
        shutil.copy(part, folder / f"added-{part.name}")
    after = features.fixation_events(spark, str(tmp_path)).count()
    assert after > before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_classifiers_take_more_than_a_hundred_scores(spark):
    rows = spark.range(240).select((F.col("id") % 120).cast("double").alias("x"), (F.col("id") % 120 / 2).alias("y"))
    for kind in ("decision_tree", "random_forest"):
        fitted = MLlibClassifier(kind, ["x"], "y", trees=2, subset="all").fit(rows)
        assert fitted.transform(rows).where("prediction = y").count() > 150


def test_each_boosting_stage_adds_a_tenth_of_its_tree(spark):
    rows = spark.createDataFrame([(0.0, 0.0), (1.0, 10.0)] * 4, "x double, y double")
    fitted = MLlibRegressor("gradient_boosting", ["x"], "y", stages=3).fit(rows)
    got = {r.x: r.prediction for r in fitted.transform(rows).distinct().collect()}
    # the mean is 5; each stage removes a tenth of what is left
    assert got == pytest.approx({0.0: 5 * 0.9**3, 1.0: 10 - 5 * 0.9**3})


def test_a_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(0.1, 1.0, 2.0), (0.1, 2.0, 4.0), (0.1, 4.0, None), (0.1, 3.0, 6.0)], "c double, x double, y double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(rows, ["c", "x", "y"]).collect()}
    assert r["c", "c"] is None and r["c", "x"] is None and r["x", "y"] == pytest.approx(1) and len(r) == 9


def test_a_number_with_a_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("3,14",), ("3,14\n",)], "t string")
    assert [r[0] for r in rows.select(is_decimal_text("t")).collect()] == [True, False]
