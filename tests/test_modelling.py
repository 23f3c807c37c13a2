"""Splits by participant, fold shares, and the jobs that feed and use the models."""

import os

import pytest
from pyspark.sql import functions as F

from gazelake.operators.folds import stratified_fold_bounds
from gazelake.plans import features, modelling
from gazelake.plans import training as tr
from gazelake.plans.features_sql import RECORDING_QUALITY_SUMMARY_SQL
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS, TARGET
from tests.oracle import assert_same, duck

@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recording_quality(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(features.recording_quality_summary(spark, folder).toPandas(), duck(RECORDING_QUALITY_SUMMARY_SQL, folder), RECORDING_KEYS)


def rows(spark, people):
    """Made-up training rows: three recordings for each (participant, score)."""
    data = [(p if k else p.lower() + " ", f"r{k}", s, *[float(k + s)] * len(FEATURE_COLUMNS)) for p, s in people for k in range(3)]
    return spark.createDataFrame(data, ["participant", "recording", TARGET, *FEATURE_COLUMNS])


def test_nobody_is_on_both_sides_of_a_participant_split(spark):
    people = [(f"P{k}", 1.0) for k in range(11)] + [(f"Q{k}", 2.0) for k in range(5)] + [("R", 3.0)]
    df = rows(spark, people)
    sides = {}
    for r in tr.participant_split(df).collect():
        sides.setdefault(r.participant.strip().upper(), set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    test = [p for p, s in sides.items() if s == {"test"}]
    assert len(test) == 6 and sum(p[0] == "P" for p in test) in (3, 4) and sum(p[0] == "Q" for p in test) in (1, 2)
    again = tr.participant_split(df.orderBy(F.rand())).where("split = 'test'")
    assert {r.participant.strip().upper() for r in again.collect()} == set(test)
    with pytest.raises(ValueError):
        tr.participant_split(df.where("participant = 'R'"))


def test_scaling_learns_from_the_training_side_only(spark):
    split = modelling.scaled_participant_split(rows(spark, [(f"P{k}", float(k)) for k in range(10)]))
    mean, std = split.where("split = 'train'").agg(F.avg(FEATURE_COLUMNS[0]), F.stddev_pop(FEATURE_COLUMNS[0])).first()
    assert mean == pytest.approx(0, abs=1e-9) and std == pytest.approx(1)
    assert {r[0] for r in split.select("split").distinct().collect()} == {"train", "test"}


def test_fold_shares_are_those_of_dealing_in_turn():
    counts, k = [3, 11, 1, 7], 4
    dealt = [label for label, c in enumerate(counts) for _ in range(c)]
    want = [[sum(x == label for at, x in enumerate(dealt) if at % k <= j) for j in range(k)] for label in range(len(counts))]
    assert stratified_fold_bounds(counts, k) == want


def test_every_recording_is_either_training_row_or_predicted(spark, sf_small):
    keys = lambda df: {tuple(r) for r in df.select(*RECORDING_KEYS).collect()}
    every = keys(features.recording_features(spark, sf_small))
    predicted = modelling.unlabelled_recording_scores(spark, sf_small)
    trained = keys(tr.load_training_table(spark, sf_small))
    assert keys(predicted) | trained == every and not keys(predicted) & trained
    assert predicted.where("predicted_score IS NULL").isEmpty()


def test_pairing_by_position_keeps_every_recording(spark, sf_small):
    got = tr.training_table_as_written(spark, sf_small)
    assert got.count() == features.recording_features(spark, sf_small).count()


def test_the_random_forest_ranks_the_telling_feature_first(spark):
    df = spark.range(200).select(
        *(F.rand(k).alias(c) if k != 4 else (F.col("id") % 2).cast("double").alias(c) for k, c in enumerate(FEATURE_COLUMNS)),
        (F.col("id") % 2 * 10.0).alias(TARGET),
        F.when(F.col("id") < 150, "train").otherwise("test").alias("split"),
    )
    ranking = modelling.feature_ranking(df, df)
    assert ranking.where("rank = 1").first()["feature"] == FEATURE_COLUMNS[4]
    chosen = modelling.choose_features(spark.createDataFrame([(2, 1.5), (3, 0.5), (4, 0.5)], "k int, rmse double"), ranking)
    assert chosen.count() == 3 and {r.k for r in chosen.collect()} == {3}
