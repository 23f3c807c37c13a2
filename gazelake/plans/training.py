"""The model input table and everything derived from it before model fitting.

* :func:`training_table` -- recording features joined to each participant's
  latest post-wave scores, missing features set to 0, standardised.
* :func:`feature_correlations` -- pairwise-complete Pearson correlations of the
  raw features and scores.
* splits and folds -- the 70/30 stratified holdout and the (grouped,
  stratified) k-fold assignments used by every model comparison.
* :func:`stratified_baseline_accuracy` -- the chance level to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.functions.columns import normalise_code
from gazelake.operators.folds import (
    group_kfold_assign,
    group_split,
    kfold_assign,
    stratified_group_kfold_assign,
    stratified_kfold_assign,
    stratified_split,
)
from gazelake.operators.ranking import dense_position
from gazelake.operators.stats import apply_standardizer, correlation_matrix, fit_standardizer
from gazelake.plans.as_written import recording_features_as_written_from_lines
from gazelake.plans.features import recording_features_from_lines
from gazelake.plans.labels import latest_post_scores
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS, SCORE_COLUMNS, TARGET
from gazelake.session import scratch_path
from gazelake.sources.landing import read_gaze_lines, read_questionnaire
from gazelake.session import written_once

HOLDOUT_SEED = 10
TEST_SIZE = 0.3


def labelled_features(features: DataFrame, forms: DataFrame) -> DataFrame:
    """Raw features of recordings whose participant has a latest post form with a score."""
    labels = latest_post_scores(forms).select(
        F.col("participant").alias("_code"), *SCORE_COLUMNS
    )
    # One row per participant on the label side; Spark broadcasts it when small enough.
    return (
        features.withColumn("_code", normalise_code(F.col("participant")))
        .join(labels, "_code", "inner")
        .filter(F.col(TARGET).isNotNull())
        .drop("_code")
    )


def filled_features(df: DataFrame) -> DataFrame:
    """Features as doubles with missing values set to 0."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS}
    )


def training_table_from(features: DataFrame, forms: DataFrame) -> DataFrame:
    filled = filled_features(labelled_features(features, forms)).select(
        *RECORDING_KEYS, *FEATURE_COLUMNS, *SCORE_COLUMNS
    )
    filled = written_once(filled, "filled")  # both the scaling and its parameters need the features
    return apply_standardizer(filled, fit_standardizer(filled, FEATURE_COLUMNS))


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised training table computed from the landing tables."""
    return training_table_from(
        recording_features_from_lines(read_gaze_lines(spark, data_dir)),
        read_questionnaire(spark, data_dir),
    )


def holdout_split(training: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """The stratified 70/30 split of training rows (``split`` column)."""
    return stratified_split(training, TARGET, RECORDING_KEYS, test_size=TEST_SIZE, seed=seed)


def participant_split(rows: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """A 70/30 split by participant (``split`` column): nobody's recordings are on both sides."""
    return group_split(rows, normalise_code(F.col("participant")), TARGET, test_size=TEST_SIZE, seed=seed)


def baseline_predictions(df: DataFrame, label: str, seed: int = 0) -> DataFrame:
    """Predictions drawn at random with the label shares of ``df`` (hash-seeded per row)."""
    counts = sorted(
        (r[label], r["c"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()
    )
    n = sum(c for _, c in counts)
    cum, acc = [], 0
    for _, c in counts:
        acc += c
        cum.append(acc / n)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in RECORDING_KEYS]), F.lit(1 << 53)) / float(
        1 << 53
    )
    idx = F.size(F.filter(F.array(*[F.lit(x) for x in cum[:-1]]), lambda x: x <= u)) + 1
    pred = F.element_at(F.array(*[F.lit(v) for v, _ in counts]), idx)
    return df.withColumn("prediction", pred), sum((c / n) ** 2 for _, c in counts)


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def training_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the training table and return it as stored."""
    path = out_path or scratch_path(spark, "training")
    load_training_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_table_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores attached by row position, as the original analysis did.

    The i-th participant in ascending name order receives the scores of the
    i-th post-wave form in submission order. Recordings of participants beyond the
    last form keep null scores. The features are those of the original analysis, too.
    """
    feats = recording_features_as_written_from_lines(read_gaze_lines(spark, data_dir))
    feats = written_once(feats, "features")
    parts = dense_position(feats.select("participant").distinct(), ["participant"], name="pos")
    forms = read_questionnaire(spark, data_dir).dropDuplicates().filter(F.col("wave") == "post")
    scores = dense_position(forms, ["created", "response_id"], name="pos").select(
        "pos", *SCORE_COLUMNS
    )
    paired = parts.join(scores, "pos", "left").drop("pos")
    filled = filled_features(feats.join(paired, "participant")).select(
        *RECORDING_KEYS, *FEATURE_COLUMNS, *SCORE_COLUMNS
    )
    return apply_standardizer(filled, fit_standardizer(filled, FEATURE_COLUMNS))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = labelled_features(
        recording_features_from_lines(read_gaze_lines(spark, data_dir)),
        read_questionnaire(spark, data_dir),
    )
    return correlation_matrix(raw, FEATURE_COLUMNS + SCORE_COLUMNS)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(load_training_table(spark, data_dir)).select(*RECORDING_KEYS, "split")


def participant_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side of each training row in a 70/30 split by participant."""
    return participant_split(load_training_table(spark, data_dir)).select(*RECORDING_KEYS, "split")


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = written_once(load_training_table(spark, data_dir).select(*RECORDING_KEYS), "training-keys")
    parts = [
        kfold_assign(t, RECORDING_KEYS, k).select(F.lit(k).alias("k"), *RECORDING_KEYS, "fold")
        for k in (5, 10)
    ]
    return parts[0].unionByName(parts[1])


def stratified_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_training_table(spark, data_dir).select(*RECORDING_KEYS, TARGET)
    return stratified_kfold_assign(t, TARGET, RECORDING_KEYS, 10).select(*RECORDING_KEYS, "fold")


def grouped_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = written_once(load_training_table(spark, data_dir).select(*RECORDING_KEYS), "training-keys")
    parts = [
        group_kfold_assign(t, "participant", k).select(F.lit(k).alias("k"), *RECORDING_KEYS, "fold")
        for k in (5, 10)
    ]
    return parts[0].unionByName(parts[1])


def grouped_stratified_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_training_table(spark, data_dir).select(*RECORDING_KEYS, TARGET)
    return stratified_group_kfold_assign(t, "participant", TARGET, 10).select(
        *RECORDING_KEYS, "fold"
    )


def standardize_on_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled features scaled with means and deviations of the training split only."""
    forms = read_questionnaire(spark, data_dir)
    # The features feed both the split (via the training table) and the scaling.
    feats = written_once(recording_features_from_lines(read_gaze_lines(spark, data_dir)), "features")
    raw = labelled_features(feats, forms)
    split = holdout_split(training_table_from(feats, forms)).select(*RECORDING_KEYS, "split")
    filled = written_once(filled_features(raw).join(split, RECORDING_KEYS), "filled")
    params = fit_standardizer(filled, FEATURE_COLUMNS, fit_on=F.col("split") == "train")
    return apply_standardizer(filled, params).select(
        *RECORDING_KEYS, "split", *FEATURE_COLUMNS, TARGET
    )


def stratified_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_training_table(spark, data_dir).select(*RECORDING_KEYS, TARGET)
    pred, expected = baseline_predictions(t, TARGET)
    return pred.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(float(expected)).alias("expected"),
        F.avg((F.col("prediction") == F.col(TARGET)).cast("double")).alias("accuracy"),
    )
