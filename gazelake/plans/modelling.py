"""Model comparison, feature selection, tuning and holdout evaluation.

The training table (one row per labelled recording) is computed once per job
and written once; fold and split assignments are columns on it. Classifiers treat
each score value as a class and predict score values; regressors predict the
extended score. Linear models (least squares, Bayesian ridge) are solved from
per-fold moments in one aggregation; trees grow for all folds at once
(:mod:`gazelake.ml.grown_trees`, :mod:`gazelake.ml.extra_trees`).
"""

from __future__ import annotations

import json
from functools import reduce

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazelake.functions.columns import normalise_code
from gazelake.ml.extra_trees import ExtraTreesClassifier
from gazelake.ml.grown_trees import GROUP_ROWS, Forest, Task, tree_predictions, tree_votes
from gazelake.ml.linear import BayesianRidge, LeastSquares, fold_errors_from_moments, moments_by
from gazelake.ml.trees import MLlibClassifier, MLlibRegressor
from gazelake.ml.validation import (
    BAYESIAN_RIDGE_GRID,
    accuracy,
    cross_val_predict,
    regression_error,
    sample_grid,
)
from gazelake.operators.folds import group_kfold_assign, kfold_assign, stratified_kfold_assign
from gazelake.operators.stats import apply_standardizer, box_stats, fit_standardizer, pick_best, score_summary
from gazelake.plans.features import recording_features_from_lines
from gazelake.plans.training import (
    baseline_predictions,
    filled_features,
    holdout_split,
    labelled_features,
    load_training_table,
    participant_split,
)
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS, TARGET
from gazelake.session import scratch_path, written_once
from gazelake.sources.landing import read_gaze_lines, read_questionnaire

RF_SEED = 50
SEARCH_SEED = 0
SWEEP_KS = list(range(2, 16))
CLASSIFIERS = ["extra_trees", "decision_tree", "random_forest"]
REGRESSORS = ["linear_regression", "decision_tree", "random_forest", "gradient_boosting", "bayesian_ridge"]


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_once(load_training_table(spark, data_dir), "model-input")


def _stratified_folds(training: DataFrame) -> DataFrame:
    return written_once(stratified_kfold_assign(training, TARGET, RECORDING_KEYS, 10), "model-input")


def _kfolds(training: DataFrame, k: int) -> DataFrame:
    return written_once(kfold_assign(training, RECORDING_KEYS, k), "model-input")


#: Fully grown trees, and boosted trees of three levels.
FORESTS = {
    "decision_tree": Forest(classify=True),
    "random_forest": Forest(classify=True, trees=100, per_split=3, bootstrap=True, seed=RF_SEED),
}
REGRESSION_FORESTS = {
    "decision_tree": Forest(classify=False),
    "random_forest": Forest(classify=False, trees=100, bootstrap=True),
    "gradient_boosting": Forest(classify=False, max_depth=3, stages=100),
}


def _fold_tasks(folds: DataFrame, features=FEATURE_COLUMNS) -> list[Task]:
    ids = sorted(r[0] for r in folds.select("fold").distinct().collect())
    return [Task(int(f), F.col("fold") == f, features) for f in ids]


def classifier_fold_scores(folds: DataFrame, kind: str) -> DataFrame:
    """(fold, test_rows, accuracy) of one classifier over the stratified folds."""
    if kind == "extra_trees":
        est = ExtraTreesClassifier(FEATURE_COLUMNS, TARGET, trees=1000, max_depth=4, max_features=3, seed=0)
        preds = est.cross_val_predict(folds, "fold")
    else:
        preds = tree_predictions(folds, TARGET, _fold_tasks(folds), FORESTS[kind]).withColumnsRenamed({"task": "fold", "label": TARGET})
    return accuracy(preds, TARGET).select(F.col("fold").cast("int"), "test_rows", "accuracy")


def all_classifier_fold_scores(folds: DataFrame, kinds=CLASSIFIERS) -> DataFrame:
    """(model, fold, test_rows, accuracy) for several classifiers over the same folds."""
    parts = [classifier_fold_scores(folds, kind).select(F.lit(kind).alias("model"), "*") for kind in kinds]
    return reduce(DataFrame.unionByName, parts)


def regressor_fold_scores(folds: DataFrame, kind: str, features=FEATURE_COLUMNS) -> DataFrame:
    """(fold, test_rows, rmse) of one regressor over the contiguous folds."""
    spark = folds.sparkSession
    if kind in ("linear_regression", "bayesian_ridge"):
        est = LeastSquares(features, TARGET) if kind == "linear_regression" else BayesianRidge(features, TARGET)
        rows = fold_errors_from_moments(moments_by(folds, features, TARGET, by="fold"), est)
        return spark.createDataFrame(
            [(f, n, float(mse) ** 0.5) for f, n, mse in rows], "fold int, test_rows bigint, rmse double"
        )
    if kind == "gradient_boosting" and folds.count() > GROUP_ROWS:
        # Each stage needs all rows, so beyond one task's memory the stages are MLlib trees.
        preds = cross_val_predict(folds, lambda tr: MLlibRegressor(kind, features, TARGET, seed=0).fit(tr))
    else:
        preds = tree_predictions(folds, TARGET, _fold_tasks(folds, features), REGRESSION_FORESTS[kind]).withColumnsRenamed({"task": "fold", "label": TARGET})
    return regression_error(preds, TARGET).select(F.col("fold").cast("int"), "test_rows", "rmse")


def all_regressor_fold_scores(folds: DataFrame, kinds=REGRESSORS, features=FEATURE_COLUMNS) -> DataFrame:
    """(model, fold, test_rows, rmse) for several regressors over the same folds."""
    parts = [regressor_fold_scores(folds, kind, features).select(F.lit(kind).alias("model"), "*") for kind in kinds]
    return reduce(DataFrame.unionByName, parts)


def _all_regressor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_once(all_regressor_fold_scores(_kfolds(_training(spark, data_dir), 5)), "model-input")


def feature_ranking(training: DataFrame, split: DataFrame) -> DataFrame:
    """Random-forest importances on the training split, with per-tree spread and rank."""
    train = split.filter(F.col("split") == "train")
    if train.count() > GROUP_ROWS:
        # The upper levels of such trees are MLlib's, and so are their gains.
        model = MLlibClassifier("random_forest", FEATURE_COLUMNS, TARGET, seed=RF_SEED).fit(train).model
        gains = np.array([t.featureImportances.toArray() for t in model.trees])
    else:
        task = Task(0, F.col("split") != "train", FEATURE_COLUMNS)
        trees = tree_votes(split, TARGET, [task], FORESTS["random_forest"]).where("row < 0")
        gains = np.array([r["importances"] for r in trees.select("importances").collect()])
    rows = zip(FEATURE_COLUMNS, gains.mean(0).tolist(), gains.std(0).tolist())
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    # One row per feature: fifteen model-derived values.
    return training.sparkSession.createDataFrame(
        [(f, i, s, r + 1) for r, (f, i, s) in enumerate(ranked)],
        "feature string, importance double, std double, rank int",
    )


def sweep(split: DataFrame, ranking: DataFrame, ks=SWEEP_KS) -> DataFrame:
    """Test RMSE of the random forest refitted on the top-k features, for each k; all forests grow in one job."""
    order = [r["feature"] for r in ranking.orderBy("rank").collect()]
    tasks = [Task(k, F.col("split") != "train", order[:k]) for k in ks]
    preds = tree_predictions(split, TARGET, tasks, FORESTS["random_forest"])
    return regression_error(preds.withColumnRenamed("task", "fold"), "label").select(F.col("fold").cast("int").alias("k"), "rmse").orderBy("k")


def choose_features(sweep_df: DataFrame, ranking: DataFrame) -> DataFrame:
    best = sweep_df.orderBy("rmse", "k").first()["k"]
    return ranking.filter(F.col("rank") <= best).select("feature", "rank", F.lit(best).cast("int").alias("k"))


def _selection(spark: SparkSession, data_dir: str):
    training = _training(spark, data_dir)
    split = written_once(holdout_split(training), "model-input")
    ranking = feature_ranking(training, split)
    sw = sweep(split, ranking)
    return training, split, ranking, sw, choose_features(sw, ranking)


def random_search(training: DataFrame, n_candidates: int = 10, k: int = 10, seed: int = SEARCH_SEED):
    """Score sampled Bayesian ridge settings by mean k-fold negated MSE; refit the best on all rows."""
    folds = _kfolds(training, k)
    per_fold = moments_by(folds, FEATURE_COLUMNS, TARGET, by="fold")
    rows = []
    for params in sample_grid(BAYESIAN_RIDGE_GRID, n_candidates, seed):
        est = BayesianRidge(FEATURE_COLUMNS, TARGET, **params)
        errs = fold_errors_from_moments(per_fold, est)
        rows.append((params, -sum(m for _, _, m in errs) / len(errs)))
    best_i = max(range(len(rows)), key=lambda i: (rows[i][1], -i))
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    best_model = BayesianRidge(FEATURE_COLUMNS, TARGET, **rows[best_i][0]).fit_moments(total)
    return rows, best_i, best_model


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def extra_trees_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_fold_scores(_stratified_folds(_training(spark, data_dir)), "extra_trees")


def decision_tree_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_fold_scores(_stratified_folds(_training(spark, data_dir)), "decision_tree")


def random_forest_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_fold_scores(_stratified_folds(_training(spark, data_dir)), "random_forest")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    training = _training(spark, data_dir)
    folds = _stratified_folds(training)
    pred, _ = baseline_predictions(training, TARGET)
    base = accuracy(pred, TARGET, by=None).select(
        F.lit("stratified_baseline").alias("model"),
        F.lit(1).alias("folds"),
        F.col("accuracy").alias("mean_accuracy"),
        F.lit(0.0).alias("std_accuracy"),
    )
    scores = all_classifier_fold_scores(folds, CLASSIFIERS)
    summary = score_summary(scores, "model", "accuracy", "accuracy")
    order = F.when(F.col("model") == "extra_trees", 0).when(F.col("model") == "decision_tree", 1).otherwise(2)
    trees = pick_best(summary.withColumn("_o", order), "mean_accuracy", "_o", highest=True).drop("_o")
    return base.withColumn("best", F.lit(False)).unionByName(
        trees.select("model", "folds", "mean_accuracy", "std_accuracy", "best")
    )


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    training = _training(spark, data_dir)
    return feature_ranking(training, written_once(holdout_split(training), "model-input"))


def feature_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    training = _training(spark, data_dir)
    split = written_once(holdout_split(training), "model-input")
    return sweep(split, feature_ranking(training, split))


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selection(spark, data_dir)[4]


def linear_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_fold_scores(_kfolds(_training(spark, data_dir), 5), "linear_regression")


def decision_tree_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_fold_scores(_kfolds(_training(spark, data_dir), 5), "decision_tree")


def random_forest_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_fold_scores(_kfolds(_training(spark, data_dir), 5), "random_forest")


def gradient_boosting_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_fold_scores(_kfolds(_training(spark, data_dir), 5), "gradient_boosting")


def bayesian_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_fold_scores(_kfolds(_training(spark, data_dir), 5), "bayesian_ridge")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _all_regressor_scores(spark, data_dir)
    summary = score_summary(scores, "model", "rmse", "rmse")
    order = F.array_position(F.array(*[F.lit(m) for m in REGRESSORS]), F.col("model"))
    return pick_best(summary.withColumn("_o", order), "mean_rmse", "_o").orderBy("_o").select(
        "model", "mean_rmse", "std_rmse", "best"
    )


def regressor_score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_all_regressor_scores(spark, data_dir), "model", "rmse")


def bayesian_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = BayesianRidge(FEATURE_COLUMNS, TARGET).fit(_training(spark, data_dir))
    return spark.createDataFrame(model.terms(), "term string, value double")


_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("n_iter", T.IntegerType()),
        T.StructField("alpha_1", T.DoubleType()),
        T.StructField("alpha_2", T.DoubleType()),
        T.StructField("lambda_1", T.DoubleType()),
        T.StructField("lambda_2", T.DoubleType()),
        T.StructField("alpha_init", T.DoubleType()),
        T.StructField("lambda_init", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("best", T.BooleanType()),
    ]
)


def bayesian_ridge_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, best_i, _ = random_search(_training(spark, data_dir))
    out = [
        (p["n_iter"], p["alpha_1"], p["alpha_2"], p["lambda_1"], p["lambda_2"], p["alpha_init"],
         p["lambda_init"], float(s), i == best_i)
        for i, (p, s) in enumerate(rows)
    ]
    return spark.createDataFrame(out, _SEARCH_SCHEMA)


def _holdout(training: DataFrame, split: DataFrame, chosen: list, tuned_params: dict) -> DataFrame:
    spark = training.sparkSession
    train = split.filter(F.col("split") == "train")
    out = None
    for name, est in (
        ("untuned", BayesianRidge(chosen, TARGET)),
        ("tuned", BayesianRidge(chosen, TARGET, **tuned_params)),
    ):
        model = est.fit(train)
        err = regression_error(model.transform(split), TARGET, by="split").select(
            F.lit(name).alias("model"), F.col("split").alias("side"),
            F.col("test_rows").alias("rows"), "rmse",
        )
        out = err if out is None else out.unionByName(err)
    return out


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    training, split, _, _, chosen = _selection(spark, data_dir)
    rows, best_i, _ = random_search(training)
    names = [r["feature"] for r in chosen.orderBy("rank").collect()]
    return _holdout(training, split, names, rows[best_i][0])


def selected_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the training rows restricted to the chosen features, in rank order."""
    training, _, _, _, chosen = _selection(spark, data_dir)
    names = [r["feature"] for r in chosen.orderBy("rank").collect()]
    table = training.select(
        *RECORDING_KEYS,
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
        F.array(*[F.col(n).cast("double") for n in names]).alias("features"),
        TARGET,
    )
    path = out_path or scratch_path(spark, "selected-features")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scaled_participant_split(filled: DataFrame) -> DataFrame:
    """Rows with their side of the split by participant, scaled by the training side's means and deviations."""
    split = written_once(participant_split(filled), "model-input")
    params = fit_standardizer(split, FEATURE_COLUMNS, fit_on=F.col("split") == "train")
    return written_once(apply_standardizer(split, params), "model-input")


def unlabelled_recording_scores(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write predicted scores of the recordings without a usable questionnaire score.

    The model is a Bayesian ridge regression on all labelled recordings; theirs are also
    the means and deviations that scale the features of the others.
    """
    features = written_once(recording_features_from_lines(read_gaze_lines(spark, data_dir)), "features")
    labelled = written_once(filled_features(labelled_features(features, read_questionnaire(spark, data_dir))), "model-input")
    if labelled.isEmpty():
        raise ValueError("no recording has a score to learn from")
    params = fit_standardizer(labelled, FEATURE_COLUMNS)
    model = BayesianRidge(FEATURE_COLUMNS, TARGET).fit(apply_standardizer(labelled, params))
    others = filled_features(features.join(labelled.select(*RECORDING_KEYS), RECORDING_KEYS, "left_anti"))
    scored = model.transform(apply_standardizer(others, params), "predicted_score")
    path = out_path or scratch_path(spark, "predicted-scores")
    scored.select(*RECORDING_KEYS, "predicted_score").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unseen_predictions_from(features: DataFrame, forms: DataFrame, k: int = 10) -> DataFrame:
    """Each labelled participant's score, predicted by a model of the participants in other folds.

    Features are scaled by the fitted rows alone. ``baseline`` is those rows' mean score.
    """
    rows = filled_features(labelled_features(features, forms)).withColumn("participant", normalise_code("participant"))
    folds = written_once(group_kfold_assign(written_once(rows, "model-input"), "participant", k), "folds")
    edges = [f(c).alias(f"{n}_{c}") for c in FEATURE_COLUMNS for n, f in (("min", F.min), ("max", F.max))]
    ranges = {r["fold"]: r for r in folds.groupBy("fold").agg(*edges).collect()}  # one row per fold
    if len(ranges) < 2:
        raise ValueError("predicting unseen participants needs at least two of them")
    moments = moments_by(folds, FEATURE_COLUMNS, TARGET, "fold")
    predicted = baseline = F.lit(None).cast("double")
    for fold in ranges:
        others = [f for f in ranges if f != fold]
        varies = [min(ranges[f][f"min_{c}"] for f in others) < max(ranges[f][f"max_{c}"] for f in others) for c in FEATURE_COLUMNS]
        fitted = reduce(lambda a, b: a + b, (moments[f] for f in others))
        model = BayesianRidge(FEATURE_COLUMNS, TARGET).fit_scaled(fitted, np.array(varies))
        predicted = F.when(F.col("fold") == fold, model.prediction()).otherwise(predicted)
        baseline = F.when(F.col("fold") == fold, fitted.sy / fitted.n).otherwise(baseline)
    return folds.withColumns({"predicted": predicted, "baseline": baseline}).groupBy("participant", "fold").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.max(TARGET).alias(TARGET),
        F.avg("predicted").alias("predicted"),
        F.max("baseline").alias("baseline"),
    )


def unseen_participant_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_predictions_from(
        recording_features_from_lines(read_gaze_lines(spark, data_dir)), read_questionnaire(spark, data_dir)
    )


def empathy_model_end_to_end(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Split, rank, select, compare and tune on the training split; report and save the final model.

    Every split and fold is by participant, since recordings of one participant share
    their score. Scaling, feature selection (with a validation split carved out of the
    training rows), comparison and tuning see training rows only; the test rows are
    touched once, for the final report.
    """
    rows = labelled_features(
        recording_features_from_lines(read_gaze_lines(spark, data_dir)), read_questionnaire(spark, data_dir)
    )
    split = scaled_participant_split(written_once(filled_features(rows), "model-input"))
    train_rows = split.filter(F.col("split") == "train").drop("split")
    train_rows = written_once(train_rows.withColumn("person", normalise_code("participant")), "model-input")
    inner = written_once(participant_split(train_rows, seed=11), "model-input")
    ranking = feature_ranking(train_rows, inner)
    chosen = choose_features(sweep(inner, ranking), ranking)
    names = [r["feature"] for r in chosen.orderBy("rank").collect()]

    folds = written_once(group_kfold_assign(train_rows, "person", 5), "model-input")
    means = {
        r["model"]: float(r["m"])
        for r in all_regressor_fold_scores(folds, REGRESSORS, names)
        .groupBy("model")
        .agg(F.avg("rmse").alias("m"))
        .collect()
    }
    report = [("compare", kind, "mean_rmse", means[kind]) for kind in REGRESSORS]
    per_fold = moments_by(group_kfold_assign(train_rows, "person", 10), names, TARGET, by="fold")
    cands = []
    for params in sample_grid(BAYESIAN_RIDGE_GRID, 10, SEARCH_SEED):
        errs = fold_errors_from_moments(per_fold, BayesianRidge(names, TARGET, **params))
        cands.append((params, -sum(m for _, _, m in errs) / len(errs)))
    best_params = max(cands, key=lambda c: c[1])[0]
    final = BayesianRidge(names, TARGET, **best_params).fit(train_rows)
    errs = regression_error(final.transform(split), TARGET, by="split").collect()
    for r in errs:
        report.append(("holdout", "bayesian_ridge", f"rmse_{r['split']}", float(r["rmse"])))
    report.append(("select", "features", "k", float(len(names))))

    path = model_path or scratch_path(spark, "final-model")
    spec = {"features": names, "params": best_params, "terms": final.terms()}
    spark.createDataFrame([(json.dumps(spec),)], "model string").coalesce(1).write.mode("overwrite").text(path)
    return spark.createDataFrame(report, "step string, subject string, metric string, value double")
