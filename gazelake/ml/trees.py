"""Tree models on MLlib, with score values as classes.

The empathy score is both a regression target and, for the classifiers, a class
label. MLlib classifiers need labels ``0..K-1``, so :class:`ScoreClasses`
indexes the distinct score values (a short list: one entry per score value)
and maps predicted indices back to score values with an array lookup.

MLlib grows trees on binned thresholds and caps depth at 30; "no depth limit"
uses that cap, and ``max_bins`` is raised above the default so thresholds come
close to the exact ones on modest data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelake.session import written_once

MAX_DEPTH = 30
MAX_BINS = 256
# Learning rate of each boosting stage.
RATE = 0.1
# Memory for node statistics per iteration: more nodes are split per pass.
MAX_MEMORY_MB = 1024


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


class ScoreClasses:
    """Score values <-> class indices, from the distinct labels of a frame."""

    def __init__(self, df: DataFrame, label: str):
        self.label = label
        self.values = sorted(r[0] for r in df.select(label).distinct().collect() if r[0] is not None)

    def index(self, df: DataFrame, out: str = "label_index") -> DataFrame:
        arr = F.array(*[F.lit(float(v)) for v in self.values])
        index = (F.array_position(arr, F.col(self.label).cast("double")) - 1).cast("double")
        # Without the number of classes, MLlib counts them itself and stops above 100.
        classes = {"ml_attr": {"type": "nominal", "name": out, "num_vals": len(self.values)}}
        return df.withColumn(out, index.alias(out, metadata=classes))

    def value(self, index_col: str = "prediction_index") -> F.Column:
        arr = F.array(*[F.lit(float(v)) for v in self.values])
        return F.element_at(arr, F.col(index_col).cast("int") + 1)


class MLlibClassifier:
    """A tree classifier predicting score values, fitted on indexed labels."""

    def __init__(self, kind: str, features: Sequence[str], label: str, seed: int = 0, trees: int = 100, subset: str = "3"):
        self.kind, self.features, self.label = kind, list(features), label
        self.seed, self.trees, self.subset = seed, trees, subset

    def _estimator(self):
        common = dict(featuresCol="features", labelCol="label_index", predictionCol="prediction_index",
                      maxDepth=MAX_DEPTH, maxBins=MAX_BINS, impurity="gini", seed=self.seed,
                      maxMemoryInMB=MAX_MEMORY_MB)
        if self.kind == "decision_tree":
            return DecisionTreeClassifier(**common)
        if self.kind == "random_forest":
            return RandomForestClassifier(numTrees=self.trees, featureSubsetStrategy=self.subset,
                                          bootstrap=True, **common)
        raise ValueError(self.kind)

    def fit(self, train: DataFrame, classes: ScoreClasses | None = None):
        classes = classes or ScoreClasses(train, self.label)
        data = classes.index(assemble(train, self.features))
        model = self._estimator().fit(data)
        return FittedClassifier(model, classes, self.features)


class FittedClassifier:
    def __init__(self, model, classes: ScoreClasses, features: list):
        self.model, self.classes, self.features = model, classes, features

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        scored = self.model.transform(assemble(df, self.features))
        return scored.withColumn(out, self.classes.value("prediction_index")).drop(
            "features", "rawPrediction", "probability", "prediction_index"
        )


class MLlibRegressor:
    """Tree regressors: one deep tree, a bagged forest, or gradient-boosted depth-3 trees."""

    def __init__(self, kind: str, features: Sequence[str], label: str, seed: int = 0, stages: int = 100):
        self.kind, self.features, self.label, self.seed = kind, list(features), label, seed
        self.stages = stages

    def _estimator(self):
        common = dict(featuresCol="features", labelCol="_target", predictionCol="_pred", seed=self.seed,
                      maxMemoryInMB=MAX_MEMORY_MB)
        if self.kind == "decision_tree":
            return DecisionTreeRegressor(maxDepth=MAX_DEPTH, maxBins=MAX_BINS, **common)
        if self.kind == "random_forest":
            return RandomForestRegressor(numTrees=100, featureSubsetStrategy="all", bootstrap=True,
                                         maxDepth=MAX_DEPTH, maxBins=MAX_BINS, **common)
        if self.kind == "gradient_boosting":
            return DecisionTreeRegressor(maxDepth=3, maxBins=MAX_BINS, **common)
        raise ValueError(self.kind)

    def fit(self, train: DataFrame):
        data = assemble(train, self.features)
        if self.kind == "gradient_boosting":
            return self._boosted(data)
        return FittedRegressor([self._estimator().fit(data.withColumn("_target", F.col(self.label)))], self.features)

    def _boosted(self, data: DataFrame) -> FittedRegressor:
        """Start from the mean label; each stage adds ``RATE`` times a tree fitted to what is left."""
        data = data.select("features", F.col(self.label).cast("double").alias("_label"))
        start, trees = float(data.agg(F.avg("_label")).first()[0]), []
        data = data.withColumn("_target", F.col("_label") - F.lit(start))
        for stage in range(self.stages):
            if stage % 10 == 0:
                data = written_once(data, "boosting")
            trees.append(self._estimator().fit(data))
            left = F.col("_target") - RATE * F.col("_pred")
            data = trees[-1].transform(data).select("features", "_label", left.alias("_target"))
        return FittedRegressor(trees, self.features, start, RATE)


class FittedRegressor:
    """Adds up ``rate`` times each model's prediction, from ``start`` on."""

    def __init__(self, models: list, features: list, start: float = 0.0, rate: float = 1.0):
        self.models, self.features, self.start, self.rate = models, features, start, rate

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        scored = assemble(df, self.features).withColumn(out, F.lit(self.start))
        for model in self.models:
            scored = model.transform(scored).withColumn(out, F.col(out) + self.rate * F.col("_pred")).drop("_pred")
        return scored.drop("features")
