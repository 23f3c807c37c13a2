"""How far measurements can be relied on: features across a person's recordings, and questionnaire items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazelake.functions.columns import normalise_code
from gazelake.plans.features import recording_features_from_lines
from gazelake.schema import FEATURE_COLUMNS
from gazelake.session import written_once
from gazelake.sources.landing import read_gaze_lines, read_questionnaire

ITEMS = 40  # questions of a complete form


def feature_reliability_from(features: DataFrame) -> DataFrame:
    """Per feature, its variance between and within participants, and the intraclass correlation.

    Every feature has a row. Missing values are left out, so a feature without any has counts of 0.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS))
    people = (
        features.select(normalise_code("participant").alias("code"), F.inline(pairs))
        .where("value IS NOT NULL")
        .groupBy("feature", "code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            (F.count(F.lit(1)) * F.var_pop("value")).alias("squares"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )
    people = written_once(people, "feature-people")
    means = people.groupBy("feature").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    n, a = F.col("recordings"), F.col("participants")
    stats = (
        people.join(means, "feature")
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("participants"),
            F.sum("n").alias("recordings"),
            F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2).alias("apart"),
            F.sum("squares").alias("squares"),
            F.sum(F.col("n").cast("double") ** 2).alias("n_squares"),
            (F.min("least") < F.max("most")).alias("varies"),
        )
        .withColumn("between", F.try_divide("apart", a - 1))
        .withColumn("within", F.try_divide("squares", n - a))
        .withColumn("k", F.try_divide(n - F.col("n_squares") / n, a - 1))
    )
    icc = F.try_divide(F.col("between") - F.col("within"), F.col("between") + (F.col("k") - 1) * F.col("within"))
    names = features.sparkSession.range(1).select(F.explode(F.array(*(F.lit(c) for c in FEATURE_COLUMNS))).alias("feature"))
    return names.join(stats, "feature", "left").select(
        "feature",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("participants", "recordings")),
        "between",
        "within",
        F.when(F.col("varies"), icc).alias("icc"),
    )


def _variance(value: Column) -> Column:
    """Sample variance; exactly 0 for equal values, whatever the rounding."""
    return F.when(F.count(value) > 1, F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_samp(value)))


def item_analysis_from(forms: DataFrame) -> DataFrame:
    """Per wave and item its mean, spread and correlation with the other items, and Cronbach's alpha.

    Each participant's latest form of a wave counts, if all items are answered. Older forms
    never take its place.
    """
    latest = (
        forms.withColumn("participant", normalise_code("participant"))
        .where(F.col("wave").isin("pre", "post") & F.col("participant").isNotNull())
        .groupBy("wave", "participant")
        .agg(F.max_by(F.struct("answers"), F.struct("created", "response_id")).alias("form"))
        .select("wave", F.col("form.answers").alias("answers"))
        .where((F.size("answers") == ITEMS) & ~F.exists("answers", lambda a: a.isNull()))
    )
    total = F.aggregate("answers", F.lit(0), lambda s, a: s + a)
    answers = latest.select("wave", total.alias("total"), F.posexplode("answers").alias("place", "answer"))
    rest = F.col("total") - F.col("answer")
    items = answers.groupBy("wave", (F.col("place") + 1).alias("item")).agg(
        F.count(F.lit(1)).alias("forms"),
        F.avg("answer").alias("mean_answer"),
        _variance(F.col("answer")).alias("variance"),
        _variance(rest).alias("rest_variance"),
        _variance(F.col("total")).alias("total_variance"),
        F.covar_samp("answer", rest).alias("covariance"),
    )
    variance, sum_of_variances = F.col("variance"), F.sum("variance").over(Window.partitionBy("wave"))

    def alpha(k: int, parts: Column, whole: str) -> Column:
        return k / (k - 1) * (1 - F.try_divide(parts, F.col(whole)))

    return items.select(
        "wave",
        "item",
        "forms",
        "mean_answer",
        F.sqrt(variance).alias("std_answer"),
        F.try_divide("covariance", F.sqrt(variance * F.col("rest_variance"))).alias("rest_correlation"),
        alpha(ITEMS, sum_of_variances, "total_variance").alias("alpha"),
        alpha(ITEMS - 1, sum_of_variances - variance, "rest_variance").alias("alpha_without"),
    )


def feature_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_reliability_from(recording_features_from_lines(read_gaze_lines(spark, data_dir)))


def questionnaire_item_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_analysis_from(read_questionnaire(spark, data_dir))
