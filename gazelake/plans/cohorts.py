"""Comparisons of the test and control group: recording features, and scores before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.functions.columns import CONTROL_COHORT, TEST_COHORT, cohort_of, normalise_code
from gazelake.plans.features import recording_aggregates, recording_context, recording_lines
from gazelake.plans.labels import latest_scores
from gazelake.schema import FEATURE_COLUMNS
from gazelake.sources.landing import export_lines, read_gaze_lines, read_questionnaire


def _deviation(value: Column) -> Column:
    """Sample standard deviation; exactly 0 for equal values, whatever the rounding."""
    return F.when(F.count(value) > 1, F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value)))


def cohort_feature_comparison_from_lines(lines: DataFrame) -> DataFrame:
    """Per feature the size, mean and deviation of both groups, and their standardised difference.

    A recording belongs to the group of its first file. The effect size divides the
    difference of means by the pooled deviation, and is null where that is 0 or unknown.
    """
    features = recording_aggregates(recording_context(recording_lines(lines)))
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS))
    values = features.select(cohort_of("first_file").alias("cohort"), F.inline(pairs))
    test, control = (F.when(F.col("cohort") == c, F.col("value")) for c in (TEST_COHORT, CONTROL_COHORT))
    stats = values.groupBy("feature").agg(
        F.count(test).alias("n_test"),
        F.count(control).alias("n_control"),
        F.avg(test).alias("mean_test"),
        F.avg(control).alias("mean_control"),
        _deviation(test).alias("std_test"),
        _deviation(control).alias("std_control"),
    )
    squares = (F.col("n_test") - 1) * F.col("std_test") ** 2 + (F.col("n_control") - 1) * F.col("std_control") ** 2
    pooled = F.sqrt(F.try_divide(squares, F.col("n_test") + F.col("n_control") - 2))
    return stats.withColumn("difference", F.col("mean_test") - F.col("mean_control")).withColumn(
        "effect_size", F.try_divide("difference", pooled)
    )


def score_change_from(lines: DataFrame, forms: DataFrame) -> DataFrame:
    """Per group the paired change of the extended score between a participant's latest forms.

    Participants with lines of both groups form the group ``both``, those without any
    ``not recorded``. Only participants scored in both latest forms count.
    """
    pre, post = (latest_scores(forms, w).select("participant", F.col("score_extended").alias(w)) for w in ("pre", "post"))
    scored = pre.join(post, "participant").where("pre IS NOT NULL AND post IS NOT NULL")
    cohort = cohort_of("file_name")
    recorded = (
        export_lines(lines).where("recording IS NOT NULL").groupBy(normalise_code("participant").alias("participant"))
        .agg(F.when(F.min(cohort) == F.max(cohort), F.min(cohort)).otherwise("both").alias("cohort"))
    )
    change = F.col("post") - F.col("pre")
    stats = (
        scored.join(recorded, "participant", "left")
        .groupBy(F.coalesce("cohort", F.lit("not recorded")).alias("cohort"))
        .agg(
            F.count(F.lit(1)).alias("participants"),
            F.avg("pre").alias("mean_pre"),
            F.avg("post").alias("mean_post"),
            F.avg(change).alias("mean_change"),
            _deviation(change).alias("std_change"),
        )
    )
    return stats.withColumn("t", F.try_divide("mean_change", F.col("std_change") / F.sqrt("participants")))


def cohort_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_feature_comparison_from_lines(read_gaze_lines(spark, data_dir))


def score_change_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_change_from(read_gaze_lines(spark, data_dir), read_questionnaire(spark, data_dir))
