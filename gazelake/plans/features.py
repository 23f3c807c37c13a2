"""Per-recording pupil, fixation and saccade features from export lines.

A recording is a non-null ``(participant, recording)`` pair; its lines are
ordered by ``file_name`` then ``line_no``. Three signals are derived from that
order, all in one pass of :func:`~gazelake.operators.sequence.ordered_context`:

* pupil steps -- for lines whose two pupil texts are present, the absolute
  change of each eye from the recording's previous such line;
* fixation events -- maximal runs of ``Fixation`` lines, each taking the
  duration of its first line, classed short (<= 150 ms), long (>= 900 ms) or
  medium (anything else, missing included);
* saccade transitions -- adjacent ``Fixation`` -> ``Saccade`` line pairs.

The 15 features then come out of a single ``groupBy(participant, recording)``
with conditional aggregates, which Spark pre-aggregates on the map side, so a
participant holding a large share of all lines does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazelake.functions.columns import (
    clean_duration,
    duration_period,
    parse_pupil,
    period_code,
    pupil_present,
)
from gazelake.operators.sequence import DEFAULT_CHUNK_SIZE, ordered_context
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS
from gazelake.session import scratch_path
from gazelake.sources.landing import export_lines, read_gaze_lines

FIXATION = "Fixation"
SACCADE = "Saccade"

_LINE_COLUMNS = [
    "participant",
    "recording",
    "file_name",
    "line_no",
    "pupil_right",
    "pupil_left",
    "movement_type",
    "gaze_duration",
]


def recording_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Export lines that belong to a recording, with parsed measurements and ``more`` columns as they are.

    Pupil values: both texts present makes the line a *counted* line; within a
    counted line the text ``0.00`` (no reading) is null. Text that is not a
    number is read as no reading here; the quarantine job reports such lines.
    """
    rec = export_lines(lines).filter(
        F.col("participant").isNotNull() & F.col("recording").isNotNull()
    )
    return rec.select(
        *_LINE_COLUMNS[:4],
        (pupil_present("pupil_right") & pupil_present("pupil_left")).alias("counted"),
        parse_pupil("pupil_right", strict=False).alias("pupil_right"),
        parse_pupil("pupil_left", strict=False).alias("pupil_left"),
        "movement_type",
        clean_duration("gaze_duration").alias("gaze_duration"),
        *more,
    )


def recording_context(
    rec_lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, keys: Sequence[str] = RECORDING_KEYS
) -> DataFrame:
    """Sequence context per recording line: previous counted pupils, run starts, previous state.

    ``keys`` may name further columns, to tell several states of one recording apart.
    """
    counted = F.when(
        F.col("counted"),
        F.struct(F.col("pupil_right").alias("r"), F.col("pupil_left").alias("l")),
    )
    ctx = ordered_context(
        rec_lines,
        keys=keys,
        majors=["file_name"],
        minor="line_no",
        state="movement_type",
        run_value=FIXATION,
        run_payload=["file_name", "line_no", "gaze_duration"],
        counted=counted,
        chunk_size=chunk_size,
    )
    return ctx.withColumns(
        {
            "diff_right": F.when(
                F.col("counted"), F.abs(F.col("pupil_right") - F.col("prev_counted.r"))
            ),
            "diff_left": F.when(
                F.col("counted"), F.abs(F.col("pupil_left") - F.col("prev_counted.l"))
            ),
            "event_duration": F.when(F.col("is_run_start"), F.col("gaze_duration")),
            "is_transition": F.col("prev_state.v").eqNullSafe(F.lit(FIXATION))
            & F.col("movement_type").eqNullSafe(F.lit(SACCADE)),
        }
    )


def _event_flag(period: str):
    return F.when(
        F.col("is_run_start"), (duration_period(F.col("gaze_duration")) == period).cast("double")
    )


def recording_aggregates(ctx: DataFrame, keys: Sequence[str] = RECORDING_KEYS) -> DataFrame:
    """All per-recording statistics in one aggregation, plus counts used for filtering."""
    dur = F.col("event_duration")
    return ctx.groupBy(*keys).agg(
        F.avg("diff_right").alias("mean_diff_right"),
        F.avg("diff_left").alias("mean_diff_left"),
        F.max("diff_right").alias("max_diff_right"),
        F.max("diff_left").alias("max_diff_left"),
        F.stddev_samp("diff_right").alias("std_diff_right"),
        F.stddev_samp("diff_left").alias("std_diff_left"),
        F.avg(dur).alias("mean_duration"),
        F.avg(_event_flag("short")).alias("mean_short"),
        F.avg(_event_flag("medium")).alias("mean_medium"),
        F.avg(_event_flag("long")).alias("mean_long"),
        F.stddev_samp(dur).alias("std_duration"),
        F.stddev_samp(_event_flag("short")).alias("std_short"),
        F.stddev_samp(_event_flag("medium")).alias("std_medium"),
        F.stddev_samp(_event_flag("long")).alias("std_long"),
        F.count_if(F.col("is_transition")).cast("long").alias("saccade_count"),
        F.count_if(F.col("counted")).cast("long").alias("counted_lines"),
        F.count_if(F.col("is_run_start")).cast("long").alias("events"),
        F.min("file_name").alias("first_file"),
    )


def recording_features_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """The 15-feature table, one row per recording, from landed lines."""
    ctx = recording_context(recording_lines(lines), chunk_size)
    return recording_aggregates(ctx).select(*RECORDING_KEYS, *FEATURE_COLUMNS)


def pupil_change_series_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """One row per counted line with its parsed pupils and absolute steps."""
    ctx = recording_context(recording_lines(lines), chunk_size)
    return ctx.filter(F.col("counted")).select(
        *RECORDING_KEYS,
        "file_name",
        "line_no",
        "pupil_right",
        "pupil_left",
        "diff_right",
        "diff_left",
    )


def pupil_change_stats_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Mean, max and sample deviation of each eye's steps, for recordings with counted lines."""
    agg = recording_aggregates(recording_context(recording_lines(lines), chunk_size))
    return agg.filter(F.col("counted_lines") > 0).select(
        *RECORDING_KEYS,
        "mean_diff_right",
        "mean_diff_left",
        "max_diff_right",
        "max_diff_left",
        "std_diff_right",
        "std_diff_left",
    )


def fixation_events_from_context(ctx: DataFrame, keys: Sequence[str] = RECORDING_KEYS) -> DataFrame:
    """One row per maximal fixation run within a recording."""
    fix = ctx.filter(F.col("movement_type").eqNullSafe(F.lit(FIXATION)))
    ev = fix.groupBy(*keys, F.col("run_start").alias("start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max(F.struct("file_name", "line_no")).alias("last"),
    )
    period = duration_period(F.col("start.gaze_duration"))
    return ev.select(
        *keys,
        F.col("start.file_name").alias("file_name"),
        F.col("start.line_no").alias("first_line"),
        F.col("last.line_no").alias("last_line"),
        F.col("samples").cast("long").alias("samples"),
        F.col("start.gaze_duration").alias("duration"),
        period.alias("period"),
        period_code(period).alias("period_code"),
    )


def fixation_events_from_lines(lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    return fixation_events_from_context(recording_context(recording_lines(lines), chunk_size))


def fixation_period_stats_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Duration mean/deviation and period shares per recording with at least one event."""
    agg = recording_aggregates(recording_context(recording_lines(lines), chunk_size))
    return agg.filter(F.col("events") > 0).select(
        *RECORDING_KEYS,
        "events",
        "mean_duration",
        "mean_short",
        "mean_medium",
        "mean_long",
        "std_duration",
        "std_short",
        "std_medium",
        "std_long",
    )


def saccade_transition_counts_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    agg = recording_aggregates(recording_context(recording_lines(lines), chunk_size))
    return agg.select(*RECORDING_KEYS, "saccade_count")


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the landing tables.


def write_feature_table(feats: DataFrame, path: str, buckets: int = 0) -> None:
    """Write the feature table, keyed and sorted by (participant, recording).

    Rows are hash-partitioned on the key (``buckets`` files, or the session's
    shuffle partitions when 0) and sorted within each file, so readers that
    filter or join on the key prune row groups.
    """
    parts = feats.repartition(buckets, *RECORDING_KEYS) if buckets else feats.repartition(*RECORDING_KEYS)
    parts.sortWithinPartitions(*RECORDING_KEYS).write.mode("overwrite").parquet(path)


def recording_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Flagship job: export lines to 15 features per recording, written as the feature table."""
    path = out_path or scratch_path(spark, "features")
    write_feature_table(recording_features_from_lines(read_gaze_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select(*RECORDING_KEYS, *FEATURE_COLUMNS)


def pupil_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pupil_change_series_from_lines(read_gaze_lines(spark, data_dir))


def pupil_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pupil_change_stats_from_lines(read_gaze_lines(spark, data_dir))


def fixation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixation_events_from_lines(read_gaze_lines(spark, data_dir))


def fixation_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixation_period_stats_from_lines(read_gaze_lines(spark, data_dir))


def saccade_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return saccade_transition_counts_from_lines(read_gaze_lines(spark, data_dir))


def approx_pupil_change_quantiles_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, accuracy: int = 10_000
) -> DataFrame:
    """Per cohort and eye: exact step count and approximate quartiles and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, so the quantiles
    come out of one map-side-combined aggregation; its rank error is at most
    ``n / accuracy``.
    """
    from gazelake.functions.columns import cohort_of

    steps = pupil_change_series_from_lines(lines, chunk_size)
    long = steps.select(
        cohort_of(F.col("file_name")).alias("cohort"),
        F.explode(
            F.array(
                F.struct(F.lit("right").alias("eye"), F.col("diff_right").alias("step")),
                F.struct(F.lit("left").alias("eye"), F.col("diff_left").alias("step")),
            )
        ).alias("e"),
    ).select("cohort", "e.eye", "e.step")
    q = F.percentile_approx(
        F.col("step"), F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)]), accuracy
    )
    return (
        long.filter(F.col("step").isNotNull())
        .groupBy("cohort", "eye")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
        .select(
            "cohort",
            "eye",
            "n",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            F.col("q")[3].alias("q90"),
        )
    )


def approx_pupil_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_pupil_change_quantiles_from_lines(read_gaze_lines(spark, data_dir))


def recording_quality_from_lines(lines: DataFrame) -> DataFrame:
    """Per recording its eye-tracker samples, the shares of valid and of eyeless ones, and the longest gap.

    Gaps are found within hours first, then between the first and last samples of
    successive hours, so a very long recording is spread over many tasks.
    """
    sample = F.col("sensor").eqNullSafe("Eye Tracker")
    rows = (
        export_lines(lines)
        .filter(F.col("participant").isNotNull() & F.col("recording").isNotNull())
        .select(
            *RECORDING_KEYS,
            "file_name",
            "line_no",
            sample.alias("sample"),
            (sample & F.col("validity_left").eqNullSafe("Valid") & F.col("validity_right").eqNullSafe("Valid")).alias("valid"),
            (sample & F.col("movement_type").eqNullSafe("EyesNotFound")).alias("eyeless"),
            F.when(sample, F.unix_micros("recorded_at")).alias("at"),
            F.date_trunc("hour", "recorded_at").alias("hour"),
        )
        .dropDuplicates(["file_name", "line_no"])
    )
    within = Window.partitionBy(*RECORDING_KEYS, "hour").orderBy("at")
    hours = rows.withColumn("gap", F.col("at") - F.lag("at").over(within)).groupBy(*RECORDING_KEYS, "hour").agg(
        F.count_if("sample").alias("samples"),
        F.count_if("valid").alias("valid"),
        F.count_if("eyeless").alias("eyeless"),
        F.max("gap").alias("gap"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    before = Window.partitionBy(*RECORDING_KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest("gap", F.col("first") - F.max("last").over(before))
    return hours.withColumn("gap", gap).groupBy(*RECORDING_KEYS).agg(
        F.sum("samples").alias("samples"),
        F.try_divide(F.sum("valid"), F.sum("samples")).alias("valid_share"),
        F.try_divide(F.sum("eyeless"), F.sum("samples")).alias("eyes_not_found_share"),
        (F.max("gap") / 1000).alias("longest_gap_ms"),
    )


def recording_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return recording_quality_from_lines(read_gaze_lines(spark, data_dir))
