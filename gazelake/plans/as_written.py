"""The original analysis's semantics, kept for comparison with the corrected jobs.

The original analysis stacked all export files into one table and scanned it
in that single order, ignoring recording boundaries:

* a pupil step is taken from the previous usable line in the *global* sample
  order, whatever its recording, and the very first usable line gets step 0;
* a fixation run is recorded at the first following line that is not a
  fixation (or at the last line of the table), and takes that line's
  participant, recording and gaze duration;
* the saccade count is still per recording, as in the corrected job.

All of it runs on the chunked ordered-sequence operator with an empty key, so
the global order never lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.functions.columns import clean_duration, duration_period, parse_pupil, pupil_present
from gazelake.operators.sequence import DEFAULT_CHUNK_SIZE
from gazelake.plans.features import (
    FIXATION,
    recording_aggregates,
    recording_context,
    recording_lines,
)
from gazelake.plans.ingest import sequenced_lines
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS
from gazelake.sources.landing import read_gaze_lines

_COLUMNS = [
    "file_name",
    "line_no",
    "participant",
    "recording",
    "pupil_right",
    "pupil_left",
    "movement_type",
    "gaze_duration",
]


def global_context(lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every export line in the global sample order with the original scan's signals."""
    counted_flag = (
        F.col("participant").isNotNull()
        & F.col("recording").isNotNull()
        & pupil_present("pupil_right")
        & pupil_present("pupil_left")
    )
    base = lines.select(
        *_COLUMNS[:4],
        counted_flag.alias("counted"),
        parse_pupil("pupil_right", strict=False).alias("pupil_right"),
        parse_pupil("pupil_left", strict=False).alias("pupil_left"),
        "movement_type",
        clean_duration("gaze_duration").alias("gaze_duration"),
    )
    counted = F.when(
        F.col("counted"), F.struct(F.col("pupil_right").alias("r"), F.col("pupil_left").alias("l"))
    )
    ctx = sequenced_lines(base, state="movement_type", counted=counted, chunk_size=chunk_size)

    def step(c: str, p: str):
        return F.when(
            F.col("counted"),
            F.when(F.col("prev_counted").isNull(), F.lit(0.0)).otherwise(
                F.abs(F.col(c) - F.col(f"prev_counted.{p}"))
            ),
        )

    is_fix = F.col("movement_type").eqNullSafe(F.lit(FIXATION))
    prev_fix = F.col("prev_state.v").eqNullSafe(F.lit(FIXATION))
    return ctx.withColumns(
        {
            "diff_right": step("pupil_right", "r"),
            "diff_left": step("pupil_left", "l"),
            # A run ends at the first following non-fixation line, or at the last line.
            "is_event": (prev_fix & ~is_fix) | (is_fix & ~F.col("has_next")),
        }
    )


def pupil_change_series_as_written_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    ctx = global_context(lines, chunk_size)
    return ctx.filter(F.col("counted")).select(
        "seq", "participant", "recording", "diff_right", "diff_left"
    )


def fixation_events_as_written_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    ctx = global_context(lines, chunk_size)
    return ctx.filter(
        F.col("is_event") & F.col("participant").isNotNull() & F.col("recording").isNotNull()
    ).select(
        F.col("seq").alias("end_seq"),
        "participant",
        "recording",
        F.col("gaze_duration").alias("duration"),
        duration_period(F.col("gaze_duration")).alias("period"),
    )


def recording_features_as_written_from_lines(
    lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """The 15 features under the original semantics, one row per recording."""
    ctx = global_context(lines, chunk_size).filter(
        F.col("participant").isNotNull() & F.col("recording").isNotNull()
    )
    ev = F.when(F.col("is_event"), F.col("gaze_duration"))

    def flag(p: str):
        return F.when(F.col("is_event"), (duration_period(F.col("gaze_duration")) == p).cast("double"))

    glob = ctx.groupBy(*RECORDING_KEYS).agg(
        F.avg("diff_right").alias("mean_diff_right"),
        F.avg("diff_left").alias("mean_diff_left"),
        F.max("diff_right").alias("max_diff_right"),
        F.max("diff_left").alias("max_diff_left"),
        F.stddev_samp("diff_right").alias("std_diff_right"),
        F.stddev_samp("diff_left").alias("std_diff_left"),
        F.avg(ev).alias("mean_duration"),
        F.avg(flag("short")).alias("mean_short"),
        F.avg(flag("medium")).alias("mean_medium"),
        F.avg(flag("long")).alias("mean_long"),
        F.stddev_samp(ev).alias("std_duration"),
        F.stddev_samp(flag("short")).alias("std_short"),
        F.stddev_samp(flag("medium")).alias("std_medium"),
        F.stddev_samp(flag("long")).alias("std_long"),
    )
    sacc = recording_aggregates(recording_context(recording_lines(lines), chunk_size)).select(
        *RECORDING_KEYS, "saccade_count"
    )
    # Both sides hold one row per recording.
    return sacc.join(glob, RECORDING_KEYS, "left").select(*RECORDING_KEYS, *FEATURE_COLUMNS)


def pupil_change_series_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return pupil_change_series_as_written_from_lines(read_gaze_lines(spark, data_dir))


def fixation_events_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixation_events_as_written_from_lines(read_gaze_lines(spark, data_dir))


def recording_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return recording_features_as_written_from_lines(read_gaze_lines(spark, data_dir))
