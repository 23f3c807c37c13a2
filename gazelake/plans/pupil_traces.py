"""Pupil traces without blinks: short gaps between two readings are filled on a straight line.

Only readings at most ``MAX_GAP_MS`` apart fill a gap. Recordings are therefore cut into
blocks of time, and each block also gets the lines that close to its edges. One
window per block then sees every reading it needs, however long a recording grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.plans.features import recording_lines
from gazelake.schema import RECORDING_KEYS
from gazelake.session import scratch_path
from gazelake.sources.landing import read_gaze_lines

MAX_GAP_MS = 250
BLOCK_MS = 10 * 60 * 1000

_ORDER = "OVER (PARTITION BY participant, recording, _gz_block ORDER BY _gz_at, file_name, line_no)"


def filled_pupils(rows: DataFrame, max_gap_ms: int = MAX_GAP_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """Recording lines, once each, with short gaps of each eye filled.

    Lines are ordered by time, then file and line. ``filled_right`` and ``filled_left`` tell
    which values were filled in. Other gaps, and those at a recording's ends, stay null. Lines
    of other sensors have no pupil, and don't interrupt a trace.
    """
    at, block, gap = F.unix_micros("recorded_at"), block_ms * 1000, max_gap_ms * 1000
    tracker = F.col("sensor") == "Eye Tracker"
    blocks = F.array_distinct(F.array(*(F.floor((at + d) / block) for d in (0, -gap, gap))))
    out = (
        rows.withColumns({f"pupil_{eye}": F.when(tracker, F.col(f"pupil_{eye}")) for eye in ("right", "left")})
        .withColumns({"_gz_at": at, "_gz_block": F.explode(blocks)})
    )
    context = {"_gz_copy": F.expr(f"lag(struct(file_name, line_no)) {_ORDER} = struct(file_name, line_no)")}
    for eye in ("right", "left"):
        reading = f"CASE WHEN pupil_{eye} IS NOT NULL THEN struct(_gz_at AS at, pupil_{eye} AS size) END"
        context[f"_gz_before_{eye}"] = F.expr(f"lag({reading}) IGNORE NULLS {_ORDER}")
        context[f"_gz_after_{eye}"] = F.expr(f"lead({reading}) IGNORE NULLS {_ORDER}")
    out = out.withColumns(context).where(
        (F.col("_gz_block") == F.floor(F.col("_gz_at") / block)) & ~F.coalesce("_gz_copy", F.lit(False))
    )
    for eye in ("right", "left"):
        size, before, after = F.col(f"pupil_{eye}"), F.col(f"_gz_before_{eye}"), F.col(f"_gz_after_{eye}")
        width = after["at"] - before["at"]
        passed = F.coalesce(F.try_divide(F.col("_gz_at") - before["at"], width), F.lit(0.0))
        fills = tracker & size.isNull() & F.coalesce(width <= gap, F.lit(False))
        out = out.withColumn(f"filled_{eye}", fills).withColumn(
            f"pupil_{eye}", F.when(F.col(f"filled_{eye}"), before["size"] + (after["size"] - before["size"]) * passed).otherwise(size)
        )
    return out.drop(*(c for c in out.columns if c.startswith("_gz_")))


def filled_pupil_trace_from_lines(lines: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per eye-tracker sample, with both pupils."""
    rows = recording_lines(lines, "recorded_at", "sensor").where(F.col("sensor") == "Eye Tracker")
    return filled_pupils(rows, block_ms=block_ms).select(
        *RECORDING_KEYS, "file_name", "line_no", "recorded_at", "pupil_right", "pupil_left", "filled_right", "filled_left"
    )


def filled_pupil_trace(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the trace table and return it as stored."""
    path = out_path or scratch_path(spark, "pupil-trace")
    filled_pupil_trace_from_lines(read_gaze_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
