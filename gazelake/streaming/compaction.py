"""Backfill of the daily feature and event tables, and their compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.plans.features import fixation_events_from_context, recording_aggregates, recording_context, recording_lines
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS
from gazelake.session import scratch_path, written_once
from gazelake.sources.landing import read_gaze_lines
from gazelake.streaming.store import VersionedTable

VERSION_KEYS = [*RECORDING_KEYS, "batch_day"]


def recording_states(lines: DataFrame, batches: Column | None = None) -> DataFrame:
    """Sequence context of each recording as it stood at the end of every UTC day on which lines of it arrived.

    A state has all lines received up to the end of its ``batch_day``. So a line takes part in the states of its own
    day and of the recording's later ones. ``batches`` may choose among the days.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    rows = written_once(recording_lines(lines, day.alias("day")), "arrivals")
    days = rows.groupBy(*RECORDING_KEYS, F.col("day").alias("batch_day")).agg(F.count(F.lit(1)).alias("arrived")).drop("arrived")
    if batches is not None:
        days = days.where(batches)
    states = rows.join(days, RECORDING_KEYS).where("day <= batch_day").drop("day")
    return recording_context(states, keys=VERSION_KEYS)


def backfill(lines: DataFrame, root: str) -> tuple[VersionedTable, VersionedTable]:
    """Feature and event tables as one batch per UTC arrival day would have left them, in one job.

    A batch adds a new version of each recording with a line received that day, computed
    from all its lines up to the day's end.
    """
    context = written_once(recording_states(lines), "recording-states")
    tables = []
    for name, table in (
        ("features", recording_aggregates(context, VERSION_KEYS).select(*VERSION_KEYS, *FEATURE_COLUMNS)),
        ("events", fixation_events_from_context(context, VERSION_KEYS)),
    ):
        table.withColumn("epoch", F.unix_date("batch_day")).repartition("epoch", *RECORDING_KEYS).write.partitionBy("epoch").parquet(f"{root}/{name}")
        tables.append(VersionedTable(lines.sparkSession, f"{root}/{name}", RECORDING_KEYS))
    return tables[0], tables[1]


def compaction_report(before: VersionedTable, after: VersionedTable, kept: str, dropped: str) -> DataFrame:
    """Per recording the rows that compaction kept and dropped."""
    counts = [t.read_versions().groupBy(*RECORDING_KEYS).agg(F.count(F.lit(1)).alias(n)) for t, n in ((before, "all"), (after, kept))]
    return counts[0].join(counts[1], RECORDING_KEYS).select(*RECORDING_KEYS, kept, (F.col("all") - F.col(kept)).alias(dropped))


def feature_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both tables; per recording its features, their day, its events and the dropped rows."""
    root = scratch_path(spark, "compaction")
    features, events = backfill(read_gaze_lines(spark, data_dir), f"{root}/batches")
    one, other = features.compact(f"{root}/features"), events.compact(f"{root}/events")
    none = F.lit(0).cast("long")
    return (
        one.current()
        .join(compaction_report(features, one, "kept", "dropped_features"), RECORDING_KEYS)
        .join(compaction_report(events, other, "events", "dropped_events"), RECORDING_KEYS, "left")
        .select(
            *RECORDING_KEYS, *FEATURE_COLUMNS, "batch_day",
            F.coalesce("events", none).alias("events"), "dropped_features", F.coalesce("dropped_events", none).alias("dropped_events"),
        )
    )
