"""Daily batch upsert of the feature table, driven by arrival days.

Each UTC calendar day of ``received_at`` is one batch. A batch recomputes,
from all export lines received up to that day's end, the features of every
recording with a line received that day, and writes the rows that changed as
that day's version (``day=<yyyymmdd>/``). Days that wait together are computed in
one job. Finished days are recorded as marker files; a run resumes at the first
unfinished day, and rerunning a finished day rewrites its version from the state
before that day, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazelake.plans.features import recording_aggregates
from gazelake.schema import FEATURE_COLUMNS, RECORDING_KEYS
from gazelake.session import written_once
from gazelake.streaming.compaction import VERSION_KEYS, recording_states
from gazelake.streaming.store import _has_files

# Recomputed doubles count as unchanged within this relative tolerance.
TOLERANCE = 1e-9

_TYPES = {"participant": "string", "recording": "string", "saccade_count": "bigint", "batch_day": "date", "day": "int"}
VERSION_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'double')}" for c in [*RECORDING_KEYS, *FEATURE_COLUMNS, "batch_day", "day"])


def _utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("long")


def _day_id(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _same(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= F.lit(TOLERANCE) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)


class DailyFeatureTable:
    def __init__(self, spark: SparkSession, lines: DataFrame, root: str):
        self.spark, self.lines, self.root = spark, lines, root.rstrip("/")

    def arrival_days(self) -> list[dt.date]:
        # One row per calendar day: bounded by the calendar, not the data.
        # Days are UTC days counted from the epoch, whatever the session time zone.
        rows = self.lines.select(_utc_day(F.col("received_at")).alias("d")).distinct().collect()
        epoch = dt.date(1970, 1, 1)
        return sorted(epoch + dt.timedelta(days=int(r["d"])) for r in rows if r["d"] is not None)

    def _marker(self, d: dt.date) -> str:
        return f"{self.root}/_done/day={_day_id(d)}"

    def finished(self, d: dt.date) -> bool:
        return _has_files(self.spark, f"{self._marker(d)}/*")

    def versions(self, before: dt.date | None = None) -> DataFrame | None:
        path = f"{self.root}/table"
        if not _has_files(self.spark, path):
            return None
        df = self.spark.read.schema(VERSION_SCHEMA).parquet(path)
        return df if before is None else df.filter(F.col("day") < _day_id(before))

    def current(self, before: dt.date | None = None) -> DataFrame | None:
        v = self.versions(before)
        if v is None:
            return None
        latest = v.groupBy(*RECORDING_KEYS).agg(F.max("day").alias("day"))
        return v.join(latest, [*RECORDING_KEYS, "day"], "left_semi")

    def run_day(self, d: dt.date) -> None:
        self.run_days([d])

    def run_days(self, days: Sequence[dt.date]) -> None:
        """Write the versions of several days at once. A row stays out if the recording's version before it is the same."""
        ids = [_day_id(d) for d in days]
        context = recording_states(self.lines, F.col("batch_day").isin(list(days)))
        rows = recording_aggregates(context, VERSION_KEYS).select(*RECORDING_KEYS, *FEATURE_COLUMNS, "batch_day")
        rows = rows.withColumns({"day": F.date_format("batch_day", "yyyyMMdd").cast("int"), "_new": F.lit(True)})
        stored = self.versions()
        if stored is not None:
            rows = rows.unionByName(stored.where(~F.col("day").isin(ids)).withColumn("_new", F.lit(False)))
        before = F.lag(F.struct(*FEATURE_COLUMNS)).over(Window.partitionBy(*RECORDING_KEYS).orderBy("day"))
        same = F.col("_before").isNotNull()
        for c in FEATURE_COLUMNS:
            same = same & _same(F.col(c).cast("double"), F.col(f"_before.{c}").cast("double"))
        changed = written_once(rows.withColumn("_before", before).where(F.col("_new") & ~same).drop("_before", "_new"), "changed-features")
        days_only = {"partitionOverwriteMode": "dynamic"}  # other days' files stay
        changed.repartition("day").write.mode("overwrite").options(**days_only).partitionBy("day").parquet(f"{self.root}/table")
        done = self.spark.createDataFrame([(i, i) for i in ids], "day int, finished int")
        done.coalesce(1).write.mode("overwrite").options(**days_only).partitionBy("day").parquet(f"{self.root}/_done")

    def run_pending(self, until: dt.date | None = None) -> list[dt.date]:
        """Process every unfinished day in order (up to ``until``); returns the days run."""
        days = [d for d in self.arrival_days() if (until is None or d <= until) and not self.finished(d)]
        if days:
            self.run_days(days)
        return days

    def table(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise RuntimeError("no day has been processed yet")
        return cur.select(*RECORDING_KEYS, *FEATURE_COLUMNS, "batch_day")
