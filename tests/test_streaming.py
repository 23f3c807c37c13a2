"""Streaming and daily jobs end where the batch jobs are, including after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from gazelake.plans.features import fixation_events_from_lines, recording_features_from_lines
from gazelake.sources.landing import read_gaze_lines
from gazelake.streaming.daily import DailyFeatureTable
from tests.oracle import assert_same

KEY = ["participant", "recording"]


def _land(lines, path, parts):
    """Write the lines as ``parts`` arrival files, oldest arrivals first."""
    bounds = lines.approxQuantile("received_at_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(parts):
        (
            lines.filter((F.col("received_at_s") > edges[i]) & (F.col("received_at_s") <= edges[i + 1]))
            .drop("received_at_s")
            .coalesce(1)
            .write.parquet(os.path.join(path, f"arrival-{i:03d}"))
        )


@pytest.fixture(scope="module")
def landed(spark, sf_small, tmp_path_factory):
    raw = read_gaze_lines(spark, sf_small)
    base = tmp_path_factory.mktemp("landing")
    src = raw.withColumn("received_at_s", F.unix_micros("received_at").cast("double"))
    _land(src, str(base / "all"), 4)
    return raw, str(base / "all")


def test_daily_upsert_resumes_and_is_idempotent(spark, sf_small, tmp_path):
    raw = read_gaze_lines(spark, sf_small)
    job = DailyFeatureTable(spark, raw, str(tmp_path / "daily"))
    days = job.arrival_days()
    job.run_pending(until=days[len(days) // 2])
    job2 = DailyFeatureTable(spark, raw, str(tmp_path / "daily"))
    ran = job2.run_pending()
    assert ran and ran[0] > days[len(days) // 2]
    final = job2.table().toPandas()
    job2.run_day(days[len(days) // 2])
    again = job2.table().toPandas()
    exp = recording_features_from_lines(raw).toPandas()
    assert_same(final.drop(columns=["batch_day"]), exp, KEY)
    assert_same(again, final, KEY)
    assert final["batch_day"].notna().all()


def test_waiting_days_are_computed_together(spark, sf_small, tmp_path, monkeypatch):
    calls, run_days = [], DailyFeatureTable.run_days
    monkeypatch.setattr(DailyFeatureTable, "run_days", lambda job, days: calls.append(len(days)) or run_days(job, days))
    lines = read_gaze_lines(spark, sf_small)
    days = [r.day for r in lines.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").limit(4).collect()]
    lines = lines.where(F.to_date("received_at") <= days[-1])
    together, single = (DailyFeatureTable(spark, lines, str(tmp_path / name)) for name in ("together", "single"))
    assert together.run_pending() == days and calls == [4]
    for day in days:
        single.run_day(day)
    assert all(single.finished(day) and together.finished(day) for day in days) and together.run_pending() == []
    assert_same(together.versions().toPandas(), single.versions().toPandas(), [*KEY, "day"])
