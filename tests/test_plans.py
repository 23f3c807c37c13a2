"""Plan shape at scale, and the approximate quantiles' rank guarantee."""

import pytest

import numpy as np

from gazelake.operators import sequence
from gazelake.plans.as_written import recording_features_as_written_from_lines
from gazelake.plans.features import (
    approx_pupil_change_quantiles_from_lines,
    pupil_change_series_from_lines,
    recording_features_from_lines,
)
from gazelake.functions.columns import cohort_of
from gazelake.sources.landing import read_gaze_lines


@pytest.fixture
def whole_plan(monkeypatch):
    """Plans in one piece: the written intermediate tables would hide the scan of the input."""
    monkeypatch.setattr(sequence, "written_in_buckets", lambda df, name, keys: df)
    monkeypatch.setattr(sequence, "written_once", lambda df, name: df)


@pytest.fixture
def no_broadcasts(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm_and_never_funnels_lines(spark, sf_small, whole_plan):
    plan = _plan(recording_features_from_lines(read_gaze_lines(spark, sf_small)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    # Lines are shuffled by chunk of a recording, not by recording alone.
    assert "hashpartitioning(participant" in plan and "_gz_chunk" in plan
    # The scan reads only the columns the features use, and receives the filters.
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("event_value" not in ln and "gaze_x" not in ln for ln in scans)
    assert all("PushedFilters: [IsNotNull(file_name)" in ln for ln in scans)


def test_global_order_funnels_one_row_per_range(spark, sf_small, whole_plan):
    df = recording_features_as_written_from_lines(read_gaze_lines(spark, sf_small))
    lines = [ln.strip(" :+-") for ln in _plan(df).splitlines()]
    assert "EvalPython" not in "\n".join(lines)
    singles = [i for i, ln in enumerate(lines) if ln.startswith("Exchange SinglePartition")]
    assert singles, "the global order needs one window over the ranges of chunk summaries"
    for i in singles:
        # Directly below each single-partition exchange: the aggregate per range
        # of summaries, never the summaries or the lines themselves.
        assert "Aggregate(key" in lines[i + 1] and "_gz_range" in lines[i + 1], lines[i + 1]


@pytest.mark.parametrize("job", [recording_features_from_lines, pupil_change_series_from_lines, recording_features_as_written_from_lines])
def test_lines_are_not_shuffled_again_after_their_chunks_are_written(spark, sf_small, no_broadcasts, job):
    nodes = [ln.strip(" :+-") for ln in _plan(job(read_gaze_lines(spark, sf_small))).splitlines()]
    scans = [i for i, n in enumerate(nodes) if n.startswith("FileScan") and ".sequence_" in n]
    assert scans and any("SortMergeJoin" in n for n in nodes)
    for i, node in enumerate(nodes):
        if node.startswith("Exchange"):
            scan = next((k for k in scans if k > i), None)
            between = nodes[i:scan]
            assert any("Aggregate(key" in n for n in between) or any("FileScan" in n for n in between), node


def test_approx_quantiles_meet_the_rank_bound(spark, sf_small):
    lines = read_gaze_lines(spark, sf_small)
    got = approx_pupil_change_quantiles_from_lines(lines, accuracy=10_000).collect()
    steps = pupil_change_series_from_lines(lines).withColumn("cohort", cohort_of("file_name")).toPandas()
    assert {(r.cohort, r.eye) for r in got} == {
        (c, e) for c in steps.cohort.unique() for e in ("right", "left")
    }
    for r in got:
        v = steps.loc[steps.cohort == r.cohort, f"diff_{r.eye}"].dropna().to_numpy()
        assert r.n == len(v)
        qs = [r.q25, r.q50, r.q75, r.q90]
        assert qs == sorted(qs)
        for p, q in zip((0.25, 0.5, 0.75, 0.9), qs):
            below = np.sum(v < q)
            at_or_below = np.sum(v <= q)
            assert below <= p * len(v) + 0.01 * len(v)
            assert at_or_below >= p * len(v) - 0.01 * len(v)
