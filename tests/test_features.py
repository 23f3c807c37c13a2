import pytest

from gazelake.plans import features as fe
from gazelake.plans import features_sql as q
from gazelake.sources.landing import read_gaze_lines
from tests.oracle import assert_same, duck

KEY = ["participant", "recording"]

CASES = [
    (fe.recording_features_from_lines, q.RECORDING_FEATURES_SQL, KEY),
    (fe.pupil_change_series_from_lines, q.PUPIL_CHANGE_SERIES_SQL, ["file_name", "line_no"]),
    (fe.pupil_change_stats_from_lines, q.PUPIL_CHANGE_STATS_SQL, KEY),
    (fe.fixation_events_from_lines, q.FIXATION_EVENTS_SQL, ["file_name", "first_line"]),
    (fe.fixation_period_stats_from_lines, q.FIXATION_PERIOD_STATS_SQL, KEY),
    (fe.saccade_transition_counts_from_lines, q.SACCADE_TRANSITION_COUNTS_SQL, KEY),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("chunk", [5, 1 << 18])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, chunk, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    got = job(read_gaze_lines(spark, data_dir), chunk_size=chunk).toPandas()
    assert_same(got, duck(sql, data_dir), key)
