"""A hand-worked twelve-line table through both feature semantics.

The rows are made up for the test: one export file, line numbers as the sample
order, covering run edges, sentinels, missing readings and recording changes.
"""

import math

import pytest

from gazelake.plans.as_written import recording_features_as_written_from_lines
from gazelake.plans.features import fixation_events_from_lines, recording_features_from_lines
from gazelake.schema import FEATURE_COLUMNS, GAZE_LINE_SCHEMA

ROWS = [
    (1, "P1", "R1", "3,00", "3,10", "Fixation", 899.0),
    (2, "P1", "R1", "3,20", "3,00", "Fixation", 899.0),
    (3, "P1", "R1", "3,10", "3,30", "Saccade", 30.0),
    (4, "P1", "R1", None, "3,40", "Fixation", 1200.0),
    (5, "P1", "R1", "0,00", "3,50", "EyesNotFound", 150.0),
    (6, "P1", "R1", "3,40", "3,50", "Fixation", 151.0),
    (7, "P2", "R1", "4,00", "4,10", "Saccade", 40.0),
    (8, "P2", "R1", "4,50", "4,00", "Fixation", 150.0),
    (9, "P2", "R1", "4,25", "4,40", None, None),
    (10, "P2", "R1", "4,25", "4,40", "Saccade", 20.0),
    (11, "P2", "R2", None, None, "Saccade", 25.0),
    (12, "P3", "R1", "5,00", "5,00", "Fixation", 900.0),
]

N = None
CORRECTED = {
    ("P1", "R1"): [0.15, 0.15, 0.2, 0.3, 0.070711, 0.129099, 750, 0, 0.666667, 0.333333, 540.139797, 0, 0.57735, 0.57735, 1],
    ("P2", "R1"): [0.25, 0.166667, 0.5, 0.4, 0.25, 0.208167, 150, 1, 0, 0, N, N, N, N, 0],
    ("P3", "R1"): [N, N, N, N, N, N, 900, 0, 0, 1, N, N, N, N, 0],
    ("P2", "R2"): [N] * 14 + [0],
}
AS_WRITTEN = {
    ("P1", "R1"): [0.1, 0.12, 0.2, 0.3, 0.1, 0.130384, 90, 1, 0, 0, 84.852814, 0, 0, 0, 1],
    ("P2", "R1"): [0.3375, 0.275, 0.6, 0.6, 0.268871, 0.275379, 40, 0.5, 0.5, 0, N, 0.707107, 0.707107, 0, 0],
    ("P3", "R1"): [0.75, 0.6, 0.75, 0.6, N, N, 900, 0, 0, 1, N, N, N, N, 0],
    ("P2", "R2"): [N] * 14 + [0],
}


@pytest.fixture
def lines(spark):
    data = [
        ("study_letter_a.csv", seq, None, None, "Eye Tracker", p, r, None, None, pl, pr, None, None, mt, None, d, None, None, None)
        for seq, p, r, pr, pl, mt, d in ROWS
    ]
    return spark.createDataFrame(data, GAZE_LINE_SCHEMA)


def _check(df, expected):
    got = {(r.participant, r.recording): [r[c] for c in FEATURE_COLUMNS] for r in df.collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        for name, g, e in zip(FEATURE_COLUMNS, got[key], values):
            if e is None:
                assert g is None, (key, name, g)
            else:
                assert g is not None and math.isclose(g, e, abs_tol=1e-6), (key, name, g, e)


@pytest.mark.parametrize("chunk", [2, 1 << 18])
def test_corrected_features(lines, chunk):
    _check(recording_features_from_lines(lines, chunk_size=chunk), CORRECTED)


@pytest.mark.parametrize("chunk", [2, 1 << 18])
def test_as_written_features(lines, chunk):
    _check(recording_features_as_written_from_lines(lines, chunk_size=chunk), AS_WRITTEN)


def test_corrected_events(lines):
    ev = fixation_events_from_lines(lines, chunk_size=3).orderBy("first_line").collect()
    assert [(e.first_line, e.duration) for e in ev] == [(1, 899.0), (4, 1200.0), (6, 151.0), (8, 150.0), (12, 900.0)]
    assert [(e.last_line, e.samples) for e in ev] == [(2, 2), (4, 1), (6, 1), (8, 1), (12, 1)]
