"""Heat maps, pupil traces and responses, reliability, erasure, announcements and predictions for new people."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from gazelake.plans import pupil_traces, reliability
from gazelake.plans.erasure import erase_participants
from gazelake.plans.pupil_traces_sql import FILLED_PUPIL_TRACE_SQL
from gazelake.plans.reliability_sql import FEATURE_RELIABILITY_SQL, QUESTIONNAIRE_ITEM_ANALYSIS_SQL
from gazelake.schema import FEATURE_COLUMNS, GAZE_LINE_SCHEMA, QUESTIONNAIRE_SCHEMA, RECORDING_FILE_SCHEMA
from gazelake.sources.landing import read_gaze_lines
from tests.oracle import assert_same, duck

START = datetime(2026, 2, 2)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_trace_does_not_depend_on_its_blocks(spark, sf_small):
    got = pupil_traces.filled_pupil_trace_from_lines(read_gaze_lines(spark, sf_small), block_ms=300).toPandas()
    assert got["filled_right"].any()
    assert_same(got, duck(FILLED_PUPIL_TRACE_SQL, sf_small), ["file_name", "line_no"])


def test_gaps_of_up_to_a_quarter_second_are_filled(spark):
    times, sizes = [0, 100, 250, 501, 502, 502, 502], ["2,00", None, "4.50", "0,00", "6", "x", "7"]
    lines = table(spark, GAZE_LINE_SCHEMA, [
        {"file_name": "a.csv", "line_no": i, "participant": "P", "recording": "R", "sensor": "Eye Tracker",
         "recorded_at": START + timedelta(milliseconds=t), "pupil_right": size, "pupil_left": "1"}
        for i, (t, size) in enumerate(zip(times, sizes))
    ])
    got = sorted(pupil_traces.filled_pupil_trace_from_lines(lines.union(lines)).collect(), key=lambda r: r.line_no)
    assert [r.pupil_right for r in got] == [2.0, 3.0, 4.5, None, 6.0, 6.0, 7.0]
    assert [r.line_no for r in got if r.filled_right] == [1, 5] and not any(r.filled_left for r in got)


def test_equal_features_and_a_single_form_have_no_reliability(spark):
    rows = [(p, "R", *([0.1] * 14), 1) for p in "AABBB"] + [("C", "R", *([None] * 14), 1)]
    features = spark.createDataFrame(rows, f"participant string, recording string, {', '.join(f'{c} double' for c in FEATURE_COLUMNS[:-1])}, {FEATURE_COLUMNS[-1]} long")
    got = {r.feature: r for r in reliability.feature_reliability_from(features).collect()}
    assert len(got) == 15 and all(r.icc is None for r in got.values())
    assert (got[FEATURE_COLUMNS[0]].participants, got[FEATURE_COLUMNS[0]].recordings) == (2, 5)
    empty = reliability.feature_reliability_from(features.limit(0)).collect()
    assert len(empty) == 15 and all(r.recordings == 0 and r.between is None for r in empty)
    form = {"response_id": 1, "participant": "a", "wave": "pre", "created": START, "answers": [1] * 40}
    items = reliability.item_analysis_from(table(spark, QUESTIONNAIRE_SCHEMA, [form])).collect()
    assert len(items) == 40 and all((r.forms, r.mean_answer, r.std_answer, r.alpha, r.alpha_without) == (1, 1.0, None, None, None) for r in items)


def test_erasure_takes_copies_and_unlabelled_lines_and_leaves_others(spark, tmp_path):
    files = table(spark, RECORDING_FILE_SCHEMA, [{"file_name": f, "participant": p} for f, p in (("a.csv", "p1"), ("b.csv", "P2"), ("c.csv", None))])
    owners = [("a.csv", None), ("a.csv", " P1"), ("a.csv", "P1"), ("a.csv", "P2"), ("b.csv", ""), ("b.csv", "P1 "), ("c.csv", None), ("old/a.csv", None)]
    lines = table(spark, GAZE_LINE_SCHEMA, [{"file_name": f, "line_no": 1, "participant": p} for f, p in owners])
    withdrawn = spark.createDataFrame([("p1",), ("P1",), ("P9",)], "participant string")
    report = erase_participants(withdrawn, {"sample": lines, "file": files}, files, str(tmp_path / "one")).collect()
    assert sorted(tuple(r) for r in report) == [("P1", 4, 1), ("P9", 0, 0)]
    left = [spark.read.parquet(str(tmp_path / "one" / f"{n}.parquet")) for n in ("sample", "file")]
    assert left[0].schema == lines.schema
    assert sorted((r.file_name, r.participant or "") for r in left[0].collect()) == [("a.csv", "P2"), ("b.csv", ""), ("c.csv", ""), ("old/a.csv", "")]
    again = erase_participants(withdrawn, {"sample": left[0], "file": left[1]}, left[1], str(tmp_path / "two")).collect()
    assert sorted(tuple(r) for r in again) == [("P1", 0, 0), ("P9", 0, 0)]
