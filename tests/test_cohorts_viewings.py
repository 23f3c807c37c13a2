"""Group comparisons, stimulus viewings and table compaction against plain versions."""

import numpy as np
import pytest

from gazelake.plans import cohorts, features
from gazelake.schema import FEATURE_COLUMNS, GAZE_LINE_SCHEMA, QUESTIONNAIRE_SCHEMA, RECORDING_KEYS
from gazelake.sources.landing import read_gaze_lines
from gazelake.streaming.compaction import feature_table_compaction
from tests.oracle import assert_same, duck


def test_feature_comparison_agrees_with_the_feature_table(spark, sf_small):
    table = features.recording_features(spark, sf_small).toPandas()
    first = read_gaze_lines(spark, sf_small).where("file_name LIKE '%.csv' AND NOT contains(file_name, '/')").toPandas()
    first = first.groupby(RECORDING_KEYS)["file_name"].min().reset_index()
    table = table.merge(first, on=RECORDING_KEYS)
    test = table["file_name"].str.contains("letter")
    rows = {r.feature: r for r in cohorts.cohort_feature_comparison(spark, sf_small).collect()}
    assert sorted(rows) == sorted(FEATURE_COLUMNS)
    for name, r in rows.items():
        a, b = table[name][test].dropna().astype(float), table[name][~test].dropna().astype(float)
        assert (r.n_test, r.n_control) == (len(a), len(b))
        pooled = np.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2))
        assert r.effect_size == pytest.approx((a.mean() - b.mean()) / pooled)


def test_score_changes_pair_the_latest_forms(spark):
    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    lines = table(GAZE_LINE_SCHEMA, [
        {"file_name": f, "line_no": 1, "participant": p, "recording": r}
        for f, p, r in (("letter.csv", "A", "R"), ("x.csv", "b ", "R"), ("letter.csv", "C", "R"), ("x.csv", "C", "R"), ("x.csv", "D", None), ("x.csv", "E", "R"))
    ])
    scores = [("a", "pre", 1.0), ("A", "pre", 2.0), ("A", "post", 5.0), ("B", "pre", 1.0), ("B", "post", 2.0), ("E", "pre", 1.0), ("E", "post", 4.0)]
    scores += [("C", "pre", 3.0), ("C", "post", 3.0), ("D", "pre", 0.0), ("D", "post", 1.0), ("F", "pre", 1.0), ("F", "post", 1.0), ("F", "post", None)]
    forms = table(QUESTIONNAIRE_SCHEMA, [{"response_id": k, "participant": p, "wave": w, "score_extended": s} for k, (p, w, s) in enumerate(scores)])
    got = {r.cohort: (r.participants, r.mean_change, r.std_change, r.t) for r in cohorts.score_change_from(lines, forms).collect()}
    test, control = sorted(set(got) - {"both", "not recorded"}, key=lambda c: got[c][0])
    assert got[test] == (1, 3.0, None, None) and got["both"] == (1, 0.0, None, None) and got["not recorded"] == (1, 1.0, None, None)
    assert got[control] == pytest.approx((2, 2.0, 2**0.5, 2.0))


def test_compacted_tables_hold_the_current_rows(spark, sf_small):
    got = feature_table_compaction(spark, sf_small).toPandas()
    assert_same(got[[*RECORDING_KEYS, *FEATURE_COLUMNS]], features.recording_features(spark, sf_small).toPandas(), RECORDING_KEYS)
    events = features.fixation_events(spark, sf_small).groupBy(*RECORDING_KEYS).count().toPandas()
    counts = got[got["events"] > 0].merge(events, on=RECORDING_KEYS)
    assert len(counts) == len(events) and (counts["events"] == counts["count"]).all()
    days = duck(
        "SELECT participant, recording, count(DISTINCT received_at::DATE) AS n, max(received_at::DATE) AS last FROM gaze_samples "
        "WHERE file_name LIKE '%.csv' AND strpos(file_name, '/') = 0 GROUP BY ALL", sf_small
    )
    both = got.merge(days, on=RECORDING_KEYS)
    assert (both["dropped_features"] == both["n"] - 1).all() and (both["batch_day"].astype(str) == both["last"].astype(str).str[:10]).all()
