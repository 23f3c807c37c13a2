import pytest

from gazelake.plans import labels as lb
from gazelake.plans import labels_sql as lq
from gazelake.plans import training as tr
from gazelake.sources.landing import read_gaze_lines, read_questionnaire
from tests.oracle import assert_same, duck

KEY = ["participant", "recording"]


@pytest.fixture(params=["sf_small", "sf_odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_forms(spark, folder):
    got = lb.clean_forms(read_questionnaire(spark, folder)).toPandas()
    exp = duck(lq.INGEST_QUESTIONNAIRE_SQL, folder)
    # Repeated exports are exact copies, so response_id identifies a distinct form.
    assert_same(got, exp, ["response_id"])


def test_latest_scores_and_merge_in_batches(spark, folder, tmp_path):
    forms = read_questionnaire(spark, folder)
    exp = duck(lq.LATEST_SCORES_UPSERT_SQL, folder)
    assert_same(lb.latest_post_scores(forms).toPandas(), exp, ["participant"])
    table = lb.ScoreTable(spark, str(tmp_path / "scores"))
    ids = forms.select("response_id").distinct().count()
    for part in range(3):
        table.merge(forms.filter(forms.response_id % 3 == (2 - part)))
    once = table.current().toPandas()
    again = table.merge(forms).toPandas()
    assert_same(once, exp, ["participant"])
    assert_same(again, exp, ["participant"])
    assert ids > 0


def test_quarantine_and_coverage(spark, folder):
    forms = read_questionnaire(spark, folder)
    lines = read_gaze_lines(spark, folder)
    assert_same(
        lb.questionnaire_quarantine_from_forms(forms).toPandas(),
        duck(lq.QUESTIONNAIRE_QUARANTINE_SQL, folder),
        ["response_id"],
    )
    assert_same(
        lb.score_coverage_from(lines, forms).toPandas(),
        duck(lq.SCORE_COVERAGE_CHECK_SQL, folder),
        ["participant"],
    )


def test_training_table_and_correlations(spark, folder):
    got = tr.load_training_table(spark, folder).toPandas()
    assert_same(got, duck(lq.TRAINING_TABLE_SQL, folder), KEY, tol=1e-7)
    corr = tr.feature_correlations(spark, folder).toPandas()
    assert len(corr) == 289
    assert_same(corr, duck(lq.FEATURE_CORRELATIONS_SQL, folder), ["col_a", "col_b"], tol=1e-7)


def test_features_are_computed_once_for_scaling_and_rows(spark, folder):
    files = tr.load_training_table(spark, folder).inputFiles()
    assert files and all("/filled-" in name for name in files)


def test_contiguous_folds(spark, folder):
    got = tr.kfold_assignment(spark, folder).toPandas()
    assert_same(got, duck(lq.KFOLD_ASSIGNMENT_SQL, folder), ["k", *KEY])
    got = tr.grouped_kfold_assignment(spark, folder).toPandas()
    assert_same(got, duck(lq.GROUPED_KFOLD_ASSIGNMENT_SQL, folder), ["k", *KEY])
