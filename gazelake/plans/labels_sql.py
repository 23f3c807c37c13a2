"""Reference SQL (DuckDB dialect) for the questionnaire and training-table jobs, used to test them."""

from gazelake.plans.features_sql import RECORDING_FEATURES_SQL

# Normalised code: trimmed of white space, upper-cased, empty as null.
CODE = "nullif(upper(regexp_replace(participant, '^\\s+|\\s+$', '', 'g')), '')"

INGEST_QUESTIONNAIRE_SQL = f"""
SELECT response_id, {CODE} AS participant, wave, created, modified, answers,
       score_original, score_extended, comment
FROM (SELECT DISTINCT * FROM questionnaire)
"""

LATEST_POST = f"""
latest AS (
  SELECT code AS participant, response_id, created, score_original, score_extended
  FROM (
    SELECT *, {CODE} AS code,
           row_number() OVER (PARTITION BY {CODE} ORDER BY created DESC, response_id DESC) AS rn
    FROM questionnaire WHERE wave = 'post' AND {CODE} IS NOT NULL
  ) WHERE rn = 1
)"""

LATEST_SCORES_UPSERT_SQL = "WITH" + LATEST_POST + "\nSELECT * FROM latest\n"

QUESTIONNAIRE_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM questionnaire),
c AS (SELECT *, {CODE} AS code FROM d),
l AS (
  SELECT code, max({{'created': created, 'response_id': response_id}}) AS latest
  FROM c WHERE wave = 'post' AND code IS NOT NULL GROUP BY code
),
r AS (
  SELECT c.response_id, c.participant, c.wave,
    CASE
      WHEN c.code IS NULL THEN 'no_participant'
      WHEN c.wave IS NULL OR c.wave NOT IN ('pre', 'post') THEN 'bad_wave'
      WHEN c.score_extended IS NULL THEN 'no_score'
      WHEN l.latest > {{'created': c.created, 'response_id': c.response_id}} THEN 'superseded'
    END AS reason
  FROM c LEFT JOIN l ON l.code = c.code
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

SCORE_COVERAGE_CHECK_SQL = (
    "WITH"
    + LATEST_POST
    + f""",
rec AS (
  SELECT DISTINCT {CODE} AS participant FROM gaze_samples
  WHERE file_name LIKE '%.csv' AND strpos(file_name, '/') = 0
    AND participant IS NOT NULL AND recording IS NOT NULL AND {CODE} IS NOT NULL
)
SELECT coalesce(rec.participant, latest.participant) AS participant,
  CASE
    WHEN rec.participant IS NOT NULL AND latest.participant IS NULL THEN 'no_form'
    WHEN rec.participant IS NOT NULL AND latest.score_extended IS NULL THEN 'no_score'
    WHEN rec.participant IS NULL AND latest.score_extended IS NOT NULL THEN 'no_recordings'
  END AS status
FROM rec FULL OUTER JOIN latest ON rec.participant = latest.participant
WHERE status IS NOT NULL
"""
)

FEATURES_15 = [
    "mean_diff_right", "mean_diff_left", "max_diff_right", "max_diff_left", "std_diff_right",
    "std_diff_left", "mean_duration", "mean_short", "mean_medium", "mean_long", "std_duration",
    "std_short", "std_medium", "std_long", "saccade_count",
]

LABELLED = (
    "WITH feats AS ("
    + RECORDING_FEATURES_SQL
    + "),"
    + LATEST_POST
    + f""",
labelled AS (
  SELECT f.*, l.score_original, l.score_extended
  FROM feats f JOIN latest l ON l.participant = {CODE.replace('participant', 'f.participant')}
  WHERE l.score_extended IS NOT NULL
)"""
)

_filled = ",\n".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in FEATURES_15)
_scaled = ",\n".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in FEATURES_15
)

TRAINING_TABLE_SQL = (
    LABELLED
    + f""",
filled AS (SELECT participant, recording, {_filled}, score_original, score_extended FROM labelled)
SELECT participant, recording, {_scaled}, score_original, score_extended FROM filled
"""
)

_cols17 = FEATURES_15 + ["score_original", "score_extended"]
_pairs = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2 "
    f"AND regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
    f"AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / "
    f"sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))))) END AS r "
    f"FROM labelled"
    for a in _cols17
    for b in _cols17
)
FEATURE_CORRELATIONS_SQL = LABELLED + "\n" + _pairs + "\n"

KFOLD_ASSIGNMENT_SQL = (
    "WITH t AS ("
    + TRAINING_TABLE_SQL
    + """),
ks AS (SELECT unnest([5, 10]) AS k),
pos AS (
  SELECT participant, recording, row_number() OVER (ORDER BY participant, recording) - 1 AS p,
         count(*) OVER () AS n
  FROM t
)
SELECT CAST(k AS INTEGER) AS k, participant, recording,
  CAST(CASE WHEN p < (n % k) * (n // k + 1) THEN p // (n // k + 1)
       ELSE (n % k) + (p - (n % k) * (n // k + 1)) // (n // k) END AS INTEGER) AS fold
FROM pos, ks
"""
)

GROUPED_KFOLD_ASSIGNMENT_SQL = (
    "WITH t AS ("
    + TRAINING_TABLE_SQL
    + """),
ks AS (SELECT unnest([5, 10]) AS k),
parts AS (
  SELECT participant, row_number() OVER (ORDER BY participant) - 1 AS p, count(*) OVER () AS m
  FROM (SELECT DISTINCT participant FROM t)
)
SELECT CAST(k AS INTEGER) AS k, t.participant, t.recording,
  CAST(CASE WHEN p < (m % k) * (m // k + 1) THEN p // (m // k + 1)
       ELSE (m % k) + (p - (m % k) * (m // k + 1)) // (m // k) END AS INTEGER) AS fold
FROM t JOIN parts USING (participant), ks
"""
)
