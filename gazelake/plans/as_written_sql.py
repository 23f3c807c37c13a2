"""Reference SQL (DuckDB dialect) for the original-semantics jobs, used to test them."""

from gazelake.plans.features_sql import FIXATION_AGGS, PUPIL_AGGS, RECORDING_BODY, SACCADES
from gazelake.plans.ingest_sql import SEQUENCED

GLOBAL = (
    SEQUENCED
    + """,
g AS (
  SELECT seq, participant, recording, movement_type,
    CASE WHEN isnan(gaze_duration) THEN NULL ELSE gaze_duration END AS gaze_duration,
    (participant IS NOT NULL AND recording IS NOT NULL
     AND coalesce(pupil_right, '') <> '' AND coalesce(pupil_left, '') <> '') AS counted,
    TRY_CAST(nullif(replace(nullif(pupil_right, ''), ',', '.'), '0.00') AS DOUBLE) AS pr,
    TRY_CAST(nullif(replace(nullif(pupil_left, ''), ',', '.'), '0.00') AS DOUBLE) AS pl,
    lag(movement_type) OVER (ORDER BY seq) AS prev_type,
    lead(seq) OVER (ORDER BY seq) AS next_seq
  FROM sequenced
),
gsteps AS (
  SELECT seq, participant, recording,
    CASE WHEN lag(seq) OVER w IS NULL THEN 0.0 ELSE abs(pr - lag(pr) OVER w) END AS dr,
    CASE WHEN lag(seq) OVER w IS NULL THEN 0.0 ELSE abs(pl - lag(pl) OVER w) END AS dl
  FROM g WHERE counted
  WINDOW w AS (ORDER BY seq)
),
gevents AS (
  SELECT seq AS end_seq, participant, recording, gaze_duration,
    CASE WHEN gaze_duration <= 150 THEN 'short'
         WHEN gaze_duration >= 900 THEN 'long' ELSE 'medium' END AS period
  FROM g
  WHERE ((prev_type = 'Fixation' AND coalesce(movement_type, '') <> 'Fixation')
         OR (movement_type = 'Fixation' AND next_seq IS NULL))
    AND participant IS NOT NULL AND recording IS NOT NULL
)"""
)

PUPIL_CHANGE_SERIES_AS_WRITTEN_SQL = (
    "WITH" + GLOBAL + "\nSELECT seq, participant, recording, dr AS diff_right, dl AS diff_left FROM gsteps\n"
)

FIXATION_EVENTS_AS_WRITTEN_SQL = (
    "WITH"
    + GLOBAL
    + "\nSELECT end_seq, participant, recording, gaze_duration AS duration, period FROM gevents\n"
)

RECORDING_FEATURES_AS_WRITTEN_SQL = (
    "WITH"
    + GLOBAL
    + ","
    + RECORDING_BODY
    + ","
    + SACCADES
    + """,
p AS (SELECT participant, recording,"""
    + PUPIL_AGGS
    + """ FROM gsteps GROUP BY participant, recording),
f AS (SELECT participant, recording,"""
    + FIXATION_AGGS
    + """ FROM gevents GROUP BY participant, recording)
SELECT s.participant, s.recording,
  mean_diff_right, mean_diff_left, max_diff_right, max_diff_left, std_diff_right, std_diff_left,
  mean_duration, mean_short, mean_medium, mean_long, std_duration, std_short, std_medium, std_long,
  s.saccade_count
FROM sacc s
LEFT JOIN p ON p.participant = s.participant AND p.recording = s.recording
LEFT JOIN f ON f.participant = s.participant AND f.recording = s.recording
"""
)
