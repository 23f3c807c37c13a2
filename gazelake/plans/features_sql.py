"""Reference SQL (DuckDB dialect) for the feature jobs, used to test them.

Each statement reads the landing table ``gaze_samples`` and states the result
directly with whole-recording windows, which is fine for checking at small
scale; the Spark jobs compute the same values without such windows.
"""

# Export lines: real exports only, one row per (file_name, line_no).
EXPORT_LINES = """
export_lines AS (
  SELECT DISTINCT ON (file_name, line_no) *
  FROM gaze_samples
  WHERE file_name LIKE '%.csv' AND strpos(file_name, '/') = 0
)"""

# Lines of recordings, with parsed pupils and the counted flag (after EXPORT_LINES).
RECORDING_BODY = """
rec AS (
  SELECT participant, recording, file_name, line_no, movement_type,
         CASE WHEN isnan(gaze_duration) THEN NULL ELSE gaze_duration END AS gaze_duration,
         (coalesce(pupil_right, '') <> '' AND coalesce(pupil_left, '') <> '') AS counted,
         TRY_CAST(nullif(replace(nullif(pupil_right, ''), ',', '.'), '0.00') AS DOUBLE) AS pr,
         TRY_CAST(nullif(replace(nullif(pupil_left, ''), ',', '.'), '0.00') AS DOUBLE) AS pl
  FROM export_lines
  WHERE participant IS NOT NULL AND recording IS NOT NULL
),
ordered AS (
  SELECT *, lag(movement_type) OVER w AS prev_type, row_number() OVER w AS rn
  FROM rec
  WINDOW w AS (PARTITION BY participant, recording ORDER BY file_name, line_no)
),
steps AS (
  SELECT participant, recording, file_name, line_no, pr, pl,
         abs(pr - lag(pr) OVER w) AS dr, abs(pl - lag(pl) OVER w) AS dl
  FROM rec WHERE counted
  WINDOW w AS (PARTITION BY participant, recording ORDER BY file_name, line_no)
),
starts AS (
  SELECT *, CASE WHEN gaze_duration <= 150 THEN 'short'
                 WHEN gaze_duration >= 900 THEN 'long' ELSE 'medium' END AS period
  FROM ordered
  WHERE movement_type = 'Fixation' AND coalesce(prev_type, '') <> 'Fixation'
)"""

RECORDING_LINES = EXPORT_LINES + "," + RECORDING_BODY

PUPIL_AGGS = """
  avg(dr) AS mean_diff_right, avg(dl) AS mean_diff_left,
  max(dr) AS max_diff_right, max(dl) AS max_diff_left,
  stddev_samp(dr) AS std_diff_right, stddev_samp(dl) AS std_diff_left"""

FIXATION_AGGS = """
  avg(gaze_duration) AS mean_duration,
  avg(CASE WHEN period = 'short' THEN 1.0 ELSE 0.0 END) AS mean_short,
  avg(CASE WHEN period = 'medium' THEN 1.0 ELSE 0.0 END) AS mean_medium,
  avg(CASE WHEN period = 'long' THEN 1.0 ELSE 0.0 END) AS mean_long,
  stddev_samp(gaze_duration) AS std_duration,
  stddev_samp(CASE WHEN period = 'short' THEN 1.0 ELSE 0.0 END) AS std_short,
  stddev_samp(CASE WHEN period = 'medium' THEN 1.0 ELSE 0.0 END) AS std_medium,
  stddev_samp(CASE WHEN period = 'long' THEN 1.0 ELSE 0.0 END) AS std_long"""

SACCADES = """
sacc AS (
  SELECT participant, recording,
         CAST(count(*) FILTER (WHERE prev_type = 'Fixation' AND movement_type = 'Saccade') AS BIGINT)
           AS saccade_count
  FROM ordered GROUP BY participant, recording
)"""

RECORDING_FEATURES_SQL = (
    "WITH"
    + RECORDING_LINES
    + ","
    + SACCADES
    + """,
p AS (SELECT participant, recording,"""
    + PUPIL_AGGS
    + """ FROM steps GROUP BY participant, recording),
f AS (SELECT participant, recording,"""
    + FIXATION_AGGS
    + """ FROM starts GROUP BY participant, recording)
SELECT s.participant, s.recording,
  mean_diff_right, mean_diff_left, max_diff_right, max_diff_left, std_diff_right, std_diff_left,
  mean_duration, mean_short, mean_medium, mean_long, std_duration, std_short, std_medium, std_long,
  s.saccade_count
FROM sacc s
LEFT JOIN p ON p.participant = s.participant AND p.recording = s.recording
LEFT JOIN f ON f.participant = s.participant AND f.recording = s.recording
"""
)

PUPIL_CHANGE_SERIES_SQL = (
    "WITH"
    + RECORDING_LINES
    + """
SELECT participant, recording, file_name, line_no, pr AS pupil_right, pl AS pupil_left,
       dr AS diff_right, dl AS diff_left
FROM steps
"""
)

PUPIL_CHANGE_STATS_SQL = (
    "WITH"
    + RECORDING_LINES
    + """
SELECT participant, recording,"""
    + PUPIL_AGGS
    + """
FROM steps GROUP BY participant, recording
"""
)

FIXATION_EVENTS_SQL = (
    "WITH"
    + RECORDING_LINES
    + """,
runs AS (
  SELECT *, sum(CASE WHEN movement_type = 'Fixation' AND coalesce(prev_type, '') <> 'Fixation'
                     THEN 1 ELSE 0 END) OVER w AS run_no
  FROM ordered
  WINDOW w AS (PARTITION BY participant, recording ORDER BY file_name, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT participant, recording,
       arg_min_null(file_name, rn) AS file_name,
       arg_min_null(line_no, rn) AS first_line,
       arg_max_null(line_no, rn) AS last_line,
       CAST(count(*) AS BIGINT) AS samples,
       arg_min_null(gaze_duration, rn) AS duration,
       CASE WHEN arg_min_null(gaze_duration, rn) <= 150 THEN 'short'
            WHEN arg_min_null(gaze_duration, rn) >= 900 THEN 'long' ELSE 'medium' END AS period,
       CAST(CASE WHEN arg_min_null(gaze_duration, rn) <= 150 THEN 0
            WHEN arg_min_null(gaze_duration, rn) >= 900 THEN 2 ELSE 1 END AS INTEGER) AS period_code
FROM runs
WHERE movement_type = 'Fixation'
GROUP BY participant, recording, run_no
"""
)

FIXATION_PERIOD_STATS_SQL = (
    "WITH"
    + RECORDING_LINES
    + """
SELECT participant, recording, CAST(count(*) AS BIGINT) AS events,
  avg(gaze_duration) AS mean_duration,
  avg(CASE WHEN period = 'short' THEN 1.0 ELSE 0.0 END) AS mean_short,
  avg(CASE WHEN period = 'medium' THEN 1.0 ELSE 0.0 END) AS mean_medium,
  avg(CASE WHEN period = 'long' THEN 1.0 ELSE 0.0 END) AS mean_long,
  stddev_samp(gaze_duration) AS std_duration,
  stddev_samp(CASE WHEN period = 'short' THEN 1.0 ELSE 0.0 END) AS std_short,
  stddev_samp(CASE WHEN period = 'medium' THEN 1.0 ELSE 0.0 END) AS std_medium,
  stddev_samp(CASE WHEN period = 'long' THEN 1.0 ELSE 0.0 END) AS std_long
FROM starts GROUP BY participant, recording
"""
)

SACCADE_TRANSITION_COUNTS_SQL = (
    "WITH"
    + RECORDING_LINES
    + ","
    + SACCADES
    + """
SELECT participant, recording, saccade_count FROM sacc
"""
)

RECORDING_QUALITY_SUMMARY_SQL = """
WITH l AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM gaze_samples
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND participant IS NOT NULL AND recording IS NOT NULL
), s AS (
    SELECT *, epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER (PARTITION BY participant, recording ORDER BY recorded_at NULLS FIRST) AS gap
    FROM l WHERE sensor = 'Eye Tracker'
), a AS (
    SELECT participant, recording, count(*) AS samples,
        avg(CASE WHEN validity_left = 'Valid' AND validity_right = 'Valid' THEN 1.0 ELSE 0 END) AS valid_share,
        avg(CASE WHEN movement_type = 'EyesNotFound' THEN 1.0 ELSE 0 END) AS eyes_not_found_share,
        max(gap) / 1000.0 AS longest_gap_ms
    FROM s GROUP BY ALL
)
SELECT participant, recording, coalesce(samples, 0) AS samples, valid_share, eyes_not_found_share, longest_gap_ms
FROM (SELECT DISTINCT participant, recording FROM l) LEFT JOIN a USING (participant, recording)
"""
