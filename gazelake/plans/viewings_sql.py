"""Reference SQL (DuckDB dialect) for the stimulus viewings, used to test them."""

from gazelake.plans.features_sql import EXPORT_LINES, RECORDING_LINES
from gazelake.plans.pupil_traces_sql import FILLED_PUPIL_TRACE_SQL

STIMULUS_VIEWINGS_SQL = f"""
WITH {RECORDING_LINES},
marked AS (
  SELECT *, count(*) FILTER (WHERE event IN ('ImageStimulusStart', 'ImageStimulusEnd')) OVER (
    PARTITION BY participant, recording ORDER BY file_name, line_no) AS nth
  FROM export_lines WHERE participant IS NOT NULL AND recording IS NOT NULL
),
opened AS (
  SELECT participant, recording, nth, file_name, line_no AS first_line, event_value AS stimulus
  FROM marked WHERE event = 'ImageStimulusStart'
)
SELECT o.participant, o.recording, o.file_name, o.first_line, o.stimulus,
       (max(epoch_us(m.recorded_at)) - min(epoch_us(m.recorded_at))) / 1000.0 AS span_ms,
       count(*) FILTER (WHERE m.sensor = 'Eye Tracker') AS samples,
       avg(CASE WHEN m.movement_type = 'Fixation' THEN 1.0 ELSE 0.0 END) FILTER (WHERE m.sensor = 'Eye Tracker') AS fixation_share,
       count(s.line_no) AS fixations,
       avg(r.pr) FILTER (WHERE r.counted) AS pupil_right,
       avg(r.pl) FILTER (WHERE r.counted) AS pupil_left
FROM opened o
JOIN marked m ON m.participant = o.participant AND m.recording = o.recording AND m.nth = o.nth
JOIN rec r ON r.file_name = m.file_name AND r.line_no = m.line_no
LEFT JOIN starts s ON s.file_name = m.file_name AND s.line_no = m.line_no
GROUP BY ALL
"""

# Every line of a viewing beside the viewing's first line (o), after EXPORT_LINES.
VIEWING_LINES = """
marked AS (
  SELECT *, count(*) FILTER (WHERE event IN ('ImageStimulusStart', 'ImageStimulusEnd')) OVER (
    PARTITION BY participant, recording ORDER BY file_name, line_no) AS nth
  FROM export_lines WHERE participant IS NOT NULL AND recording IS NOT NULL
),
viewed AS (
  SELECT o.file_name AS first_file, o.line_no AS first_line, o.recorded_at AS started, o.event_value AS stimulus, m.*,
         CASE WHEN strpos(o.file_name, 'letter') > 0 THEN 'Test' ELSE 'Control' END || ' group experiment' AS cohort
  FROM marked o JOIN marked m ON m.participant = o.participant AND m.recording = o.recording AND m.nth = o.nth
  WHERE o.event = 'ImageStimulusStart'
)"""

STIMULUS_HEATMAP_SQL = f"""
WITH {EXPORT_LINES}, {VIEWING_LINES}
SELECT stimulus, cohort, floor(gaze_x / 50)::BIGINT AS cell_x, floor(gaze_y / 50)::BIGINT AS cell_y, count(*) AS samples,
       count(DISTINCT participant) AS participants, count(*) / sum(count(*)) OVER (PARTITION BY stimulus, cohort) AS share
FROM viewed
WHERE stimulus IS NOT NULL AND sensor = 'Eye Tracker' AND movement_type = 'Fixation' AND gaze_x IS NOT NULL AND gaze_y IS NOT NULL
GROUP BY stimulus, cohort, cell_x, cell_y
"""

PUPIL_RESPONSE_CURVE_SQL = f"""
WITH {EXPORT_LINES}, {VIEWING_LINES},
trace AS ({FILLED_PUPIL_TRACE_SQL}),
sizes AS (
  SELECT v.cohort, v.first_file, v.first_line, epoch_us(v.recorded_at) - epoch_us(v.started) AS since,
         (t.pupil_right + t.pupil_left) / 2 AS size
  FROM viewed v JOIN trace t ON t.file_name = v.file_name AND t.line_no = v.line_no
  WHERE t.pupil_right + t.pupil_left IS NOT NULL AND v.recorded_at >= v.started
),
baselines AS (SELECT first_file, first_line, avg(size) AS baseline FROM sizes WHERE since < 200000 GROUP BY ALL),
changes AS (
  SELECT cohort, first_file, first_line, since // 100000 * 100 AS bin_ms, avg(size - baseline) AS change
  FROM sizes JOIN baselines USING (first_file, first_line) GROUP BY ALL
)
SELECT cohort, bin_ms, count(*) AS viewings, avg(change) AS mean_change, stddev_samp(change) / sqrt(count(*)) AS std_error
FROM changes GROUP BY ALL
"""
