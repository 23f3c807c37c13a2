"""Reference SQL (DuckDB dialect) for the ingest and data-quality jobs, used to test them."""

from gazelake.plans.features_sql import EXPORT_LINES

# Export lines with their global sample order.
SEQUENCED = (
    EXPORT_LINES
    + """,
sequenced AS (
  SELECT *, row_number() OVER (
      ORDER BY CASE WHEN contains(file_name, 'letter') THEN 0 ELSE 1 END, file_name, line_no
  ) AS seq
  FROM export_lines
)"""
)

SAMPLE_SEQUENCE_SQL = "WITH" + SEQUENCED + "\nSELECT file_name, line_no, seq FROM sequenced\n"

INGEST_GAZE_EXPORTS_SQL = (
    "WITH"
    + SEQUENCED
    + """
SELECT seq, file_name, line_no,
  CASE WHEN contains(file_name, 'letter') THEN 'Test group experiment'
       ELSE 'Control group experiment' END AS cohort,
  participant, recording, recorded_at, sensor,
  CAST(nullif(replace(nullif(pupil_left, ''), ',', '.'), '0.00') AS DOUBLE) AS pupil_left,
  CAST(nullif(replace(nullif(pupil_right, ''), ',', '.'), '0.00') AS DOUBLE) AS pupil_right,
  movement_type,
  gaze_duration,
  event
FROM sequenced
"""
)

DISTINCT_PARTICIPANTS_IN_ORDER_SQL = (
    "WITH"
    + SEQUENCED
    + """,
firsts AS (
  SELECT participant, min(seq) AS first_seq FROM sequenced
  WHERE participant IS NOT NULL GROUP BY participant
)
SELECT participant, first_seq, row_number() OVER (ORDER BY first_seq) AS position FROM firsts
"""
)

COHORT_ASSIGNMENT_SQL = """
SELECT file_name,
  CASE WHEN contains(file_name, 'letter') THEN 'Test group experiment'
       ELSE 'Control group experiment' END AS cohort,
  CAST(count(DISTINCT line_no) AS BIGINT) AS lines
FROM gaze_samples
WHERE file_name LIKE '%.csv' AND strpos(file_name, '/') = 0
GROUP BY file_name
"""

EXPORT_FILE_INVENTORY_SQL = """
WITH arrived AS (
  SELECT file_name, count(DISTINCT line_no) AS n, max(line_no) AS max_line
  FROM gaze_samples GROUP BY file_name
)
SELECT f.file_name,
  (f.file_name LIKE '%.csv' AND strpos(f.file_name, '/') = 0) AS included,
  CASE WHEN f.file_name LIKE '%.csv' AND strpos(f.file_name, '/') = 0 THEN
    CASE WHEN contains(f.file_name, 'letter') THEN 'Test group experiment'
         ELSE 'Control group experiment' END END AS cohort,
  f.declared_rows,
  CAST(coalesce(a.n, 0) AS BIGINT) AS arrived_lines,
  a.max_line,
  a.max_line - CAST(coalesce(a.n, 0) AS BIGINT) AS gaps,
  CASE WHEN f.declared_rows IS NULL THEN NULL ELSE f.declared_rows = coalesce(a.n, 0) END AS complete
FROM recording_files f LEFT JOIN arrived a ON a.file_name = f.file_name
"""

HEADER_DRIFT_REPORT_SQL = """
WITH g AS (
  SELECT header, CAST(count(*) AS BIGINT) AS files FROM recording_files
  WHERE file_name LIKE '%.csv' AND strpos(file_name, '/') = 0
  GROUP BY header
),
r AS (SELECT header AS ref FROM g ORDER BY files DESC, header ASC LIMIT 1)
SELECT header, files,
  (list_sort(list_distinct(header)) = list_sort(list_distinct(ref)) AND header <> ref) AS reordered,
  (list_sort(list_distinct(header)) <> list_sort(list_distinct(ref))) AS changed,
  list_sort(list_distinct(list_filter(ref, lambda x: NOT list_contains(header, x)))) AS missing,
  list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(ref, x)))) AS extra
FROM g, r
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT file_name, line_no, CAST(count(*) AS BIGINT) AS copies,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM gaze_samples GROUP BY file_name, line_no HAVING count(*) >= 2
"""

QUARANTINE_BAD_SAMPLES_SQL = (
    "WITH"
    + EXPORT_LINES
    + """,
checked AS (
  SELECT file_name, line_no, participant, recording,
    CASE
      WHEN participant IS NULL OR recording IS NULL THEN 'no_key'
      WHEN (coalesce(pupil_left, '') <> ''
            AND NOT regexp_full_match(replace(pupil_left, ',', '.'), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
        OR (coalesce(pupil_right, '') <> ''
            AND NOT regexp_full_match(replace(pupil_right, ',', '.'), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
        THEN 'bad_pupil'
      WHEN gaze_duration < 0 OR isnan(gaze_duration) THEN 'bad_duration'
    END AS reason
  FROM export_lines
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
)
