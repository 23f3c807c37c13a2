"""Reference SQL (DuckDB dialect) for the filled pupil trace, used to test it."""

from gazelake.plans.features_sql import EXPORT_LINES


def _reading(eye: str) -> str:
    return f"TRY_CAST(nullif(replace(nullif(pupil_{eye}, ''), ',', '.'), '0.00') AS DOUBLE)"


def _neighbours(eye: str) -> str:
    reading = f"CASE WHEN size_{eye} IS NOT NULL THEN {{'t': micros, 'size': size_{eye}}} END"
    return f"last_value({reading} IGNORE NULLS) OVER past AS {eye}_before, first_value({reading} IGNORE NULLS) OVER future AS {eye}_after"


def _filled(eye: str) -> str:
    b, a = f"{eye}_before", f"{eye}_after"
    fills = f"coalesce({a}.t - {b}.t <= 250000, false)"
    line = f"{b}.size + ({a}.size - {b}.size) * coalesce((micros - {b}.t) / nullif({a}.t - {b}.t, 0), 0)"
    return f"CASE WHEN size_{eye} IS NOT NULL THEN size_{eye} WHEN {fills} THEN {line} END AS pupil_{eye}, size_{eye} IS NULL AND {fills} AS filled_{eye}"


FILLED_PUPIL_TRACE_SQL = f"""
WITH {EXPORT_LINES},
readings AS (
  SELECT participant, recording, file_name, line_no, recorded_at, epoch_us(recorded_at) AS micros,
         {_reading("right")} AS size_right, {_reading("left")} AS size_left
  FROM export_lines WHERE participant IS NOT NULL AND recording IS NOT NULL AND sensor = 'Eye Tracker'
),
between_readings AS (
  SELECT *, {_neighbours("right")}, {_neighbours("left")}
  FROM readings
  WINDOW past AS (PARTITION BY participant, recording ORDER BY micros, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         future AS (PARTITION BY participant, recording ORDER BY micros, file_name, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT participant, recording, file_name, line_no, recorded_at, {_filled("right")}, {_filled("left")}
FROM between_readings
"""
