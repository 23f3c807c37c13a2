"""Reference SQL (DuckDB dialect) for the reliability reports, used to test them."""

from gazelake.plans.features_sql import RECORDING_FEATURES_SQL
from gazelake.schema import FEATURE_COLUMNS

_DOUBLES = ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_COLUMNS)

FEATURE_RELIABILITY_SQL = f"""
WITH features AS ({RECORDING_FEATURES_SQL}),
vals AS (
  UNPIVOT (SELECT upper(trim(participant)) AS code, {_DOUBLES} FROM features)
  ON {", ".join(FEATURE_COLUMNS)} INTO NAME feature VALUE v
),
centred AS (
  SELECT *, avg(v) OVER (PARTITION BY feature) AS m, avg(v) OVER (PARTITION BY feature, code) AS mi,
         count(*) OVER (PARTITION BY feature, code) AS ni
  FROM vals
),
sums AS (
  SELECT feature, count(DISTINCT code) AS a, count(*) AS n, sum((mi - m) ** 2) AS apart, sum((v - mi) ** 2) AS squares,
         sum(ni) AS n_squares, min(v) < max(v) AS varies
  FROM centred GROUP BY feature
),
means AS (
  SELECT *, apart / nullif(a - 1, 0) AS b, squares / nullif(n - a, 0) AS w, (n - n_squares / n) / nullif(a - 1, 0) AS k FROM sums
)
SELECT feature, a AS participants, n AS recordings, b AS "between", w AS within,
       CASE WHEN varies THEN (b - w) / (b + (k - 1) * w) END AS icc
FROM means
"""

QUESTIONNAIRE_ITEM_ANALYSIS_SQL = """
WITH coded AS (SELECT *, nullif(upper(trim(participant)), '') AS code FROM questionnaire WHERE wave IN ('pre', 'post')),
latest AS (
  SELECT DISTINCT ON (wave, code) wave, code, answers FROM coded WHERE code IS NOT NULL
  ORDER BY created DESC, response_id DESC
),
complete AS (SELECT * FROM latest WHERE len(answers) = 40 AND list_count(answers) = 40),
items AS (
  SELECT wave, list_sum(answers) AS total, unnest(answers) AS answer, unnest(range(1, 41))::INT AS item FROM complete
),
stats AS (
  SELECT wave, item, count(*) AS forms, avg(answer) AS mean_answer, stddev_samp(answer) AS std_answer,
         CASE WHEN count(*) > 1 AND min(answer) < max(answer) AND min(total - answer) < max(total - answer)
              THEN corr(answer, total - answer) END AS rest_correlation,
         var_samp(answer) AS v, nullif(var_samp(total), 0) AS whole, nullif(var_samp(total - answer), 0) AS rest
  FROM items GROUP BY wave, item
)
SELECT wave, item, forms, mean_answer, std_answer, rest_correlation,
       40 / 39 * (1 - sum(v) OVER (PARTITION BY wave) / whole) AS alpha,
       39 / 38 * (1 - (sum(v) OVER (PARTITION BY wave) - v) / rest) AS alpha_without
FROM stats
"""
