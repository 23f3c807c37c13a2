"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from gazelake.functions.columns import (
    CONTROL_COHORT,
    DECIMAL_PATTERN,
    PERIOD_CODES,
    TEST_COHORT,
    TEST_TOKEN,
    cohort_of,
    cohort_rank,
    duration_period,
    is_decimal_text,
    is_export_file,
    normalise_code,
    one_hot,
    parse_pupil,
    period_code,
    pupil_present,
    sentinel_to_null,
)

__all__ = [
    "CONTROL_COHORT",
    "DECIMAL_PATTERN",
    "PERIOD_CODES",
    "TEST_COHORT",
    "TEST_TOKEN",
    "cohort_of",
    "cohort_rank",
    "duration_period",
    "is_decimal_text",
    "is_export_file",
    "normalise_code",
    "one_hot",
    "parse_pupil",
    "period_code",
    "pupil_present",
    "sentinel_to_null",
]
