"""Scalar column expressions for export lines and questionnaire forms.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cohort labels, and the case-sensitive file-name token that marks the test group.
TEST_COHORT = "Test group experiment"
CONTROL_COHORT = "Control group experiment"
TEST_TOKEN = "letter"

# Text the tracker writes when it has no pupil reading (after ',' becomes '.').
NO_READING = "0.00"

# A decimal number as pupil text: optional leading '-', digits, at most one '.'.
DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Fixation duration periods: short up to 150 ms, long from 900 ms, else medium.
SHORT_MAX_MS = 150.0
LONG_MIN_MS = 900.0
PERIOD_CODES = {"short": 0, "medium": 1, "long": 2}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_export_file(name: str | Column = "file_name") -> Column:
    """True for real export files: a ``.csv`` directly in the export folder.

    ``.csv.bak`` copies and anything under a subfolder such as ``archive/`` are
    not exports.
    """
    n = _c(name)
    return n.endswith(".csv") & ~n.contains("/")


def cohort_of(name: str | Column = "file_name", token: str = TEST_TOKEN) -> Column:
    """Test group when the file name contains ``token`` (case-sensitive), else control."""
    return F.when(_c(name).contains(token), F.lit(TEST_COHORT)).otherwise(F.lit(CONTROL_COHORT))


def cohort_rank(name: str | Column = "file_name", token: str = TEST_TOKEN) -> Column:
    """0 for test-group files, 1 for control files: the first key of the sample order."""
    return F.when(_c(name).contains(token), F.lit(0)).otherwise(F.lit(1))


def pupil_present(text: str | Column) -> Column:
    """A pupil text counts as a reading slot when it is neither null nor empty."""
    t = _c(text)
    return t.isNotNull() & (t != "")


def is_decimal_text(text: str | Column) -> Column:
    """Whether pupil text, after ',' becomes '.', is a plain decimal number."""
    return F.replace(_c(text), F.lit(","), F.lit(".")).rlike(DECIMAL_PATTERN)


def sentinel_to_null(text: str | Column, sentinel: str = NO_READING) -> Column:
    """The exact sentinel text becomes null; anything else is kept."""
    return F.nullif(_c(text), F.lit(sentinel))


def parse_pupil(text: str | Column, strict: bool = True) -> Column:
    """Pupil diameter text to a double.

    Null or empty text is missing. Every ',' becomes '.', then the exact text
    ``0.00`` (no reading) becomes null and the rest is read as a decimal number.
    With ``strict`` the job stops on any other text; otherwise such text is null.
    """
    t = _c(text)
    dotted = F.replace(t, F.lit(","), F.lit("."))
    value = sentinel_to_null(dotted)
    expr = F.when(~pupil_present(t), F.lit(None).cast("double"))
    if strict:
        expr = expr.when(
            ~dotted.rlike(DECIMAL_PATTERN),
            F.raise_error(F.concat(F.lit("unparseable pupil diameter: "), t)),
        )
        return expr.otherwise(value.cast("double"))
    return expr.when(~dotted.rlike(DECIMAL_PATTERN), F.lit(None).cast("double")).otherwise(
        value.cast("double")
    )


def clean_duration(col: str | Column = "gaze_duration") -> Column:
    """Gaze event duration with NaN read as missing, so it cannot poison averages."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def duration_period(duration: str | Column) -> Column:
    """'short' up to 150 ms, 'long' from 900 ms, 'medium' otherwise -- missing included."""
    d = _c(duration)
    return (
        F.when(d <= SHORT_MAX_MS, F.lit("short"))
        .when(d >= LONG_MIN_MS, F.lit("long"))
        .otherwise(F.lit("medium"))
    )


def period_code(period: str | Column) -> Column:
    """Ordinal code of a period: short 0, medium 1, long 2."""
    p = _c(period)
    expr = None
    for name, code in PERIOD_CODES.items():
        expr = (F.when(p == name, F.lit(code)) if expr is None else expr.when(p == name, F.lit(code)))
    return expr.cast("int")


def one_hot(period: str | Column, categories=("short", "medium", "long")) -> dict[str, Column]:
    """One 0/1 double column per category, named after it, none dropped."""
    p = _c(period)
    return {c: (p == c).cast("double") for c in categories}


def normalise_code(code: str | Column = "participant") -> Column:
    """Participant code trimmed of white space and upper-cased; empty becomes null."""
    t = F.upper(F.regexp_replace(_c(code), r"^\s+|\s+$", ""))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
