"""Declared schemas of the landing tables and the names of derived columns."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per data line of a tracker export file, as it lands in storage.
GAZE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("participant", T.StringType()),
        T.StructField("recording", T.StringType()),
        T.StructField("gaze_x", T.IntegerType()),
        T.StructField("gaze_y", T.IntegerType()),
        T.StructField("pupil_left", T.StringType()),
        T.StructField("pupil_right", T.StringType()),
        T.StructField("validity_left", T.StringType()),
        T.StructField("validity_right", T.StringType()),
        T.StructField("movement_type", T.StringType()),
        T.StructField("movement_index", T.LongType()),
        T.StructField("gaze_duration", T.DoubleType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_value", T.StringType()),
        T.StructField("project_name", T.StringType()),
    ]
)

# One row per file listed in the export folder.
RECORDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("participant", T.StringType()),
        T.StructField("recording", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("decimal_separator", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# One row per submitted questionnaire form.
QUESTIONNAIRE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("participant", T.StringType()),
        T.StructField("wave", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("answers", T.ArrayType(T.IntegerType())),
        T.StructField("score_original", T.DoubleType()),
        T.StructField("score_extended", T.DoubleType()),
        T.StructField("comment", T.StringType()),
    ]
)

# A recording is identified by the participant code and the recording name.
RECORDING_KEYS = ["participant", "recording"]

# The 15 per-recording features, in the order the feature table lists them.
PUPIL_FEATURES = [
    "mean_diff_right",
    "mean_diff_left",
    "max_diff_right",
    "max_diff_left",
    "std_diff_right",
    "std_diff_left",
]
FIXATION_FEATURES = [
    "mean_duration",
    "mean_short",
    "mean_medium",
    "mean_long",
    "std_duration",
    "std_short",
    "std_medium",
    "std_long",
]
SACCADE_FEATURES = ["saccade_count"]
FEATURE_COLUMNS = PUPIL_FEATURES + FIXATION_FEATURES + SACCADE_FEATURES

SCORE_COLUMNS = ["score_original", "score_extended"]
TARGET = "score_extended"
