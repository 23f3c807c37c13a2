"""Readers for the landing tables and the export-line view used by every job.

The landing table ``gaze_samples`` holds one row per line of a tracker export
file as it arrived in storage: copies of files (``.csv.bak``, ``archive/``) and
repeated deliveries of the same line are all present, and storage order means
nothing. Jobs read it with a declared schema and select only the columns they
use, so the Parquet scan prunes columns and receives the file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.functions.columns import clean_duration, cohort_of, is_export_file, parse_pupil
from gazelake.schema import GAZE_LINE_SCHEMA, QUESTIONNAIRE_SCHEMA, RECORDING_FILE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_gaze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed export lines, with the declared schema."""
    return spark.read.schema(GAZE_LINE_SCHEMA).parquet(table_path(data_dir, "gaze_samples"))


def read_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of the export folder: one row per file."""
    return spark.read.schema(RECORDING_FILE_SCHEMA).parquet(table_path(data_dir, "recording_files"))


def read_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted questionnaire forms, with the declared schema."""
    return spark.read.schema(QUESTIONNAIRE_SCHEMA).parquet(table_path(data_dir, "questionnaire"))


def export_lines(lines: DataFrame) -> DataFrame:
    """Keep lines of real export files (``*.csv`` directly in the folder).

    Repeated deliveries of a line are *not* removed here: the ordered-sequence
    operator drops them inside its own partitioning, which saves a shuffle.
    """
    return lines.filter(is_export_file(F.col("file_name")))


def with_parsed_measurements(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse pupil texts to doubles, read NaN durations as missing and tag the cohort."""
    return lines.withColumns(
        {
            "cohort": cohort_of(F.col("file_name")),
            "pupil_left": parse_pupil(F.col("pupil_left"), strict=strict),
            "pupil_right": parse_pupil(F.col("pupil_right"), strict=strict),
            "gaze_duration": clean_duration(F.col("gaze_duration")),
        }
    )
