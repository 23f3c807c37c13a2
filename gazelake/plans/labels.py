"""Questionnaire jobs: clean forms, the per-participant score table and coverage checks.

Participant codes are typed by hand on the forms, so they are trimmed and
upper-cased before any comparison. A participant's label is the score of their
*latest* post-wave form (greatest ``created``, then greatest ``response_id``).

The score table is maintained by :class:`ScoreTable`, an upsert that is a
commutative, idempotent reduction (keep the latest form per code): merging
batches in any size and order, or merging the same batch twice, gives the same
table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.functions.columns import is_export_file, normalise_code
from gazelake.session import scratch_path
from gazelake.sources.csv_exports import read_csv_files
from gazelake.sources.landing import read_gaze_lines, read_questionnaire

FORM_COLUMNS = [
    "response_id",
    "participant",
    "wave",
    "created",
    "modified",
    "answers",
    "score_original",
    "score_extended",
    "comment",
]
SCORE_COLUMNS = ["participant", "response_id", "created", "score_original", "score_extended"]


def clean_forms(forms: DataFrame) -> DataFrame:
    """Distinct forms with normalised participant codes; everything else unchanged."""
    return forms.select(*FORM_COLUMNS).dropDuplicates().withColumn(
        "participant", normalise_code(F.col("participant"))
    )


def latest_scores(forms: DataFrame, wave: str) -> DataFrame:
    """Each code's latest form of a wave: one row per code with its id, time and scores."""
    of_wave = forms.filter(F.col("wave") == wave).withColumn(
        "participant", normalise_code(F.col("participant"))
    )
    of_wave = of_wave.filter(F.col("participant").isNotNull())
    order = F.struct(F.col("created"), F.col("response_id"))
    best = F.max_by(
        F.struct("response_id", "created", "score_original", "score_extended"), order
    )
    return of_wave.groupBy("participant").agg(best.alias("b")).select(
        "participant", "b.response_id", "b.created", "b.score_original", "b.score_extended"
    )


def latest_post_scores(forms: DataFrame) -> DataFrame:
    return latest_scores(forms, "post")


class ScoreTable:
    """Per-participant latest-score table stored as versioned Parquet snapshots.

    ``merge`` writes a new snapshot folder ``v<N>``; a snapshot counts once its
    ``_SUCCESS`` marker exists, so a failed merge leaves the previous snapshot
    current and can simply be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[1:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v{versions[-1]:08d}")

    def merge(self, forms: DataFrame) -> DataFrame:
        """Upsert the latest post-wave scores of ``forms``; returns the new table."""
        incoming = latest_post_scores(forms).select(*SCORE_COLUMNS)
        cur = self.current()
        merged = incoming if cur is None else cur.select(*SCORE_COLUMNS).unionByName(incoming)
        order = F.struct(F.col("created"), F.col("response_id"))
        best = F.max_by(F.struct(*SCORE_COLUMNS[1:]), order)
        state = merged.groupBy("participant").agg(best.alias("b")).select(
            "participant", *[F.col(f"b.{c}").alias(c) for c in SCORE_COLUMNS[1:]]
        )
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        out = f"{self.path}/v{nxt:08d}"
        state.write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)


def questionnaire_quarantine_from_forms(forms: DataFrame) -> DataFrame:
    """Forms that cannot label anyone, each with its first failing reason."""
    distinct = forms.select(*FORM_COLUMNS).dropDuplicates()
    code = normalise_code(F.col("participant"))
    d = distinct.withColumn("_code", code)
    latest = (
        d.filter((F.col("wave") == "post") & F.col("_code").isNotNull())
        .groupBy("_code")
        .agg(F.max(F.struct(F.col("created"), F.col("response_id"))).alias("_latest"))
    )
    d = d.join(latest, "_code", "left")
    mine = F.struct(F.col("created"), F.col("response_id"))
    reason = (
        F.when(F.col("_code").isNull(), F.lit("no_participant"))
        .when(~F.col("wave").isin("pre", "post") | F.col("wave").isNull(), F.lit("bad_wave"))
        .when(F.col("score_extended").isNull(), F.lit("no_score"))
        .when(F.col("_latest").isNotNull() & (F.col("_latest") > mine), F.lit("superseded"))
    )
    return (
        d.select("response_id", "participant", "wave", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def recorded_codes(lines: DataFrame) -> DataFrame:
    """Normalised participant codes that have export lines of a recording."""
    return (
        lines.filter(
            is_export_file(F.col("file_name"))
            & F.col("participant").isNotNull()
            & F.col("recording").isNotNull()
        )
        # a blank code is one that no form can match, so it stays in the report
        .select(F.coalesce(normalise_code(F.col("participant")), F.lit("")).alias("participant"))
        .distinct()
    )


def score_coverage_from(lines: DataFrame, forms: DataFrame) -> DataFrame:
    rec = recorded_codes(lines).withColumn("recorded", F.lit(True))
    lab = latest_post_scores(forms).select(
        "participant", F.col("score_extended").isNotNull().alias("scored")
    )
    j = rec.join(lab, "participant", "full")
    status = (
        F.when(F.col("recorded") & F.col("scored").isNull(), F.lit("no_form"))
        .when(F.col("recorded") & ~F.col("scored"), F.lit("no_score"))
        .when(F.col("recorded").isNull() & F.col("scored"), F.lit("no_recordings"))
    )
    return j.select("participant", status.alias("status")).filter(F.col("status").isNotNull())


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def ingest_questionnaire(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the clean form table and return it as stored."""
    path = out_path or scratch_path(spark, "forms")
    clean_forms(read_questionnaire(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FORM_COLUMNS)


def latest_scores_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the forms into the score table month by month of submission, then once more.

    The final merge repeats the first month's forms; the table must not change.
    """
    forms = read_questionnaire(spark, data_dir)
    table = ScoreTable(spark, table_path or scratch_path(spark, "scores"))
    months = [
        r["m"]
        for r in forms.select(F.date_trunc("month", "created").alias("m"))
        .distinct()
        .orderBy("m")
        .collect()
    ]
    result = None
    for m in months:
        result = table.merge(forms.filter(F.date_trunc("month", "created") == F.lit(m)))
    if months:
        result = table.merge(forms.filter(F.date_trunc("month", "created") == F.lit(months[0])))
    return result if result is not None else latest_post_scores(forms)


def questionnaire_quarantine(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the form quarantine table and return it as stored."""
    path = out_path or scratch_path(spark, "form-quarantine")
    questionnaire_quarantine_from_forms(read_questionnaire(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def score_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_coverage_from(read_gaze_lines(spark, data_dir), read_questionnaire(spark, data_dir))


#: Column of the questionnaire files -> column of the form table.
FILE_COLUMNS = {
    "Response": "response_id",
    "Participant name": "participant",
    "Total Score original": "score_original",
    "Total Score extended": "score_extended",
    "Comment": "comment",
}


def import_questionnaires(spark: SparkSession, files: Mapping[str, str], out_path: str | None = None) -> DataFrame:
    """Load Windows-1252 questionnaire files, one for each wave, into one form table, written to ``out_path`` and read back.

    Participants and comments stay exactly as they are in the files, line breaks and quotes included.
    """
    waves = []
    for wave, file in files.items():
        form = read_csv_files(spark, [file], list(FILE_COLUMNS), "cp1252").withColumnsRenamed(FILE_COLUMNS)
        numbers = {"response_id": F.col("response_id").cast("long")} | {c: F.col(c).cast("double") for c in ("score_original", "score_extended")}
        waves.append(form.withColumns(numbers).withColumn("wave", F.lit(wave)))
    path = out_path or scratch_path(spark, "imported-forms")
    forms = reduce(DataFrame.unionByName, waves)
    forms.select("response_id", "wave", "participant", "score_original", "score_extended", "comment").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
