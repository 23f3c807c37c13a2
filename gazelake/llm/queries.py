"""Each operator with production parameters over its whole table.

Every function takes a session and the folder of the Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.llm import exact_dedup, license_scan, line_dedup, manifest, periodic_runs, personal_data, pieces, quality, simhash, source_mix, vector_search, wrappers
from gazelake.llm.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_file() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.mix_plan(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that repeat an earlier one."""
    return line_dedup.without_repeated_passages(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, among those with an equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the scores of its three best segmentations."""
    return pieces.encoded_documents(read_table(spark, data_dir, "documents"), piece_model_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every vector whose id is divisible by 20."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article's text of every web page, and its length in characters."""
    texts = wrappers.main_texts(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    rank = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (
        periodic_runs.periodic_runs(documents)
        .withColumn("top", F.array_max(rank))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.s")).alias("start"),
            "top.length",
            (-F.col("top.p")).alias("period"),
            F.expr("1000 * top.length div -top.p").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def row_audit(documents: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Leaf, roots and proof digest of every document, and whether it belongs to the dataset with the values received."""
    siblings = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    audited = manifest.audited_rows(documents, received)
    return audited.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
