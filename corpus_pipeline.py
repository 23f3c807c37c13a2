"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before has kept. Its result is written as
Parquet and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazelake.llm import line_dedup, pieces, quality, simhash, source_mix
from gazelake.llm.queries import piece_model_file
from gazelake.llm.tables import read_table, stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents without any text left go."""
    return line_dedup.deduplicated_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that the source weights ask for; some stand twice."""
    return source_mix.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, in its best segmentation."""
    return pieces.encoded_documents(docs, piece_model_file()).drop("others")


STAGES = [
    ("quality", drop_poor_quality),
    ("passages", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
