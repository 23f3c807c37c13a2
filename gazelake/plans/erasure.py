"""Erase participants who withdrew from the study, in every table that holds their data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelake.functions.columns import normalise_code
from gazelake.session import written_once


def erase_participants(withdrawn: DataFrame, tables: Mapping[str, DataFrame], files: DataFrame, out_path: str) -> DataFrame:
    """Write each table to ``out_path/<name>.parquet`` without the rows of ``withdrawn`` participants.

    Codes are compared trimmed and upper-cased. A row without a participant but with a
    ``file_name`` belongs to the participant that the listing ``files`` names for that file. All other
    rows stay as they are. The tables given are not changed: replace them by the new ones, and
    drop the old files, to complete the erasure.

    Returns one row per withdrawn code with the rows erased from each table, as ``<name>_rows``.
    """
    codes = withdrawn.select(normalise_code("participant").alias("_code")).where("_code IS NOT NULL").distinct()
    codes = written_once(codes, "withdrawn")
    listed = files.select("file_name", normalise_code("participant").alias("_code")).join(codes, "_code", "left_semi")
    listed = written_once(listed.select("file_name", F.col("_code").alias("_listed")), "withdrawn-files")
    counts = []
    for name, table in tables.items():
        owned = table.withColumn("_code", normalise_code("participant"))
        if "file_name" in table.columns and table is not files:
            owned = owned.join(listed, "file_name", "left").withColumn("_code", F.coalesce("_code", "_listed"))
        owned.join(codes, "_code", "left_anti").select(*table.columns).write.mode("overwrite").parquet(f"{out_path}/{name}.parquet")
        erased = owned.groupBy("_code").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(erased.join(codes, "_code", "left_semi").withColumn("table", F.lit(name)))
    totals = reduce(DataFrame.unionByName, counts).groupBy("_code").pivot("table", list(tables)).agg(F.sum("rows"))
    return codes.join(totals, "_code", "left").select(
        F.col("_code").alias("participant"), *(F.coalesce(name, F.lit(0)).alias(f"{name}_rows") for name in tables)
    )
