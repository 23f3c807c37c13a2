"""Dense positions in a total order, computed without a single-task window.

``Window.orderBy(...)`` without a partition moves every row to one task. Here
rows are range-partitioned by ``(groups..., order...)`` and sorted within each
partition. The ranked rows are written once below the checkpoint folder; each
partition's rows are counted per group, a window over those counts (one row per
partition and group) gives each partition's starting offset, and the offsets are
joined back. The only unpartitioned window runs over the small count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelake.session import written_once


def dense_position(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, by ``order``.

    The order should be a total order (unique within a group); ties are broken
    by the sort's arbitrary placement, which stays fixed once written.
    """
    groups = list(groups)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = [F.col(g) for g in groups] + cols
    ranked = written_once(
        df.repartitionByRange(*keyed)
        .sortWithinPartitions(*keyed)
        .withColumns({"_gz_part": F.spark_partition_id(), "_gz_id": F.monotonically_increasing_id()}),
        "ranked",
    )
    counts = ranked.groupBy("_gz_part", *groups).agg(
        F.count(F.lit(1)).alias("_gz_n"), F.min("_gz_id").alias("_gz_first")
    )
    w = Window.partitionBy(*groups).orderBy("_gz_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_gz_offset", F.coalesce(F.sum("_gz_n").over(w), F.lit(0)))
    # Within a partition and group, rows are contiguous in sort order, so the
    # first id of the group in the partition anchors the local index.
    local = ranked.join(counts.select("_gz_part", *groups, "_gz_offset", "_gz_first"), ["_gz_part", *groups])
    return local.withColumn(
        name, (F.col("_gz_offset") + F.col("_gz_id") - F.col("_gz_first") + 1).cast("long")
    ).drop("_gz_part", "_gz_id", "_gz_offset", "_gz_first")
