"""Session helpers: a configured local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "gazelake") -> SparkSession:
    """A local session for tests and single-machine runs.

    Shuffle partitions follow the core count, AQE re-plans joins and coalesces
    partitions at run time, time is UTC and the web UI stays off.
    """
    n = os.cpu_count() if cores == "*" else int(cores)
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the running session. Only a local-mode
    session without one gets a fresh temporary folder; on a cluster the setting
    is required, because a machine-local folder would not survive losing that
    machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="gazelake-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh path below the checkpoint root, and read back.

    Use it where a result feeds more than one branch. Unlike a cache it holds no
    executor memory, outlives a lost executor, and is never matched to the plan of a
    later run, so input that has grown in the meantime is read anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_READING = threading.Lock()


@contextmanager
def read_in_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Jobs run inside read their files in at least so many parts, if the files can be split that far.

    A task keeps the rows that it deals to many others in memory, so large parts make large tasks.
    The setting belongs to the session, so one thread at a time changes it.
    """
    name = "spark.sql.files.minPartitionNum"
    with _READING:
        before = spark.conf.get(name, None)
        spark.conf.set(name, max(parts, int(before or spark.sparkContext.defaultParallelism)))
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


class Buckets(NamedTuple):
    """Groups of files: how many, and the columns whose hash deals the rows to them."""

    number: int
    keys: list[str]


def written_in_buckets(df: DataFrame, name: str, buckets: Buckets) -> DataFrame:
    """Like ``written_once``, in buckets.

    Aggregations and joins on their keys then read the rows where they are, without another shuffle.
    """
    spark = df.sparkSession
    path, table = scratch_path(spark, name), f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    df.write.bucketBy(buckets.number, *buckets.keys).option("path", path).saveAsTable(table)
    written = spark.read.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry only; the files at ``path`` stay
    return written
