"""Ordered-sequence context over keyed line streams, without a single-task window.

Many features depend on the line *before* the current one: the previous pupil
reading of a recording, whether the previous sample was a fixation, where the
current fixation run began. A plain ``Window.partitionBy(recording)`` puts each
recording into one task, and a recording of the busiest participant grows with
the data; a window over the whole table (the global sample order) is a single
task outright.

``ordered_context`` instead cuts every partition key's lines into *chunks* of
``chunk_size`` consecutive line numbers. Lines are shuffled once, by chunk, and
all per-line windows run inside a chunk. Each chunk is then summarised into one
small row (its first and last state, its last counted reading, its last run
start, its line count). A scan over these summaries carries values across chunk
edges, and the carried values are joined back to the lines on the chunk key. The
lines are written in buckets of that key in between, so only the small summary
side moves (and adaptive execution broadcasts it when its measured size allows).

A global order has no key to partition the summaries by. They are range-partitioned
instead: each partition is scanned on its own, and one row per partition carries
values from one partition to the next.

Repeated deliveries of a line (same order key) are removed inside the chunk
partitioning, so de-duplication costs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelake.session import Buckets, read_in_parts, written_in_buckets, written_once

# Lines per chunk. A task gets whole chunks, dealt by hash. They are much smaller than its share
# of the lines, so several chunks of long recordings in one task hardly add to it.
DEFAULT_CHUNK_SIZE = 1 << 12

# Lines that a task sorts, on average. With more lines there are more tasks, not larger ones.
MOST_TASK_LINES = 1 << 17
# A task that reads lines and deals them out holds as many as so many sorting tasks, on average.
TASKS_PER_READ = 4
# Fewer lines than these aren't worth a task.
LEAST_TASK_LINES = 1 << 13

_U = Window.unboundedPreceding


def _state_struct(state: str) -> Column:
    # A struct keeps "previous line with a null state" apart from "no previous line".
    return F.struct(F.col(state).alias("v"))


def line_tasks(lines: DataFrame) -> int:
    """How many tasks to deal the lines to: the session's shuffle partitions, unless these would hold too many or too few."""
    n = lines.count()
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-n // MOST_TASK_LINES), min(partitions, -(-n // LEAST_TASK_LINES)))


def with_earlier(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    lasts: Mapping[str, str] | None = None,
    following: str | None = None,
) -> DataFrame:
    """Add values of all earlier rows with the same ``keys``, or of the whole table if there are none.

    ``sums`` and ``lasts`` map new columns to those they add up, or whose latest
    value they hold that isn't null. ``following`` names a column that tells whether a
    later row exists. ``order`` must be unique and not null. Without keys the result also
    has ``_gz_range``, the rows' partition, which further calls use again.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    part = list(keys)
    if not part:
        part = ["_gz_range"]
        if "_gz_range" not in rows.columns:  # else ranged by an earlier call
            ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
            rows = written_once(ranged.withColumn("_gz_range", F.spark_partition_id()), "summaries")

    def scanned(df: DataFrame, w) -> DataFrame:
        before = w.rowsBetween(_U, -1)
        new = {c: F.sum(of).over(before) for c, of in sums.items()}
        new |= {c: F.last(of, ignorenulls=True).over(before) for c, of in lasts.items()}
        return df.withColumns(new | ({following: F.lead(F.lit(True)).over(w)} if following else {}))

    local = scanned(rows, Window.partitionBy(*part).orderBy(*order))
    if keys:
        return local.withColumns({c: F.coalesce(c, F.lit(0)) for c in sums})
    place = F.struct(*order)
    totals = [F.sum(of).alias(of) for of in sums.values()]
    totals += [F.max_by(of, F.when(F.col(of).isNotNull(), place)).alias(of) for of in lasts.values()]
    ranges = scanned(rows.groupBy("_gz_range").agg(F.count(F.lit(1)), *totals), Window.orderBy("_gz_range"))
    new = [*sums, *lasts, *([following] if following else [])]
    ranges = ranges.select("_gz_range", *(F.col(c).alias(f"{c}_range") for c in new))
    joined = local.join(ranges, "_gz_range")
    both = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_range", F.lit(0)) for c in sums}
    both |= {c: F.coalesce(c, f"{c}_range") for c in new if c not in sums}
    return joined.withColumns(both).drop(*(f"{c}_range" for c in new))


def ordered_context(
    lines: DataFrame,
    *,
    keys: Sequence[str],
    majors: Sequence[str],
    minor: str,
    state: str | None = None,
    run_value: str | None = None,
    run_payload: Sequence[str] = (),
    counted: Column | None = None,
    with_seq: bool = False,
    dedupe: bool = True,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add sequence context to every line.

    Lines are ordered by ``majors`` then ``minor`` within each ``keys`` value
    (``keys`` may be empty for one global order). ``minor`` must be an integral
    column; key and major columns must not be null.

    Added columns:

    * ``prev_state`` -- struct ``<v>`` holding the previous line's ``state``, null
      for the first line (needs ``state``).
    * ``has_next`` -- whether a later line exists.
    * ``prev_counted`` -- the ``counted`` struct of the closest earlier line where
      ``counted`` is not null (needs ``counted``).
    * ``is_run_start`` / ``run_start`` -- for lines whose state equals
      ``run_value``: whether the line starts a maximal run of such lines, and the
      ``run_payload`` struct of the run's first line (needs ``run_value``).
    * ``seq`` -- the dense 1-based position of the line within its ``keys``
      value (with ``with_seq``).
    """
    keys, majors = list(keys), list(majors)
    chunk = "_gz_chunk"
    part = keys + majors + [chunk]
    w = Window.partitionBy(*part).orderBy(F.col(minor))
    df = lines.withColumn(chunk, F.floor(F.col(minor) / F.lit(chunk_size)).cast("long"))
    # Lines shrink a lot on their way, so tasks sized by shuffled bytes would hold too many of them.
    tasks = line_tasks(lines)
    df = df.repartition(tasks, *part)

    if dedupe:
        df = df.withColumn("_gz_dup", F.lag(F.col(minor)).over(w) == F.col(minor))
        df = df.filter(F.col("_gz_dup").isNull() | ~F.col("_gz_dup")).drop("_gz_dup")

    line_cols: dict[str, Column] = {"_gz_lead": F.lead(F.lit(True)).over(w)}
    sums: list[Column] = []
    if with_seq:
        line_cols["_gz_rn"] = F.row_number().over(w)
        sums.append(F.count(F.lit(1)).alias("_gz_n"))
    if state is not None:
        line_cols["_gz_lag_state"] = F.lag(_state_struct(state)).over(w)
        sums.append(F.min_by(_state_struct(state), F.col(minor)).alias("_gz_first_state"))
        sums.append(F.max_by(_state_struct(state), F.col(minor)).alias("_gz_last_state"))
    if counted is not None:
        df = df.withColumn("_gz_c", counted)
        line_cols["_gz_lag_c"] = F.last("_gz_c", ignorenulls=True).over(w.rowsBetween(_U, -1))
        sums.append(
            F.max_by(F.col("_gz_c"), F.when(F.col("_gz_c").isNotNull(), F.col(minor))).alias(
                "_gz_last_c"
            )
        )
    df = df.withColumns(line_cols)

    run = run_value is not None
    if run:
        if state is None:
            raise ValueError("run detection needs a state column")
        payload = F.struct(*[F.col(c) for c in run_payload]) if run_payload else F.struct(F.col(minor))
        is_run = F.col(state).eqNullSafe(F.lit(run_value))
        first_in_chunk = F.col("_gz_lag_state").isNull()
        inner_start = is_run & ~first_in_chunk & ~F.col("_gz_lag_state.v").eqNullSafe(F.lit(run_value))
        df = df.withColumns(
            {
                "_gz_payload": payload,
                "_gz_inner_start": inner_start,
                "_gz_cand": F.when(
                    inner_start | (first_in_chunk & is_run),
                    F.struct(payload.alias("p"), first_in_chunk.alias("first")),
                ),
            }
        )
        df = df.withColumn(
            "_gz_lag_cand", F.last("_gz_cand", ignorenulls=True).over(w.rowsBetween(_U, 0))
        )
        sums.append(
            F.max_by(
                F.when(F.col("_gz_inner_start"), F.col("_gz_payload")),
                F.when(F.col("_gz_inner_start"), F.col(minor)),
            ).alias("_gz_last_inner_start")
        )
        sums.append(F.min_by(F.col("_gz_payload"), F.col(minor)).alias("_gz_first_payload"))

    # The lines feed two branches: the chunk summaries and the final join. Both find
    # them in buckets of their chunk; nothing stays cached that a later run over a
    # grown folder could pick up.
    with read_in_parts(df.sparkSession, -(-tasks // TASKS_PER_READ)):
        df = written_in_buckets(df, "sequence", Buckets(tasks, part))

    # One summary row per chunk, then carries across chunk edges.
    summary = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_gz_lines"), *sums)
    order = majors + [chunk]
    offsets, lasts = {}, {}
    if with_seq:
        offsets["_gz_offset"] = "_gz_n"
    if state is not None:
        lasts["_gz_prev_last_state"] = "_gz_last_state"
    if counted is not None:
        lasts["_gz_carry_c"] = "_gz_last_c"
    summary = with_earlier(summary, keys, order, offsets, lasts, "_gz_next_chunk")
    carried = ["_gz_next_chunk", *offsets, *lasts]
    if run:
        first_is_start = F.col("_gz_first_state.v").eqNullSafe(F.lit(run_value)) & ~F.col(
            "_gz_prev_last_state.v"
        ).eqNullSafe(F.lit(run_value))
        summary = summary.withColumn("_gz_first_is_start", first_is_start).withColumn(
            "_gz_chunk_last_start",
            F.coalesce(
                F.col("_gz_last_inner_start"),
                F.when(F.col("_gz_first_is_start"), F.col("_gz_first_payload")),
            ),
        )
        summary = with_earlier(summary, keys, order, lasts={"_gz_carry_start": "_gz_chunk_last_start"})
        carried += ["_gz_first_is_start", "_gz_carry_start"]

    df = df.join(summary.select(*part, *carried), on=part, how="inner")

    out: dict[str, Column] = {
        "has_next": F.col("_gz_lead").isNotNull() | F.col("_gz_next_chunk").isNotNull()
    }
    if with_seq:
        out["seq"] = (F.col("_gz_offset") + F.col("_gz_rn")).cast("long")
    if state is not None:
        out["prev_state"] = F.coalesce(F.col("_gz_lag_state"), F.col("_gz_prev_last_state"))
    if counted is not None:
        out["prev_counted"] = F.coalesce(F.col("_gz_lag_c"), F.col("_gz_carry_c"))
    df = df.withColumns(out)
    if run:
        is_run = F.col(state).eqNullSafe(F.lit(run_value))
        df = df.withColumns(
            {
                "is_run_start": is_run & ~F.col("prev_state.v").eqNullSafe(F.lit(run_value)),
                "run_start": F.when(
                    is_run,
                    F.when(
                        F.col("_gz_lag_cand.first") & ~F.col("_gz_first_is_start"),
                        F.col("_gz_carry_start"),
                    ).otherwise(F.col("_gz_lag_cand.p")),
                ),
            }
        )
    return df.drop(*[c for c in df.columns if c.startswith("_gz_")])
