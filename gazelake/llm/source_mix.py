"""Mixing sources to target weights, by words.

Every document gets a hash-random key. Within a source the key space is cut into
equal slices; prefix sums over the slices' word counts find the slice in which the
source's budget runs out, and only that slice is sorted to find the exact document.
What a source takes then follows from one row per source: how often the whole source
is repeated, and the key at which the last, partial epoch ends.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelake.llm.tables import stored
from gazelake.operators.ranking import dense_position

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def words_in(text: str | Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(seed: int) -> Column:
    """A document's hash-random place in its source's order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words that each source gives to the mix.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's size; the
    excess goes to the other sources by weight, until none is above.
    """
    turn = dense_position(sizes, [F.col("source").asc_nulls_last()], name="turn")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    sizes = stored(turn.select("source", "source_size", weight.alias("weight")), "source-sizes")
    cap = F.lit(most) * F.col("source_size")
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        given, open_weight = sizes.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        following = (total - given) / open_weight if open_weight else level
        if following <= level * (1 + 1e-12):
            return sizes.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = following


def source_cuts(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, cut, part``.

    Every document is taken ``epochs`` times, once more if its key is below ``cut``;
    the document at ``cut`` gives ``part`` words more. ``sized`` has source, key, size.
    """
    spark = sized.sparkSession
    bits = math.ceil(math.log2(4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    sliced = sized.withColumn("slice", F.shiftright("key", 64 - bits))
    slices = stored(sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    targets = stored(
        targets.select(
            "source", "source_size", "target",
            F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
            F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
        ),
        "source-targets",
    )
    one = F.struct("source")  # a struct of null equals itself in joins
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    last = (
        slices.withColumn("before", before).withColumn("one", one)
        .join(targets.select(one.alias("one"), "rest"), "one")
        .where("before < rest AND rest <= before + words")
        .select("one", "slice", "before", "rest")
    )
    passed = F.col("before") + F.sum("size").over(Window.partitionBy("one").orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
    cuts = (
        sliced.withColumn("one", one).join(last, ["one", "slice"])
        .withColumn("passed", F.coalesce(passed, F.col("before")))
        .where("passed < rest AND rest <= passed + size")
        .select("one", F.col("key").alias("cut"), (F.col("rest") - F.col("passed")).alias("part"))
    )
    return stored(targets.withColumn("one", one).join(cuts, "one", "left").drop("one", "rest"), "source-cuts")


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    return documents.select("doc_id", "source", words_in("text").alias("size"), random_key(seed).alias("key"))


def mix_plan(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each document.

    ``taken`` counts the words that the mix takes, repeats included. Documents without
    words take none; rows repeated exactly are decided alike. Reruns agree.
    """
    sized = stored(_sized(documents, seed), "document-sizes")
    cuts = source_cuts(sized, weights, share, most)
    more = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.col("part")).otherwise(0)
    return _with_cuts(sized, cuts).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + more).cast("long").alias("taken")
    )


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Spark broadcasts the written table of cuts if its known size allows, and else joins by source."""
    cuts = cuts.withColumnRenamed("source", "cut_source")
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).drop("cut_source")


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mix itself: ``documents``' columns, one row for each time that a document is taken.

    The document at which a source's budget runs out gives its first words only.
    """
    cuts = source_cuts(stored(_sized(documents, seed).drop("doc_id"), "document-sizes"), weights, share, most)
    names = documents.columns
    picked = _with_cuts(
        documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), "source", random_key(seed).alias("key")), cuts
    )
    start = F.slice(F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), F.col("part").cast("int"))
    whole = F.transform(F.sequence(F.lit(1), F.col("epochs").cast("int") + F.when(F.col("key") < F.col("cut"), 1).otherwise(0)), lambda _: F.col("row.text"))
    whole = F.when(F.col("epochs") + F.when(F.col("key") < F.col("cut"), 1).otherwise(0) > 0, whole).otherwise(F.array().cast("array<string>"))
    texts = F.concat(whole, F.when(F.col("key") == F.col("cut"), F.array(F.array_join(start, ""))).otherwise(F.array().cast("array<string>")))
    return picked.select("row", F.explode(texts).alias("taken_text")).select(
        *((F.col("taken_text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in names)
    )
