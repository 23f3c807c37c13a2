"""Train/test splits and cross-validation fold assignment as DataFrame operators.

All assignments are deterministic. Row positions come from
:func:`~gazelake.operators.ranking.dense_position`, so no step gathers the rows
on one task. The only values computed on the driver are per-label quotas, one
small number per label and fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelake.operators.ranking import dense_position


def contiguous_fold(position: Column, n: int, k: int) -> Column:
    """Fold of a 0-based position for unshuffled k-fold: the first n mod k folds get one more."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return (
        F.when(position < big, F.floor(position / (q + 1)))
        .otherwise(F.lit(r) + F.floor((position - big) / q))
        .cast("int")
    )


def kfold_assign(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Unshuffled contiguous folds 0..k-1 over rows sorted by ``order``."""
    n = df.count()
    if k < 2:
        raise ValueError("k-fold needs at least two folds")
    pos = dense_position(df, order)
    return pos.withColumn("fold", contiguous_fold(F.col("position") - 1, n, k)).drop("position")


def group_kfold_assign(df: DataFrame, group: str, k: int) -> DataFrame:
    """Contiguous folds over the distinct ``group`` values in ascending order.

    With fewer groups than folds, the last folds stay empty.
    """
    groups = df.select(group).distinct()
    gf = kfold_assign(groups, [group], k)
    return df.join(gf, group, "inner")


def _label_table(labels: DataFrame, label: str, first_pos: str) -> list[tuple]:
    # One row per distinct label value: bounded by the label domain, not the data.
    rows = labels.groupBy(label).agg(F.count(F.lit(1)).alias("c"), F.min(first_pos).alias("f")).collect()
    return sorted(((r[label], r["c"], r["f"]) for r in rows), key=lambda t: t[2])


def stratified_fold_bounds(counts_in_first_order: list[int], k: int) -> list[list[int]]:
    """Per label, cumulative fold capacities from dealing label-sorted rows to folds in turn."""
    out = []
    start = 0
    for c in counts_in_first_order:
        # of the rows dealt so far, fold j has every k-th one from the j-th on
        per_fold = [(start + c - j - 1) // k - (start - j - 1) // k for j in range(k)]
        start += c
        out.append(list(accumulate(per_fold)))
    return out


def stratified_kfold_assign(df: DataFrame, label: str, order: Sequence[str], k: int = 10) -> DataFrame:
    """Unshuffled stratified folds that keep each label's share in every fold.

    Labels are numbered by first appearance in ``order``; label-sorted rows are
    dealt to folds in turn to fix each fold's count per label, and each label's
    rows, in order, then fill fold 0, 1, ... up to those counts.
    """
    pos = dense_position(df, order)
    within = dense_position(pos, ["position"], groups=[label], name="label_position")
    table = _label_table(pos, label, "position")
    if not table or max(c for _, c, _ in table) < k:
        raise ValueError(f"every label has fewer than {k} rows")
    bounds = stratified_fold_bounds([c for _, c, _ in table], k)
    # Label -> cumulative fold bounds, a small literal map (one entry per label).
    mapping = F.create_map(
        *[x for (v, _, _), b in zip(table, bounds) for x in (F.lit(v), F.array(*[F.lit(i) for i in b]))]
    )
    b = F.element_at(mapping, F.col(label))
    q = F.col("label_position") - 1
    fold = F.size(F.filter(b, lambda x: x <= q)).cast("int")
    return within.withColumn("fold", fold).drop("position", "label_position")


def stratified_group_kfold_assign(
    df: DataFrame, group: str, label: str, k: int = 10
) -> DataFrame:
    """Stratified folds over distinct ``group`` values (ascending), each with its label."""
    groups = df.select(group, label).distinct()
    gf = stratified_kfold_assign(groups, label, [group], k).select(group, "fold")
    return df.join(gf, group, "inner")


def largest_remainder_quotas(counts: dict, total: int) -> dict:
    """Share ``total`` among labels in proportion to ``counts``: floors plus largest remainders."""
    n = sum(counts.values())
    base = {k: (total * c) // n for k, c in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-((total * counts[k]) % n), k))
    for k in order[:rest]:
        base[k] += 1
    return base


def _label_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}


def _split_by_share(df: DataFrame, label: str, ids: Sequence[str], counts: dict, n_train: int, seed: int) -> DataFrame:
    """Add ``split``: each label's share of ``n_train`` rows, first in a seeded hash order of ``ids``, is 'train'."""
    quotas = largest_remainder_quotas(counts, n_train)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ids])
    ranked = dense_position(df.withColumn("_gz_h", h), ["_gz_h", *ids], groups=[label], name="_gz_r")
    quota = F.element_at(
        F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))]), F.col(label)
    )
    return ranked.withColumn(
        "split", F.when(F.col("_gz_r") <= quota, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_gz_h", "_gz_r")


def stratified_split(
    df: DataFrame,
    label: str,
    ids: Sequence[str],
    test_size: float = 0.3,
    seed: int = 10,
) -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly ceil(test_size * n) test rows, stratified by label.

    The same input and seed always give the same split. Both sides hold every label.
    """
    counts = _label_counts(df, label)
    n = sum(counts.values())
    t = math.ceil(Fraction(str(test_size)) * n)
    if any(c < 2 for c in counts.values()):
        raise ValueError("a label has only one row; cannot stratify")
    if n - t < len(counts) or t < len(counts):
        raise ValueError("a side would have fewer rows than there are labels")
    return _split_by_share(df, label, ids, counts, n - t, seed)


def group_split(
    df: DataFrame,
    group: Column,
    label: str,
    test_size: float = 0.3,
    seed: int = 10,
) -> DataFrame:
    """Add ``split`` so that all rows of a ``group`` value share a side.

    Exactly ceil(test_size * m) of the m groups are 'test'. Each label keeps its share of
    groups on either side, rounded up or down, so a rare label may be on one side only.
    A group's label is the one that its rows share (the smallest, should they differ).
    """
    keyed = df.withColumn("_gz_group", group)
    groups = keyed.groupBy("_gz_group").agg(F.min(label).alias("_gz_label"))
    counts = _label_counts(groups, "_gz_label")
    m = sum(counts.values())
    if m < 2:
        raise ValueError("a split needs at least two groups")
    n_train = m - math.ceil(Fraction(str(test_size)) * m)
    sides = _split_by_share(groups, "_gz_label", ["_gz_group"], counts, n_train, seed)
    return keyed.join(sides.select("_gz_group", "split"), "_gz_group").drop("_gz_group")
