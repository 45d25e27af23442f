"""Seeded, partition-independent sampling and stratified splitting.

Every row gets a pseudo-random order key ``xxhash64(seed, key)``: the same
seed always picks the same rows, whatever the partitioning.  A stratified
split must take exactly ``t_c`` rows of each class, i.e. rank rows within a
class.  A window over a whole class would put it in one task, so rows are
spread over hash-ordered buckets (the top bits of the order key): the
per-(class, bucket) counts are tiny, their running totals give each bucket's
offset, and row numbers are only computed within a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def order_key(key: str, seed: int):
    return F.xxhash64(F.lit(str(seed)), F.col(key))


def class_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(f*n), remainders to the largest fractions (ties to lower label)."""
    n = sum(counts.values())
    m = math.ceil(test_fraction * n - 1e-12)
    exact = {c: m * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = m - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:max(left, 0)]:
        quota[c] += 1
    return quota


def rank_within_class(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Adds ``class_rank`` (1-based) by the seeded order key within each label class."""
    h = order_key(key, seed)
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # Offsets of each bucket within its class: a window over at most
    # classes x 2^BUCKET_BITS count rows.
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (keyed.join(F.broadcast(offsets), [label, "_b"])
                 .withColumn("class_rank", F.col("_off") + F.row_number().over(within))
                 .drop("_h", "_b", "_off"))


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train'/'test'), keeping each class's share; exact sizes, seeded choice."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = class_quotas(counts, test_fraction)
    q = F.create_map(*[x for c, t in quota.items() for x in (F.lit(c), F.lit(t))]) if quota else None
    ranked = rank_within_class(df, key, label, seed)
    is_test = F.col("class_rank") <= q[F.col(label)] if q is not None else F.lit(False)
    return ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))) \
                 .drop("class_rank")


def seeded_sample(df: DataFrame, key: str, n: int = 200, seed: int = 42) -> DataFrame:
    """min(n, rows) distinct rows without replacement, the same for a seed on any partitioning."""
    return (df.withColumn("_h", order_key(key, seed))
              .orderBy("_h", key).limit(n).drop("_h"))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, n_class, weight) with weight = n / (classes * n_class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # The window spans the few class rows.
    w = Window.partitionBy(F.lit(1))
    n = F.sum("n_class").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select(F.col(label).alias("label"), F.col("n_class").cast("bigint"),
                         (n / (k * F.col("n_class"))).alias("weight"))
