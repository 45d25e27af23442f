"""Customer segmentation by k-means on recency, frequency and monetary value.

Customers are clustered over the standardised inputs from several seeded
starts, of which the one with the least within-cluster sum of squares is kept.
All starts move together: a pass over the customers assigns each of them to the
nearest centre of every start and returns the clusters' sums, a few numbers for
each partition.  Segments are then renumbered by their risk score so that
segment 0 is the least engaged, high-risk one.  The customers' inputs are
stored as blocks of numbers before the passes, which never recompute the
payment roll-up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.preprocess import standardized

CLUSTER_INPUTS = ["recency_z", "frequency_z", "monetary_z"]
#: Customers in one partition of the passes, about.
PARTITION_CUSTOMERS = 50_000

# Executors get this module's functions with the task, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cluster_features(clean: DataFrame) -> DataFrame:
    """Recency (not logged), log1p frequency and log1p |monetary|, mean-filled and standardised."""
    raw = clean.select("CustomerId", F.col("Recency").alias("a"),
                       F.log1p("Frequency").alias("b"), F.log1p("Monetary_abs").alias("c"))
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in "abc"],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in "abc"]).first()
    out = raw
    for c, name in zip("abc", CLUSTER_INPUTS):
        m, s = stats[f"m{c}"], stats[f"s{c}"]
        if m is None:
            out = out.withColumn(name, F.lit(None).cast("double"))
            continue
        filled = F.coalesce(F.col(c), F.lit(m))
        out = out.withColumn(name, standardized(filled, F.lit(m), F.lit(s)))
    return out.select("CustomerId", *CLUSTER_INPUTS)


def number_blocks(points: DataFrame) -> DataFrame:
    """The clustering inputs alone, a block of numbers for each batch of customers (checkpointed)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in CLUSTER_INPUTS])
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float64).tobytes()], pa.binary())], ["x"])

    return points.select(*CLUSTER_INPUTS).mapInArrow(pack, "x binary").checkpoint()


def numbers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in batch["x"]:
        yield np.frombuffer(block.as_buffer(), np.float64).reshape(len(CLUSTER_INPUTS), -1)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((x - c[:, None]) ** 2).sum(axis=0) for c in centres])


def first_centres(blocks: DataFrame, k: int, seeds) -> np.ndarray:
    """``k`` customers for each seed, each drawn with a chance in proportion to its squared distance
    from those before it (k-means++)."""
    centres = np.empty((len(seeds), 0, len(CLUSTER_INPUTS)))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, turn = TaskContext.get().partitionId(), centres.shape[1]
        chance = [np.random.default_rng([seed, turn, part]) for seed in seeds]
        best = np.full((len(seeds), 1 + len(CLUSTER_INPUTS)), np.inf)
        for x in (x for batch in batches for x in numbers(batch)):
            for own, rng, before in zip(best, chance, centres):
                far = squared_distances(x, before).min(axis=0) if turn else np.ones(x.shape[1])
                # The least of exponential waiting times with these rates picks a row with the chance wanted.
                wait = rng.standard_exponential(x.shape[1]) / np.maximum(far, np.finfo(float).tiny)
                at = wait.argmin()
                if not own[0] <= wait[at]:
                    own[:] = wait[at], *x[:, at]
        yield pa.RecordBatch.from_arrays([pa.array([best.tobytes()], pa.binary())], ["best"])

    for _ in range(k):
        found = np.stack([np.frombuffer(r["best"]).reshape(len(seeds), -1) for r in blocks.mapInArrow(draw, "best binary").collect()])
        chosen = found[found[:, :, 0].argmin(axis=0), np.arange(len(seeds)), 1:]
        centres = np.concatenate([centres, chosen[:, None]], axis=1)
    return centres


def cluster_sums(blocks: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each start and cluster: customers, their summed inputs and their summed squared distance."""
    starts, k, dims = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((starts, k, dims + 2))
        for x in (x for batch in batches for x in numbers(batch)):
            values = np.stack([np.ones(x.shape[1]), *x])
            for own, start in zip(sums, centres):
                distance = squared_distances(x, start)
                least, free = distance.min(axis=0), np.ones(x.shape[1], bool)
                for cluster, far in zip(own, distance):  # of equally near centres, the first takes a customer
                    mine = free & (far == least)
                    free ^= mine
                    # Unlike a matrix product, this adds up in the same order on every machine.
                    share = mine.astype(np.float64)
                    cluster[:-1] += np.einsum("vn,n->v", values, share)
                    cluster[-1] += np.einsum("n,n->", least, share)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    found = blocks.mapInArrow(add_up, "sums binary").collect()  # a few numbers for each partition
    return sum((np.frombuffer(r["sums"]).reshape(starts, k, dims + 2) for r in found), np.zeros((starts, k, dims + 2)))


def fit_best_kmeans(points: DataFrame, k: int = 3, seeds=range(42, 52), max_iter: int = 300) -> np.ndarray:
    """The centres of k-means from the seeded start with the least within-cluster sum of squares.

    Each start goes on until none of its centres moves, so every customer is
    nearest to the mean of its own cluster.  ``points`` should be a stored table.
    """
    blocks = number_blocks(points)
    centres = first_centres(blocks, k, seeds)
    cost, moving = np.full(len(centres), np.inf), np.arange(len(centres))
    for _ in range(max_iter):
        sums = cluster_sums(blocks, centres[moving])
        size = sums[:, :, :1]
        means = np.where(size > 0, sums[:, :, 1:-1] / np.maximum(size, 1), centres[moving])
        cost[moving] = sums[:, :, -1].sum(axis=1)
        still = np.array([not np.array_equal(a, b, equal_nan=True) for a, b in zip(means, centres[moving])])
        centres[moving] = means
        moving = moving[still]
        if not len(moving):
            break
    return centres[cost.argmin()]


def cluster_profile(members: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: size, means of cleaned R, F, |M|, min-max normalised means and risk score."""
    prof = members.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"),
        F.avg("Monetary_abs").alias("mean_monetary_abs"))
    # The windows below run over the k cluster rows only.
    w = Window.partitionBy(F.lit(1))
    for m, n in [("mean_recency", "norm_recency"), ("mean_frequency", "norm_frequency"),
                 ("mean_monetary_abs", "norm_monetary_abs")]:
        lo, hi = F.min(m).over(w), F.max(m).over(w)
        prof = prof.withColumn(n, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(m) - lo) / (hi - lo)))
    prof = prof.withColumn(
        "risk_score",
        (F.col("norm_recency") + (F.lit(1.0) - F.col("norm_frequency"))
         + (F.lit(1.0) - F.col("norm_monetary_abs"))) / F.lit(3.0))
    rank = F.row_number().over(Window.orderBy(F.desc("risk_score"), F.asc(cluster_col)))
    return prof.withColumn("is_high_risk", rank == 1)


def segment_customers(clean: DataFrame, k: int = 3, seeds=range(42, 52)) -> DataFrame:
    """Cleaned RFM rows with ``cluster`` (0 = highest risk score) and ``is_high_risk``.

    ``clean`` should be a persisted or checkpointed table: it is scanned several times.
    """
    # Partitioned by key and sorted, the sums do not depend on the input's layout.
    parts = -(-clean.count() // PARTITION_CUSTOMERS) or 1
    points = cluster_features(clean).repartition(parts, "CustomerId").sortWithinPartitions("CustomerId").checkpoint()
    centres = fit_best_kmeans(points, k, seeds)
    distances = [sum((F.pow(F.col(c) - F.lit(float(v)), 2) for c, v in zip(CLUSTER_INPUTS, centre)), F.lit(0.0))
                 for centre in centres]
    nearest = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(distances)]))["i"]
    members = clean.join(points.select("CustomerId", nearest.alias("raw_cluster")), "CustomerId")
    prof = cluster_profile(members, "raw_cluster").collect()
    order = sorted(prof, key=lambda r: (-r["risk_score"], r["raw_cluster"]))
    relabel = F.create_map(*[x for i, r in enumerate(order)
                             for x in (F.lit(r["raw_cluster"]), F.lit(i))])
    high = F.lit(order[0]["raw_cluster"]) if order else F.lit(-1)
    return members.select(
        "CustomerId", "Recency", "Frequency", "Monetary", "Monetary_abs",
        relabel[F.col("raw_cluster")].cast("int").alias("cluster"),
        (F.col("raw_cluster") == high).cast("int").alias("is_high_risk"))
