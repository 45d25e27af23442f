"""Clustering of vectors around centroids, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the
smallest box around it.  The box's distances to the centroids leave the few
that can be nearest to any vector of the block, and only these are compared
with each vector.  Components are rounded to whole numbers, so all sums and
distances are exact and do not depend on the order of the work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import read_table, reliable

#: Parts of one that components are rounded down to.
SCALE = 64
#: Rounded components stay below this size, so that squared distances fit into 64 bits.
MOST = 2 ** 27
#: The curve runs through the dimensions in which the first centroids differ most.
CURVE_DIMS, CURVE_BITS = 8, 7
BLOCK_ROWS = 512


def rounded(values: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * values.astype(np.float64)).astype(np.int64)


def hilbert_rank(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose numbers have ``bits`` bits."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    rank = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            rank = rank << 1 | row >> level & 1
    return rank


def curve_places(start: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The function that gives vectors their places on a curve through the space of the first centroids."""
    dims = np.argsort(-start.var(axis=0), kind="stable")[:CURVE_DIMS]
    low, high = start[:, dims].min(axis=0), start[:, dims].max(axis=0) + 1
    cells = 1 << CURVE_BITS

    def places(vectors: np.ndarray) -> np.ndarray:
        return hilbert_rank(np.clip((vectors[:, dims] - low) * cells // (high - low), 0, cells - 1), CURVE_BITS)
    return places


def as_blocks(keys: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    """Neighbouring vectors in blocks, each with the corners of its box, in few bytes."""
    starts = range(0, len(vectors), BLOCK_ROWS)
    parts = [vectors[k:k + BLOCK_ROWS] for k in starts]
    low, high = ([edge(part, axis=0) for part in parts] for edge in (np.min, np.max))
    kinds = [np.promote_types(np.min_scalar_type(a.min()), np.promote_types(np.min_scalar_type(b.max()), np.int8))
             for a, b in zip(low, high)]
    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(pa.array([*starts, len(vectors)], pa.int32()), keys),
        pa.array([part.astype(kind).tobytes() for part, kind in zip(parts, kinds)]),
        pa.array([str(np.dtype(kind)) for kind in kinds]),
        *(pa.array([edge.tobytes() for edge in edges]) for edges in (low, high))], ["keys", "vectors", "kind", "low", "high"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box."""
    nearest = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, vectors, numbers of the nearest centroids and squared distances of each block."""
    dims = centroids.shape[1]
    for keys, data, kind, low, high in zip(*(batch[name] for name in ("keys", "vectors", "kind", "low", "high"))):
        vectors = np.frombuffer(data.as_buffer(), kind.as_py()).reshape(-1, dims).astype(np.int64)
        near = candidates(*(np.frombuffer(edge.as_buffer(), np.int64) for edge in (low, high)), centroids)
        distances = np.stack([((vectors - centroids[c]) ** 2).sum(axis=1) for c in near], axis=1)
        best = distances.argmin(axis=1)
        yield keys.values, vectors, near[best], distances[np.arange(len(best)), best]


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, summed distance and summed vectors of each cluster, added up on the executors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            for _, vectors, cluster, distance in assign(batch, centroids):
                for c in np.unique(cluster):
                    own = cluster == c
                    sums[c] += [own.sum(), distance[own].sum(), *vectors[own].sum(axis=0)]
        cluster, at = np.indices(sums.shape, np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (cluster.ravel(), at.ravel(), sums.ravel()))], ["cluster", "at", "value"])

    sums = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    found = blocks.mapInArrow(add_up, "cluster int, at int, value bigint").groupBy("cluster", "at").agg(F.sum("value").alias("value"))
    for row in found.collect():  # a number for each centroid and component
        sums[row["cluster"], row["at"]] = row["value"]
    return sums[:, 0], sums[:, 1], sums[:, 2:]


def usable(vector: Column, dims: int) -> Column:
    return (F.size(vector) == dims) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < MOST // SCALE, F.lit(False)))


def cluster_vectors(vectors: DataFrame, key: str, vector: str, dims: int, k: int = 16, rounds: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids, which move ``rounds`` times to their clusters' means.

    Returns ``key``, ``cluster``, the squared ``distance``, the distances'
    sums ``cluster_inertia`` and ``inertia`` and the centroid's digest
    ``centroid_sha256``.  Components are rounded down to parts of ``SCALE``.
    The first centroids are the vectors whose keys have the smallest hashes.
    Vectors of another length than ``dims``, with a null or non-finite
    component or with one too large for exact distances are left out, and if
    none is left, the result is empty.  Of two equally near centroids the
    smaller number counts; repeated rows fare alike, and fewer vectors than
    ``k`` give fewer clusters.  Other columns play no part.
    """
    own_type = vectors.schema[key].dataType.simpleString()
    result = (f"`{key}` {own_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
              "centroid_sha256 string")
    found = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    found = found.filter(usable(F.col("vector"), dims))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = found.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = rounded(np.array([row["vector"] for row in first]))
    places = curve_places(centroids)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = rounded(batch["vector"].flatten().to_numpy()).reshape(-1, dims)
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(places(whole)), pa.array([row.tobytes() for row in whole.astype(np.int32)], pa.binary())],
                ["key", "place", "vector"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.int32).reshape(-1, dims)
                yield as_blocks(batch["key"], whole.astype(np.int64))

    # The hash parts the many copies that one vector may have.
    coded = found.mapInArrow(code, f"key {own_type}, place bigint, vector binary")
    blocks = reliable(coded.repartitionByRange("place", F.xxhash64("key")).sortWithinPartitions("place").mapInArrow(
        store, f"keys array<{own_type}>, vectors binary, kind string, low binary, high binary"))
    for _ in range(rounds):
        sizes, _, sums = cluster_sums(blocks, centroids)
        centroids = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
    inertia = cluster_sums(blocks, centroids)[1]
    digests = pa.array([hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, cluster, distance in assign(batch, centroids):
                yield pa.RecordBatch.from_arrays([
                    keys, pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(inertia[cluster]),
                    pa.array(np.full(len(cluster), inertia.sum())), digests.take(pa.array(cluster))],
                    [key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(label, result)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings belong together, in 16 clusters?"""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
