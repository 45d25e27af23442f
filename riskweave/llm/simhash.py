"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

Every text gets a 64-bit fingerprint.  Two fingerprints that differ in few bits
agree wholly in at least one of a few masks of the word, so the index has one
branch for each mask and shared pattern under it; a branch with many members is
split again by the masks of its remaining bits.  In a branch the fingerprints
stand in Gray order, where neighbours differ little.  Runs of neighbours form
nodes that store the bits all members share, and a search leaves out a whole
node once the differences in those bits alone exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import read_table, reliable
from riskweave.llm.components import components

BITS = 64
SEED = 42
#: Shingles that are counted at once, which bounds memory for very long texts.
CHUNK = 200_000
#: Members of a node at the lowest level of the index.
NODE = 64
#: A branch with more members is split by further masks.
BRANCH_ROWS = 20_000


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text over its word shingles, repeats included; 0 without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    size = min(shingle_words, len(found))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(found) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + CHUNK], ends[at:at + CHUNK])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Add the fingerprint of each row's whole text as the long column ``fingerprint``."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")
    return docs.withColumn("fingerprint", of(F.col(text)))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _branches(max_bits: int) -> list[tuple[int, int]]:
    """Cut the word into one more block than bits may differ: (first bit, bits) of each."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _block(first: int, bits: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << bits) - 1))


def _split(members: DataFrame, max_bits: int) -> DataFrame:
    """Split every branch of more than BRANCH_ROWS members by a second mask.

    Two members within the limit also agree in a block of every other cut of
    the word, here the same cut turned by half a block, so none is lost.
    """
    sizes = members.groupBy("branch").agg(F.count(F.lit(1)).alias("n"))
    large = sizes.filter(F.col("n") > BRANCH_ROWS).select("branch", F.lit(True).alias("large"))
    half = BITS // (max_bits + 1) // 2
    turned = F.shiftleft("fingerprint", half).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - half))
    keys = F.array(*[F.xxhash64(F.col("branch"), F.lit(i), F.shiftrightunsigned(turned, a).bitwiseAND(
        F.lit((1 << n) - 1))) for i, (a, n) in enumerate(_branches(max_bits))])
    marked = members.join(large, "branch", "left")
    return marked.select(F.explode(F.when(F.col("large"), keys).otherwise(F.array("branch"))).alias("branch"),
                         "fingerprint")


def link_branch(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members of a branch that lie within ``max_bits`` of each other.

    Pairs that earlier links already connect are left out, so there are fewer
    links than members, however many pairs are close.
    """
    values = values[np.argsort(gray_rank(values), kind="stable")]
    n, parent = len(values), np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []

    def join(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((int(values[i]), int(values[j])))

    starts = np.arange(0, n, NODE)
    ones, zeros = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
    shared = ~(ones ^ zeros)  # the bits in which all members of a node agree
    for k, at in enumerate(starts):
        block = values[at:at + NODE]
        near = np.flatnonzero(np.bitwise_count((ones[k:] ^ ones[k]) & shared[k:] & shared[k]) <= max_bits) + k
        for other in near:
            to = starts[other]
            close = np.bitwise_count(block[:, None] ^ values[to:to + NODE][None, :]) <= max_bits
            if other == k and close.sum() == len(block):
                continue
            if close.any():
                here = np.array([root(i) for i in range(at, at + len(block))])
                there = np.array([root(i) for i in range(to, to + close.shape[1])])
                for i, j in zip(*np.nonzero(close & (here[:, None] != there[None, :]))):
                    join(int(at + i), int(to + j))
    return links


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    keys = F.array(*[F.xxhash64(F.lit(i), _block(a, n)) for i, (a, n) in enumerate(_branches(max_bits))])
    members = _split(prints.select("fingerprint", F.explode(keys).alias("branch")), max_bits)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(branch: np.ndarray) -> list[tuple[int, int]]:
            return link_branch(branch, max_bits) if len(branch) > 1 else []
        held, key = [], None
        for frame in batches:
            if not len(frame):
                continue
            branch, values = frame["branch"].to_numpy(), frame["fingerprint"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(branch)) + 1
            links = []
            for name, part in zip(branch[np.concatenate(([0], cuts))], np.split(values, cuts)):
                if name != key:
                    if held:
                        links += found(np.concatenate(held))
                    held, key = [], name
                held.append(part)
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
        if held:
            yield pd.DataFrame(np.array(found(np.concatenate(held)), np.uint64).reshape(-1, 2).view(np.int64),
                               columns=["a", "b"])

    ordered = members.repartition("branch").sortWithinPartitions("branch", "fingerprint")
    return ordered.mapInPandas(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row: which documents say nearly the same?

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a component is named by its smallest key.  Null, empty and blank
    texts have fingerprint 0 and are linked like any other.  Repeated rows give
    repeated results; a row with a null key is not the name of a component
    unless all its members lack one.  Other columns play no part.
    """
    prints = reliable(fingerprints(docs.select(key, text), text, shingle_words).select(key, "fingerprint"))
    first = reliable(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    group = components(close_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    # Components are found between fingerprints; each is then named by its smallest key.
    named = reliable(first.join(group, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, all columns.

    Rows without a ``doc_id`` cannot be told apart by it and stay.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    others = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
