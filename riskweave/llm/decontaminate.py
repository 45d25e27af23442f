"""Benchmark decontamination by suffix arrays over the training documents.

Each batch of documents is a shard with a suffix array of its own: the starting
points of all word sequences in it, in lexicographic order.  Every suffix of a
benchmark item is then found by binary search, with all the places where it
occurs verbatim.  Shards are independent, so documents are read once and never
shuffled; the benchmark travels to them in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import portions, read_table

#: A word is a run of lower-case ASCII letters, digits and characters outside ASCII; this
#: table lower-cases bytes and turns all others into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WINDOW = 10
#: Words of benchmark text that are sent to the executors at once.
BLOCK_WORDS = 5_000_000
#: Characters of training text under one suffix array.
SHARD_CHARS = 5_000_000
#: Bytes that stand for a word in the order of suffixes, each from 1 to 255.
CODE_BYTES = 4

FOUND = "struct<hits:array<struct<start:bigint,end:bigint>>,items:array<string>,n_words:bigint>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class BenchmarkBlock:
    """The distinct windows of some benchmark items, coded for the search."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.window = window
        found: dict[bytes, dict[str, None]] = {}
        for item, tokens in items:
            code = encode([self.vocabulary.setdefault(t, len(self.vocabulary) + 1) for t in tokens])
            size = min(window, len(tokens))
            for at in range(len(tokens) - size + 1):
                found.setdefault(code[at * CODE_BYTES:(at + size) * CODE_BYTES], {})[item] = None
        self.windows = sorted(found)
        self.items = [list(found[w]) for w in self.windows]
        self.shortest = min((len(w) for w in self.windows), default=0) // CODE_BYTES


def encode(ids: list[int] | np.ndarray) -> bytes:
    """Fixed-width codes without zero bytes, in the order of the ids."""
    left, digits = np.asarray(ids, dtype=np.int64), []
    for _ in range(CODE_BYTES):
        digits.append(left % 255 + 1)
        left = left // 255
    return np.stack(digits[::-1], axis=-1).astype(np.uint8).tobytes()


def search_shard(ids: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ids`` where a benchmark window starts, and the number of that window.

    ``ids`` holds the words of the shard's documents as benchmark word ids; 0
    is a word that the benchmark lacks, and also ends every document.
    """
    # A suffix whose first words are foreign to the benchmark matches nothing.
    gaps = np.flatnonzero(np.concatenate((ids, [0])) == 0)
    reach = gaps[np.searchsorted(gaps, np.arange(len(ids)))] - np.arange(len(ids))
    places = np.flatnonzero(reach >= max(block.shortest, 1))
    width = block.window * CODE_BYTES
    raw = np.frombuffer(encode(np.concatenate((ids, np.zeros(block.window, ids.dtype)))), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view(raw, width)[::CODE_BYTES]
    suffixes = np.ascontiguousarray(view[places]).view(f"S{width}").ravel()
    order = np.argsort(suffixes, kind="stable")
    suffixes, places = suffixes[order], places[order]
    low = np.searchsorted(suffixes, np.array(block.windows, f"S{width}"), "left")
    # No code has a zero byte and none reaches above 255, so this bounds all that start alike.
    high = np.searchsorted(suffixes, np.array([w + b"\xff" * (width - len(w)) for w in block.windows], f"S{width}"), "right")
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return places[low[which] + offset], which


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Disjoint spans that cover the same words as the given ones."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate(([True], starts[1:] > ends[:-1]))
    last = np.concatenate((first[1:], [True]))
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[first], ends[last])]


def annotate(texts: list[str | None], block: BenchmarkBlock) -> list[tuple[list[dict[str, int]], list[str], int]]:
    """For each text of a shard: spans of words found in the benchmark, items found, words."""
    ids, bounds = [], [0]
    for text in texts:
        ids += map(block.vocabulary.get, split_words(text))
        ids.append(None)
        bounds.append(len(ids))
    coded = np.array([i or 0 for i in ids], np.int64)
    places, which = search_shard(coded, block)
    order = np.argsort(places, kind="stable")
    places, which = places[order], which[order]
    lengths = np.array([len(w) // CODE_BYTES for w in block.windows] or [0])
    cuts, found = np.searchsorted(places, bounds), []
    for k in range(len(texts)):
        at, to = cuts[k], cuts[k + 1]
        if at == to:
            found.append(([], [], bounds[k + 1] - bounds[k] - 1))
            continue
        own, kinds = places[at:to] - bounds[k], which[at:to]
        items = {item for w in np.unique(kinds) for item in block.items[w]}
        found.append((merge_spans(own, own + lengths[kinds]), sorted(items), bounds[k + 1] - bounds[k] - 1))
    return found


def join_found(found: tuple, hits: list, items: list) -> tuple:
    """What a text shares with one block of the benchmark, and with those before it."""
    spans = [*found[0], *hits]
    starts, ends = (np.array([s[k] for s in spans], np.int64) for k in ("start", "end"))
    return merge_spans(starts, ends) if spans else [], sorted({*found[1], *items}), found[2]


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[BenchmarkBlock]:
    """The benchmark's items in blocks that fit into memory; one empty block if there are none."""
    held, size, blocks = [], 0, 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if tokens := split_words(text):
            held.append((item or "", tokens))
            size += len(tokens)
        if size >= BLOCK_WORDS:
            yield BenchmarkBlock(held, window)
            held, size, blocks = [], 0, blocks + 1
    if held or not blocks:
        yield BenchmarkBlock(held, window)


def search_for(block: Broadcast) -> Callable[[pd.Series, pd.DataFrame], pd.DataFrame]:
    """The batch function that adds one block of the benchmark to what earlier ones found."""
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        found = [x for shard in portions(texts, SHARD_CHARS) for x in annotate(shard, block.value)]
        if before["hits"].notna().any():
            found = [join_found(*x) for x in zip(found, before["hits"], before["items"])]
        return pd.DataFrame(found, columns=["hits", "items", "n_words"])
    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add what each row's whole text shares with the benchmark, word for word.

    ``benchmark_found`` has ``hits``, the disjoint spans of words that lie in a
    benchmark window, ``items``, the ids of items with such a window, and
    ``n_words``.  A window is ``window`` consecutive words of an item; a
    shorter item is one window.  Null and empty texts have no words and match
    nothing, as does an item without words.  Repeated rows give repeated
    results, and other columns pass through.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("benchmark_found", F.lit(None).cast(FOUND))
    for block in benchmark_blocks(benchmark, window):
        search = F.pandas_udf(search_for(spark.sparkContext.broadcast(block)), FOUND)
        docs = docs.withColumn("benchmark_found", search(F.col(text), F.col("benchmark_found")))
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, in their own columns."""
    found = find_benchmark(docs, benchmark)
    return found.filter(F.size("benchmark_found.hits") == 0).select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "benchmark_found.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
