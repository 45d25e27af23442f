"""Packing of tokenised documents into training sequences by best fit in a hierarchy.

Every task packs the documents it reads: longest first, each piece into the
sequence with the least room that still holds it.  Sequences that are nearly
full are final.  The few others become items themselves and are packed again by
best fit with those of other tasks, in fewer and larger groups each time, as in
a tree, until one group is left or a group would outgrow a task.  Only ids and
lengths move between tasks, never texts or tokens.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import portions, read_table, reliable

CAPACITY = 4096
END_OF_TEXT = 1
#: A sequence with at most this share of its places free is final.
NEARLY_FULL = 1 / 512
#: Groups of underfull sequences that are merged into one at each level of the tree.
FAN_IN = 16
#: Underfull sequences that one task packs at most.
GROUP_ROWS = 500_000
#: Distinct words whose ids a task remembers.
CACHED_WORDS = 700_000
#: Characters of text that are tokenised at once.
PORTION_CHARS = 2_000_000


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins words across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for some in portions(texts, PORTION_CHARS):
            # The tokenizer ignores case.
            split = [(text or "").encode("utf-8", "replace").lower().split() for text in some]
            self.learn({word for found in split for word in found if word not in self.known})
            for found in split:
                yield b"".join(map(self.known.__getitem__, found))
            if len(self.known) > CACHED_WORDS:
                self.known = {}

    def learn(self, new: set[bytes]) -> None:
        """Remember the ids of new words; a full stop or comma after a letter is a token of its own."""
        ended = {word for word in new if word[-1:] in (b".", b",") and word[-2:-1].isalpha()}
        plain = list({b".", b",", *(new - ended), *(word[:-1] for word in ended)} - self.known.keys())
        codes = self.tokenizer.encode_batch_fast([w.decode() for w in plain], add_special_tokens=False)
        self.known.update((word, np.array(code.ids, "<u4").tobytes()) for word, code in zip(plain, codes))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in ended)


@lru_cache(1)
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps the words it knows from one task to the next."""
    return WordTokenizer(path)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, packed longest first into the fullest bin with room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room: list[int] = []  # the distinct free sizes of open bins, in order
    open_bins: dict[int, list[int]] = {}
    count = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                room.pop(at)
        else:
            free, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - free
        if left := free - size:
            if not open_bins.setdefault(left, []):
                insort(room, left)
            open_bins[left].append(chosen)
    return bins, offsets


def cut_pieces(tokens: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32 of its ids)`` of a document's pieces."""
    whole = memoryview(tokens)
    return [(k, at // 4, len(part) // 4, zlib.crc32(part)) for k, at in enumerate(
        range(0, len(whole), 4 * capacity)) if (part := whole[at:at + 4 * capacity])]


def pack(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Place the tokens of every document, closed by an end-of-text id, in sequences.

    Returns a row for each piece: the document's ``key``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents
    of more than ``capacity`` tokens are cut.  A null or blank text is the
    end-of-text id alone; repeated rows are packed as often as they occur, and
    no rows give no sequences.  Other columns play no part.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    kind = docs.schema[key].dataType.simpleString()

    def first_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, keys, pieces = tokenizer_at(tokenizer_path), [], []
        for frame in batches:
            for name, tokens in zip(frame["key"], tokenizer.ids(frame["text"])):
                for piece in cut_pieces(tokens + end, capacity):
                    keys.append(name)
                    pieces.append(piece)
        if pieces:
            found = pd.DataFrame(pieces, columns=["piece", "start", "length", "ids_crc32"])
            found.insert(0, "key", pd.Series(keys, dtype=object))
            found["bin"], found["offset"] = best_fit(found["length"].to_numpy(), capacity)
            yield found

    placed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        first_level, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, bin bigint, offset bigint")
    # A sequence's id has the task in its upper and the sequence in its lower half.
    placed = reliable(placed.withColumn("sequence_id", F.shiftleft(
        F.spark_partition_id().cast("bigint"), 32) + F.col("bin")).drop("bin"))

    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("size"))
    underfull = reliable(filled.filter(F.col("size") < capacity * (1 - NEARLY_FULL)))
    moves = merge_underfull(underfull, placed.rdd.getNumPartitions(), capacity)
    return placed.join(moves, "sequence_id", "left").select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def merge_underfull(underfull: DataFrame, groups: int, capacity: int) -> DataFrame:
    """``(sequence_id, into, shift)``: where the underfull sequences end up, level by level."""
    def again(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("into", ignore_index=True)
        sizes = frame["size"].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        names = frame["into"].to_numpy()
        first = np.zeros(bins.max() + 1, np.int64)
        first[bins[::-1]] = names[::-1]
        return pd.DataFrame({"old": names, "new": first[bins], "shift_by": offsets})

    moves = underfull.select("sequence_id", F.col("sequence_id").alias("into"), F.lit(0).cast("bigint").alias("shift"), "size")
    least = underfull.count() // GROUP_ROWS + 1
    while True:
        groups = max(least, -(-groups // FAN_IN))
        # Sequences that were merged stand as one item of their common size.
        items = moves.groupBy("into").agg(F.sum("size").alias("size"))
        level = items.groupBy(F.pmod(F.xxhash64(F.lit(groups), F.shiftright("into", 32)), F.lit(groups)).alias("group")).applyInPandas(
            lambda frame: again(frame[["into", "size"]]), "old bigint, new bigint, shift_by bigint")
        moves = reliable(moves.join(level, F.col("into") == F.col("old")).select(
            "sequence_id", F.col("new").alias("into"), (F.col("shift") + F.col("shift_by")).alias("shift"), "size"))
        if groups <= least:
            return moves.drop("size")


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole text of every document into sequences of 4,096 tokens."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer())
