"""Byte-level BPE: texts to token ids by the tiktoken library, and ids back to bytes.

Token ids come from a local file of ranks.  Long texts are encoded in parts,
cut only where the split pattern ends a match whatever stands around it, so the
ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the pattern goes on from another character to white space.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n])")
#: A text is encoded in parts of about so many characters.
PART_CHARS = 200_000


@lru_cache(4)
def encoding_at(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, which the process keeps from one task to the next."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, chars: int = PART_CHARS) -> Iterator[str]:
    """Parts of a text, of ``chars`` characters and what follows up to the next safe cut."""
    start = 0
    while len(text) - start > chars and (cut := SAFE_CUT.search(text, start + chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def with_tokens(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of the whole ``text`` as the array ``ids``, which replaces a column of that name.

    Strings that look like special tokens are ordinary text.  A null text is
    encoded like an empty one, to no ids.  Each row stands for itself, so
    repeated rows stay; ``rank_file`` has to be readable on every executor.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding, found, ends = encoding_at(rank_file), [np.zeros(0, np.int32)], [0]
        for value in texts:
            parts = [np.array(encoding.encode_ordinary(part), np.int32) for part in safe_parts(value.as_py() or "")]
            found += parts
            ends.append(ends[-1] + sum(map(len, parts)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    return docs.withColumn(ids, encode(F.col(text)))


def with_bytes(tokens: DataFrame, rank_file: str, ids: str = "ids", raw: str = "raw") -> DataFrame:
    """Add the bytes that the array ``ids`` stands for as ``raw``; null for null.

    Bytes are not made into text, since a cut between tokens may split a
    character.  An id that the ranks do not know is an error.
    """
    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        encoding = encoding_at(rank_file)
        return pa.array([encoding.decode_bytes(found.values.to_numpy().tolist()) if found.is_valid else None
                         for found in arrays], pa.binary())

    return tokens.withColumn(raw, decode(F.col(ids)))


def default_ranks() -> str:
    """The English rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens has each document, and do its ids give back its very bytes?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_bytes(with_tokens(docs, default_ranks()).drop("text"), default_ranks())
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("raw", 256).alias("decoded_sha256"))
