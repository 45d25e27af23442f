"""Removal of passages that repeat across documents, by sliding sentence spans.

A few consecutive sentences form a span, from every sentence on.  Spans are
hashed and joined over all documents; of each repeated span the first
occurrence stays, and the sentences that any later one covers are removed.
Only hashes and positions are shuffled to find them, and the rows of very
frequent spans are dealt over many tasks.
"""

from __future__ import annotations

import re
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.common import read_table

#: Sentences with the space that follows them.
SENTENCE = re.compile(r"[^.!?\n]*+(?:[.!?\n]++\s*+|\Z)")
STOP = re.compile(r"[.!?\n]")
#: Words with the space around them.
WORD = re.compile(r"\s*+\S++\s*+")
#: A longer sentence is cut into parts of at most so many words, which count as sentences.
#: With eight, any 50 words that two texts share have a whole span in common.
PART_WORDS = 8
SPAN_SENTENCES = 3
#: Spans run on until they have so many words: three tiny sentences say nothing.
SPAN_WORDS = 20
#: One in so many documents is looked at beforehand, to learn which spans are very frequent.
GLANCE = 64
#: A span is frequent if these documents have it so many times.  This decides only where the work
#: is done, as does the largest number of such spans.
FREQUENT, MOST_FREQUENT = 30, 2_000
#: Tasks among which the rows of one frequent span are dealt.
SALTS = 64


def split_parts(sentence: str) -> list[str]:
    """Parts of a long sentence, cut where the words themselves decide.

    Of any ``PART_WORDS`` neighbouring gaps, the one whose two words have the
    least hash is a cut.  So all copies of a passage are cut at the same words,
    whatever stands before them.
    """
    words = WORD.findall(sentence)
    if len(words) <= PART_WORDS:
        return [sentence]
    hashes = [xxhash.xxh64_intdigest(f"{a} {b}".encode("utf-8", "surrogatepass"))
              for a, b in pairwise(sentence.lower().split())]
    cuts, least = [0], -1
    for last in range(PART_WORDS - 1, len(hashes)):
        if least <= last - PART_WORDS:
            least = min(range(last, last - PART_WORDS, -1), key=hashes.__getitem__)
        elif hashes[last] <= hashes[least]:
            least = last
        if cuts[-1] != least + 1:
            cuts.append(least + 1)
    return ["".join(words[start:end]) for start, end in pairwise([*cuts, len(words)])]


def split_sentences(text: str) -> list[str]:
    """Sentences and parts of long ones; joined, they give the text again."""
    found = []
    for sentence in SENTENCE.findall(text):
        if len(sentence) > 2 * PART_WORDS:
            found += split_parts(sentence)
        elif sentence:
            found.append(sentence)
    return found


def span_bounds(parts: list[str], sizes: list[int]) -> list[tuple[int, int]]:
    """Start and end of each span in ``parts``, whose numbers of words are ``sizes``.

    There is the shortest full span from each sentence on, and, where none of
    these ends with a whole sentence, the shortest one that does.
    """
    full = lambda start, end, size: size >= SPAN_WORDS and end - start >= SPAN_SENTENCES
    ends, closing, start, size = [], [], 0, 0
    for end, own in enumerate(sizes, 1):
        size += own
        while full(start, end, size):
            ends.append(end)
            size -= sizes[start]
            start += 1
        if start and ends[-1] < end and (end == len(parts) or STOP.search(parts[end - 1])):
            closing.append((start - 1, end))
    return [*enumerate(ends), *closing]


def hash_spans(text: str | None) -> list[int]:
    """Hash of each span of a text."""
    parts = split_sentences(text or "")
    plain = [s.lower().split() for s in parts]
    joined = [" ".join(s).encode("utf-8", "surrogatepass") for s in plain]
    return [xxhash.xxh64_intdigest(b" ".join(joined[start:end])) - (1 << 63)
            for start, end in span_bounds(parts, [len(s) for s in plain])]


def drop_sentences(text: str, places: list[int]) -> str:
    """The text without the sentences under the spans whose numbers are ``places``."""
    parts = split_sentences(text)
    spans = span_bounds(parts, [len(s.split()) for s in parts])
    covered = {i for at in places for i in range(*spans[at])}
    return "".join(s for i, s in enumerate(parts) if i not in covered)


def span_column(texts: pd.Series) -> pd.Series:
    return pd.Series([hash_spans(t) for t in texts], dtype=object)


def cut_column(texts: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([t if p is None else drop_sentences(t, p) for t, p in zip(texts, places)], dtype=object)


def frequent_spans(docs: DataFrame, key: str, hashes: Column) -> list[int]:
    """Hashes of the most frequent spans, by a glance at a few documents."""
    some = docs.filter(F.pmod(F.xxhash64(F.lit("glance"), key), F.lit(GLANCE)) == 0)
    counted = some.select(F.explode(hashes).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    top = counted.filter(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "hash").limit(MOST_FREQUENT)
    return [row["hash"] for row in top.collect()]


def later_places(spans: DataFrame, frequent: list[int]) -> DataFrame:
    """Rows of ``spans`` (``hash``, ``key``, ``text_hash``, ``at``) that aren't the first with their hash."""
    place = ["key", "text_hash", "at"]
    is_later = lambda *group: F.struct(*place) != F.first(F.struct(*place)).over(Window.partitionBy(*group).orderBy(*place))
    if not frequent:
        return spans.withColumn("later", is_later("hash")).filter("later").select(*place)
    salt = F.when(F.col("hash").isin(frequent), F.pmod(F.xxhash64("key", "at"), F.lit(SALTS))).otherwise(-1)
    dealt = spans.withColumn("salt", salt).withColumn("later", is_later("hash", "salt"))
    # The first rows of each salt are few, and only one of them is the first of all.
    first = dealt.filter(F.when(F.col("later"), -1).otherwise(F.col("salt")) >= 0).drop("later")
    return dealt.filter("later").select(*place).union(
        first.withColumn("later", is_later("hash")).filter("later").select(*place))


def remove_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages out of ``text`` and add ``n_removed``, the repeated spans of each row.

    The first occurrence is that with the smallest key and place; repeats
    inside one text count too.  Null texts stay null, and a text that holds
    nothing else becomes empty.  Rows that agree in key and text are one
    document and fare alike.  All other columns stay.
    """
    spans_of = F.pandas_udf(span_column, "array<bigint>")
    without = F.pandas_udf(cut_column, "string")
    docs = docs.withColumn("__text_hash", F.xxhash64(text))
    spans = docs.select(F.col(key).alias("key"), F.col("__text_hash").alias("text_hash"), spans_of(text).alias("hashes"))
    # An inner explode would be preceded by a test for empty arrays, which hashes every text once more.
    spans = spans.select("key", "text_hash", F.posexplode_outer("hashes").alias("at", "hash")).filter("hash is not null")
    later = later_places(spans, frequent_spans(docs, key, spans_of(text)))
    # A document's own spans are few against its text, so they may meet in one row.
    cuts = later.groupBy(F.col("key").alias("__cut_key"), F.col("text_hash").alias("__cut_hash")).agg(
        F.collect_set("at").alias("__cuts"))
    same = F.col(key).eqNullSafe(F.col("__cut_key")) & (F.col("__text_hash") == F.col("__cut_hash"))
    found = docs.join(cuts.hint("shuffle_hash"), same, "left")
    return found.withColumns({
        text: without(F.col(text), F.col("__cuts")),
        "n_removed": F.coalesce(F.size("__cuts"), F.lit(0)).cast("bigint"),
    }).drop("__text_hash", "__cut_key", "__cut_hash", "__cuts")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
