"""Audit of how far the sources of one language diverge in their choice of words.

Arrow compute functions split, encode and count the terms of each batch, and
only these partial counts are shuffled.  Merged, they form rows with one number
for each source, whose columns are compared shard by shard.  All arithmetic is
exact, on whole numbers: a term's share is counted in parts of a thousand
million, and the divergence of shares p from q is the sum of (p - q)^2 / q.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.common import read_table, reliable

#: What stands between terms: every ASCII character but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that a term has to occur in.
MIN_DOCUMENTS = 3
#: Most typical terms that are listed for each source.
TOP_TERMS = 200
SHARES = 1_000_000_000
#: Bytes of text that are split at once.
PORTION_BYTES = 6_000_000
#: Shares that are compared at once.
PORTION_SHARES = 2_000_000

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
RESULTS = "lang string, source string, part string, item string, value bigint"


def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term in each group; a null term stands for the group itself."""
    lang, source = (pc.fill_null(batch[name], "").dictionary_encode() for name in ("lang", "source"))
    wide = len(source.dictionary)
    group = pc.add(pc.multiply(lang.indices.cast("int64"), wide), source.indices.cast("int64"))

    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), SEPARATORS)
    terms, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.not_equal(terms, "")
    terms, rows = terms.filter(full).dictionary_encode(), rows.filter(full)
    in_docs = pa.table({"row": rows, "term": terms.indices}).group_by(
        ["row", "term"], use_threads=False).aggregate([([], "count_all")])
    counted = pa.table({"group": group.take(in_docs["row"].combine_chunks()), "term": in_docs["term"],
                        "n": in_docs["count_all"]}).group_by(
        ["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()

    present = pc.unique(group)
    none = pa.array(np.zeros(len(present), np.int64))
    join = lambda found, more: pa.concat_arrays([found.combine_chunks(), more])
    groups = join(counted["group"], present)
    return pa.RecordBatch.from_arrays([
        lang.dictionary.take(pc.divide(groups, wide)),
        source.dictionary.take(pc.subtract(groups, pc.multiply(pc.divide(groups, wide), wide))),
        pa.concat_arrays([terms.dictionary.take(counted["term"].combine_chunks()), pa.nulls(len(present), pa.string())]),
        join(counted["n_sum"], none), join(counted["n_count"], none)], ["lang", "source", "term", "n", "docs"])


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each batch, of which very long texts are taken in portions."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        portion = np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES
        starts = [*np.flatnonzero(np.diff(portion, prepend=-1)), len(portion)]
        for start, end in zip(starts, starts[1:]):
            yield count_terms(batch.slice(start, end - start))


def dense_counts(lists: pa.ListArray, sources: pa.Array) -> np.ndarray:
    """One row for each list of ``(source, n)``, with a column for each of the sources."""
    found = lists.flatten()
    table = np.zeros((len(lists), len(sources)), np.int64)
    table[pc.list_parent_indices(lists).to_numpy(), pc.index_in(found.field("source"), sources).to_numpy()] = found.field("n")
    return table


def smoothed_shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Each term's share among all kept terms, smoothed, by long division so that nothing overflows."""
    share, rest = 0, counts + 1
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // (total + terms), rest * 1000 % (total + terms)
    return share + 1


def compare_sources(langs: dict[str, tuple[list[str], list[int], int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that compares the columns of one shard of terms.

    It yields the terms that a source is fond of, and at last the divergence
    of every two sources over the shard.  ``langs`` has each language's
    sources, the occurrences of kept terms in each, and the number of these terms.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda lang, part, source, item, value: pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(value), pa.string()), source, pa.array([part] * len(value), pa.string()), item, pa.array(value)],
            ["lang", "source", "part", "item", "value"])
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch["lang"].dictionary_encode()
            for code, lang in enumerate(codes.dictionary.to_pylist()):
                sources, totals, terms = langs[lang]
                own, names = batch.filter(pc.equal(codes.indices, code)), pa.array(sources)
                total = sums.setdefault(lang, np.zeros((len(sources),) * 2, np.int64))
                step = max(1, PORTION_SHARES // len(sources))
                for part in (own.slice(k, step) for k in range(0, own.num_rows, step)):
                    counts = dense_counts(part["counts"], names)
                    p = smoothed_shares(counts, np.array(totals), terms)
                    q = smoothed_shares(counts.sum(axis=1, keepdims=True), sum(totals), terms)
                    for b, other in enumerate(p.T):
                        total[:, b] += ((p - other[:, None]) ** 2 // other[:, None]).sum(axis=0)
                    at, source = np.nonzero((counts > 0) & (p > q))
                    yield rows(lang, "term", names.take(pa.array(source)), part["term"].take(pa.array(at)),
                               ((p - q) ** 2 // q)[at, source])
        for lang, total in sums.items():
            names = pa.array(langs[lang][0])
            a, b = (names.take(pa.array(at.ravel())) for at in np.indices(total.shape))
            yield rows(lang, "pair", a, b, total.ravel())
    return compare


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the words of every two sources of a language, and list what each one is fond of.

    ``docs`` has ``text``, ``lang`` and ``source``, where null counts as empty.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    as ``pair`` the divergence of a source from each other one, as ``term`` its
    ``top_terms`` terms that exceed the whole language's share the most.  Terms
    count if they occur in ``min_documents`` documents of the language.  A
    source without terms still gives pairs, a language's only source none, and
    repeated rows count as often as they occur.  Other columns play no part.
    """
    # Shuffled by term once, the counts of a term's sources need no second shuffle to meet.
    counted = docs.select("lang", "source", "text").mapInArrow(partial_counts, COUNTS).repartition("lang", "term")
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = reliable(by_term.filter(F.col("term").isNull() | (F.col("docs") >= min_documents)).drop("docs"))

    totals = kept.select("lang", F.explode("counts").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.n").alias("n"))
    terms = kept.groupBy("lang").agg(F.count("term").alias("terms"))
    groups = reliable(totals.join(terms, "lang"))
    langs: dict[str, tuple[list[str], list[int], int]] = {}
    for row in groups.toLocalIterator():  # far fewer than the pairs of sources, which each task holds
        sources, counts, _ = langs.setdefault(row["lang"], ([], [], row["terms"]))
        sources.append(row["source"])
        counts.append(row["n"])

    found = reliable(kept.filter("term is not null").mapInArrow(compare_sources(langs), RESULTS))
    sums = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    # Languages without any kept term have pairs too.
    others = groups.groupBy("lang").agg(F.collect_list("source").alias("others"))
    pairs = groups.join(others, "lang").select("lang", "source", F.lit("pair").alias("part"), F.explode("others").alias("item"))
    pairs = pairs.filter("source != item").join(sums, ["lang", "source", "part", "item"], "left").fillna(0, ["value"])

    ranked = lambda frame: frame.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked(pairs).union(ranked(found.filter("part = 'term'")).filter(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of the corpus use other words than the rest of their language, and which words?"""
    return audit_sources(read_table(spark, data_dir, "documents"))
