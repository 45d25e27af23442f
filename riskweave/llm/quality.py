"""Quality rules: word statistics of every document and a robust outlier test.

A document fails the base rule if it is very short or mostly repeats itself.
The others are compared with their peers, the documents of the same language
and source: a minimum-covariance-determinant fit describes the dense core of
each peer group, and a document whose transformed statistics lie far from that
core by Mahalanobis distance is rejected.  The fewer documents a group has, the
more its estimates lean on those of its language, and a language's on those of
the whole corpus, so that a rare source full of junk is not its own measure.
All work is done by DataFrame expressions; only one small row of estimates for
each peer group is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.common import BLANKS, broadcast_up_to, let, read_table, reliable, row_key, text_or_empty, words

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Smallest deviation of each transformed statistic that counts as spread.  A peer group
#: in which most documents have, say, no symbol at all has no spread of its own there.
LEAST_SPREAD = {"word_length": 0.25, "symbols": 0.5, "dup_lines": 0.7, "repeats": 0.7}
FEATURES = tuple(LEAST_SPREAD)

FEW_REPEATS = 30
CORE_SHARE = 0.75
#: Shells of distance for each unit of log(1 + squared distance); one holds a few percent of a group.
SHELLS = 32
#: A group with so many documents counts half in its estimates; the rest comes from the wider group.
HALF_OWN = 200
#: Peer groups from the widest, all that pass the base rule, to the narrowest.
LEVELS = ("__all", "__lang", "__peers")
#: Squared distance; a normal vector of four parts exceeds it once in some ten million draws.
MAX_DISTANCE2 = 40.0
#: At most this many peer groups are broadcast; more are joined by a shuffle.
BROADCAST_GROUPS = 50_000


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that the text has at least twice."""
    def covered(at: Column) -> Column:
        # Each window adds the words that the one before it does not cover.
        return F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), i - F.get(at, k - 1))),
                           F.lit(0), lambda total, n: total + n)

    def repeated(placed: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        found = F.filter(placed, lambda w, k: same(w, F.get(placed, k + 1)) | same(w, F.get(placed, k - 1)))
        return let(F.sort_array(F.transform(found, lambda w: w["i"])), covered)

    def count(hashes: Column) -> Column:
        in_order = let(F.sort_array(hashes), lambda x: F.array_distinct(
            F.filter(x, lambda h, k: F.coalesce(h == F.get(x, k + 1), F.lit(False)))))
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        # Sorting places is the costly part: with few repeated windows, sort only theirs.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(in_order, lambda twice: let(F.sort_array(F.filter(placed, lambda w: (
                F.size(twice) > FEW_REPEATS) | F.array_contains(twice, w["h"]))), repeated)))

    windows = let(F.transform(tokens, lambda word: F.xxhash64(word)), lambda hashed: F.transform(
        F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashed, i + 1), F.get(hashed, i + 2))))
    return let(windows, count)


def text_statistics(body: Column) -> Column:
    """The five statistics of a whole text as one struct of longs."""
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    values = {
        "n_symbols": F.regexp_count(body, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    return let(words(body), lambda tokens: F.struct(*[c.cast("bigint").alias(name) for name, c in (
        values | {
            "n_words": F.size(tokens), "word_chars": F.length(F.array_join(tokens, "")),
            "n_repeat_words": _repeat_words(tokens)}).items()]))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the five statistics of the whole text to every row; a null text has no words.

    Input columns with the names of the statistics are replaced.
    """
    found = docs.withColumn("__found", text_statistics(text_or_empty(text)))
    return found.withColumns({name: F.col(f"__found.{name}") for name in STATISTICS}).drop("__found")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def transformed() -> dict[str, Column]:
    """The statistics as rates, on scales where ordinary text is roughly normal."""
    per_100_words = lambda name: F.log1p(100.0 * F.col(name) / F.greatest("n_words", F.lit(1)))
    return {
        "__word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "__symbols": per_100_words("n_symbols"),
        "__dup_lines": per_100_words("n_dup_lines"),
        "__repeats": per_100_words("n_repeat_words"),
    }


PAIRS = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[:i + 1]]
ESTIMATES = tuple([f"m_{a}" for a in FEATURES] + [f"c_{a}_{b}" for a, b in PAIRS])


def _with_distance(frame: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance ``distance2`` of each row to its group's core.

    The estimates in the row are used up: the covariance becomes its lower
    triangular factor, entry by entry, which then whitens the statistics.
    """
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[:i + 1]):
            rest = reduce(lambda x, k: x - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}"),
                          FEATURES[:j], F.col(f"c_{a}_{b}"))
            entry = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{b}_{b}")
            frame = frame.withColumn(f"l_{a}_{b}", entry)
        rest = reduce(lambda x, k: x - F.col(f"l_{a}_{k}") * F.col(f"__z_{k}"),
                      FEATURES[:i], F.col(f"__{a}") - F.col(f"m_{a}"))
        frame = frame.withColumn(f"__z_{a}", rest / F.col(f"l_{a}_{a}"))
    parts = [F.col(f"__z_{a}") * F.col(f"__z_{a}") for a in FEATURES]
    return frame.withColumn("distance2", reduce(lambda x, y: x + y, parts)).drop(
        *ESTIMATES, *[f"__z_{a}" for a in FEATURES], *[f"l_{a}_{b}" for a, b in PAIRS])


def settled(groups: DataFrame) -> DataFrame:
    """Store a table with one small row for each group, which needs no more than one partition."""
    return reliable(groups.coalesce(1))


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Medians and quartile spreads of the groups of every level, from which the fit sets out."""
    quartiles = rows.withColumn("__group", F.explode(F.array(*LEVELS))).groupBy("__group").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.percentile_approx(f"__{a}", [0.25, 0.5, 0.75], 200).alias(f"q_{a}") for a in FEATURES])
    spread = {a: F.greatest((F.get(f"q_{a}", F.lit(2)) - F.get(f"q_{a}", F.lit(0))) / 1.349,
                            F.lit(LEAST_SPREAD[a])) for a in FEATURES}
    return quartiles.select(
        "__group", "size", *[F.get(f"q_{a}", F.lit(1)).alias(f"m_{a}") for a in FEATURES],
        *[(spread[a] * spread[a] if a == b else F.lit(0.0)).alias(f"c_{a}_{b}") for a, b in PAIRS])


def _core_estimates(measured: DataFrame) -> DataFrame:
    """Size, mean, and covariance with a floor on each deviation, of each group's core.

    One pass adds up thin shells of equal distance; the core is made of the
    innermost shells that together hold ``CORE_SHARE`` of the group.
    """
    value = {a: F.col(f"__{a}") for a in FEATURES}
    shells = measured.groupBy("__group", F.floor(SHELLS * F.log1p("distance2")).alias("__shell")).agg(
        F.count(F.lit(1)).alias("size"), *[F.sum(value[a]).alias(f"m_{a}") for a in FEATURES],
        *[F.sum(value[a] * value[b]).alias(f"c_{a}_{b}") for a, b in PAIRS])
    group = Window.partitionBy("__group")
    inside = F.sum("size").over(group.orderBy("__shell")) - F.col("size")
    core = shells.withColumn("__core", inside < CORE_SHARE * F.sum("size").over(group)).filter("__core")
    sums = core.groupBy("__group").agg(*[F.sum(c).alias(c) for c in ("size", *ESTIMATES)])
    mean = {a: F.col(f"m_{a}") / F.col("size") for a in FEATURES}
    return sums.select(
        "__group", "size", *[mean[a].alias(f"m_{a}") for a in FEATURES],
        *[(F.col(f"c_{a}_{b}") / F.col("size") - mean[a] * mean[b]
           + F.lit(LEAST_SPREAD[a] ** 2 if a == b else 0.0)).alias(f"c_{a}_{b}") for a, b in PAIRS])


def fit_cores(rows: DataFrame, steps: int = 6) -> DataFrame:
    """Minimum-covariance-determinant estimates of each narrowest peer group.

    ``rows`` has the transformed statistics and, in the columns ``LEVELS``, the
    names of the groups, texts that differ from level to level.  Every step
    takes the three quarters of a group that are nearest to its current centre
    and fits mean and covariance to them anew, for all levels at once.  The
    estimates of the wider group are then mixed in as if ``HALF_OWN`` documents
    had brought them.
    """
    groups = settled(rows.select(*LEVELS).distinct())
    near = F.broadcast if groups.count() <= BROADCAST_GROUPS else lambda frame: frame

    def mixed(own: DataFrame) -> DataFrame:
        found = groups
        for level in LEVELS:
            found = found.join(near(own.select(
                F.col("__group").alias(level), F.struct("size", *ESTIMATES).alias(f"fit{level}"))), level)
        for wider, level in zip(LEVELS, LEVELS[1:]):
            fit, prior = F.col(f"fit{level}"), F.col(f"fit{wider}")
            share = fit["size"] / (fit["size"] + F.lit(CORE_SHARE * HALF_OWN))
            found = found.withColumn(f"fit{level}", F.struct(fit["size"].alias("size"), *[
                (share * fit[e] + (1 - share) * prior[e]).alias(e) for e in ESTIMATES]))
        return found

    own = settled(_first_estimates(rows))
    for _ in range(steps):
        fits = mixed(own).select("__peers", F.inline(F.array(*[F.struct(
            F.col(level).alias("__group"), *[F.col(f"fit{level}")[e].alias(e) for e in ESTIMATES])
            for level in LEVELS])))
        measured = _with_distance(rows.drop("__all", "__lang").join(near(fits), "__peers"))
        own = settled(_core_estimates(measured))
    return settled(mixed(own).select("__peers", *[F.col("fit__peers")[e].alias(e) for e in ESTIMATES]))


def judge_quality(measured: DataFrame, max_distance2: float = MAX_DISTANCE2) -> DataFrame:
    """Add ``base_failed``, ``distance2`` and the verdict ``kept`` to rows with statistics.

    ``measured`` comes from ``with_statistics``, best stored without the texts,
    as it is read several times, and has the columns ``lang`` and ``source``; a
    null in either counts as a value of its own.  Rows that fail the base rule
    are rejected and take no part in the fit; a group of nothing else has no
    estimates, and needs none.  Repeated rows are judged alike, and an empty
    table gives an empty result.  Input columns with the names of added ones
    are replaced.
    """
    judged = measured.withColumns({
        "base_failed": base_failed(), "__all": F.lit("all"), "__lang": F.concat(F.lit("lang"), F.to_json(F.struct("lang"))),
        "__peers": F.to_json(F.struct("lang", "source")), **transformed()})
    own = [f"__{a}" for a in FEATURES]
    estimates = fit_cores(judged.filter(~F.col("base_failed")).select(*LEVELS, *own))
    near = F.coalesce(F.col("distance2") <= max_distance2, F.lit(False))
    return _with_distance(judged.join(broadcast_up_to(estimates, BROADCAST_GROUPS), "__peers", "left")).withColumn(
        "kept", ~F.col("base_failed") & near).drop(*LEVELS, *own)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of a document table that pass the base rule and the outlier test."""
    keyed = docs.withColumn("__row", row_key(docs))
    measured = reliable(with_statistics(keyed).select("__row", "lang", "source", *STATISTICS))
    kept = judge_quality(measured).filter("kept").select("__row")
    return keyed.join(kept.hint("shuffle_hash"), "__row", "left_semi").drop("__row")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole text of every document: which ones are worth training on?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = reliable(with_statistics(docs).drop("text"))
    return judge_quality(measured).select("doc_id", *STATISTICS, "base_failed", "distance2", "kept")
