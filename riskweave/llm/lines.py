"""Removal of boilerplate lines by a tree of line templates.

Lines are parsed as log messages are: fields that vary (numbers, addresses) are
masked, and a line falls into the leaf for its number of tokens and its leading
tokens.  Inside a leaf, a token that many documents have in the same place is
part of a template, and all others are variable.  A template that recurs in
many documents is boilerplate, and all its lines are dropped.  The work is done
by DataFrame expressions; of most lines, only hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import BLANKS, broadcast_up_to, let, read_table, reliable

#: Tokens at the start of a line that lead to its leaf.
LEADING = 3
#: Documents with different texts in which a template recurs.
MIN_DOCUMENTS = 10
#: Least share of a template's places that are not variable.
FIXED = 0.8
#: A document is the copy of others if no more than this share of its text would be left.
LEAST_LEFT = 0.2
#: At most this many leaves or lines are broadcast; more are joined by a shuffle.
BROADCAST_HASHES = 100_000


def masked(line: Column) -> Column:
    """The line without outer blanks, and with ``*`` for each token that has a digit or an @."""
    line = F.btrim(line, F.lit(BLANKS))
    return F.when(F.rlike(line, F.lit("[0-9@]")), F.regexp_replace(line, r"[^\s]*[0-9@][^\s]*", "*")).otherwise(line)


def leaf(line: Column) -> Column:
    """Hash of a masked line's place in the tree: token count and leading tokens."""
    return F.xxhash64(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))),
                      F.substring_index(line, " ", LEADING))


def parse_lines(text: Column) -> Column:
    """``(leaf, line)`` of each line of a text, as hashes; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda raw: let(masked(raw), lambda line: F.when(
        line != "", F.struct(leaf(line).alias("leaf"), F.xxhash64(line).alias("line")))))


def recurs() -> Column:
    """Whether a group of lines stands in enough documents, or holds a line that does so alone."""
    return (F.count_distinct("document") >= MIN_DOCUMENTS) | F.bool_or("known")


def variant_lines(docs: DataFrame, text: str, counted: DataFrame, recurring: DataFrame) -> DataFrame:
    """Hashes of the lines that belong to a recurring template, though they may be rare themselves."""
    leaves = counted.groupBy("leaf").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
    leaves = reliable(leaves.filter((F.col("n") >= MIN_DOCUMENTS) & (F.col("kinds") > 1)).select("leaf"))
    lines = docs.select(F.col("__key.h").alias("document"), F.explode(F.transform(F.split(text, "\n"), masked)).alias("masked"))
    lines = lines.filter(F.col("masked") != "").withColumn("leaf", leaf(F.col("masked")))
    lines = lines.join(broadcast_up_to(leaves, BROADCAST_HASHES), "leaf", "left_semi").withColumn("line", F.xxhash64("masked"))
    # A line that recurs by itself needs no documents to prove it.
    lines = lines.join(recurring.withColumn("known", F.lit(True)), "line", "left").withColumns({
        "known": F.coalesce("known", F.lit(False)), "document": F.when(F.col("known").isNull(), F.col("document"))})
    lines = reliable(lines.distinct())

    tokens = lines.select("leaf", "line", "document", "known", F.posexplode(F.split("masked", " ")).alias("at", "token"))
    fixed = tokens.groupBy("leaf", "at", "token").agg(recurs().alias("fixed")).filter("fixed")
    places = tokens.select("leaf", "line", "at", "token").distinct().join(fixed, ["leaf", "at", "token"], "left")
    templates = places.groupBy("leaf", "line").agg(
        F.count("fixed").alias("n_fixed"), F.count(F.lit(1)).alias("places"),
        F.xxhash64(F.array_sort(F.collect_list(F.when(F.col("fixed"), F.struct("at", "token"))))).alias("template"))
    templates = templates.filter(F.col("n_fixed") >= FIXED * F.col("places")).select("leaf", "line", "template")
    members = lines.select("leaf", "line", "document", "known").join(reliable(templates), ["leaf", "line"])
    found = members.groupBy("leaf", "template").agg(recurs().alias("recurs")).filter("recurs")
    return members.join(found, ["leaf", "template"], "left_semi").select("line")


def drop_template_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines of recurring templates from ``text`` and add ``n_dropped``, how many.

    Documents with equal texts count as one, and so do all lines of a document.
    A document that would lose nearly all of its text is a copy of others
    rather than a bearer of boilerplate, and stays whole.  Null texts stay
    null, and blank lines stay.  Rows that agree in key and text fare alike.
    All other columns stay.
    """
    docs = docs.withColumn("__key", F.struct(F.col(key).alias("k"), F.xxhash64(text).alias("h")))
    parsed = reliable(docs.select("__key", parse_lines(F.col(text)).alias("lines")))
    lines = parsed.select(F.col("__key.h").alias("document"), F.explode(F.array_distinct("lines")).alias("x"))
    counted = lines.filter("x is not null").select("x.leaf", "x.line", "document").distinct()
    counted = reliable(counted.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n")))
    recurring = reliable(counted.filter(F.col("n") >= MIN_DOCUMENTS).select("line").distinct())
    recurring = broadcast_up_to(recurring, BROADCAST_HASHES)
    dropped = reliable(recurring.union(variant_lines(docs, text, counted, recurring)).distinct())

    placed = parsed.select("__key", F.posexplode("lines").alias("at", "x")).select("__key", "at", "x.line")
    marks = placed.join(broadcast_up_to(dropped, BROADCAST_HASHES), "line").groupBy("__key").agg(
        F.collect_set("at").alias("__drop"))
    found = docs.drop("n_dropped").join(marks.hint("shuffle_hash"), docs["__key"].eqNullSafe(marks["__key"]), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("__drop", i)), "\n")
    found = found.withColumn("__left", F.when(F.col("__drop").isNotNull(), left))
    found = found.withColumn("__left", F.when(F.length("__left") > LEAST_LEFT * F.length(text), F.col("__left")))
    return found.withColumns({
        text: F.coalesce("__left", text),
        "n_dropped": F.when(F.col("__left").isNull(), 0).otherwise(F.size("__drop")).cast("bigint"),
    }).drop("__key", "__drop", "__left")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur as boilerplate across the corpus."""
    return drop_template_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
