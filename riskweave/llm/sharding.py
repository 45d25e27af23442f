"""Training shards that all match the mixture of the corpus.

Within each source, rows are ranked in a seeded random order.  A row's rank as
a fraction of its source's size says how far through the source it stands;
sorted by that fraction, the sources interleave in proportion all the way, and
equal cuts of the sequence give shards with the same mixture.  Ranks are counted
in slices of bounded size, so that no source has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.common import broadcast_up_to, read_table, reliable, text_or_empty

SHARDS = 40
SEED = 7
#: Rows that are ranked together, on average.
SLICE_ROWS = 50_000
#: At most this many sources or slices are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Values that a seeded hash is folded to; exact as a double.
STEPS = 1 << 52


def _ranked(rows: DataFrame, group: list[str], position: Column, slices: Column, order: list[str]) -> DataFrame:
    """Add ``__rank``, from 0, of each row in its group; ``position`` in [0, 1) follows ``order``.

    A slice of positions is ranked by itself and starts after the rows of the slices before it.
    """
    rows = rows.withColumn("__slice", F.floor(position * slices))
    key = [*group, "__slice"]
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = reliable(sizes.select(*key, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    own = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("__own", own).join(broadcast_up_to(starts, BROADCAST_ROWS), key).withColumn(
        "__rank", F.col("__start") + F.col("__own") - 1).drop("__slice", "__start", "__own")


def interleave(rows: DataFrame, source: str = "source", key: str = "doc_id",
               shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the gapless place of each row in its shard.

    Shards differ by at most one row.  Rows without a source form a source of
    their own.  Repeated rows each get a place; rows that agree in key are
    ordered by their other columns.  An empty table gives an empty result.
    Give it keys and sources rather than texts, which would be shuffled too.
    """
    rows = rows.drop("shard", "slot")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(STEPS))
    rows = rows.withColumns({"__source": F.to_json(F.struct(source)), "__chance": chance,
                             "__rest": F.xxhash64(*rows.columns)})
    sizes = reliable(rows.groupBy("__source").agg(F.count(F.lit(1)).alias("__size")))
    total = sizes.agg(F.coalesce(F.sum("__size"), F.lit(0))).first()[0]
    rows = rows.join(broadcast_up_to(sizes, BROADCAST_ROWS), "__source")
    ranked = _ranked(rows, ["__source"], F.col("__chance") / STEPS, F.ceil(F.col("__size") / SLICE_ROWS),
                     ["__chance", key, "__rest"])
    ranked = reliable(ranked.withColumn("__fraction", (F.col("__rank") + 0.5) / F.col("__size")).drop("__rank"))
    placed = _ranked(ranked.withColumn("__all", F.lit(0)), ["__all"], F.col("__fraction"),
                     F.lit(-(-total // SLICE_ROWS)), ["__fraction", "__chance", "__source", key, "__rest"])
    shard = F.floor(F.col("__rank") * shards / F.lit(total))
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", (F.col("__rank") - first).cast("bigint")).drop(
        "__source", "__chance", "__rest", "__size", "__fraction", "__all", "__rank")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with its size and a checksum of its text."""
    text = text_or_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(reliable(docs)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
