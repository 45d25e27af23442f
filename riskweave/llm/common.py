"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import shared_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus, stored as ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The white-space separated words of a text; an empty array for a blank one."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def reliable(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and go on from there.

    Later jobs neither repeat its work nor depend on the executors that did it.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def broadcast_up_to(frame: DataFrame, rows: int) -> DataFrame:
    """Mark a materialised frame for broadcast if it has at most ``rows`` rows.

    A larger one is left to an ordinary join, with the same result.
    """
    return F.broadcast(frame) if frame.count() <= rows else frame


def row_key(frame: DataFrame) -> Column:
    """A key made of a row's whole content; only equal rows share it, and fare alike."""
    return F.struct(F.xxhash64(*frame.columns).alias("a"), F.xxhash64(F.lit(1), *frame.columns).alias("b"))


def portions(texts: Iterable[str | None], chars: int) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``chars`` characters in all; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held
