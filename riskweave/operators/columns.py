"""Column-shape steps between stages: labels, date columns and model feature order.

All of these are narrow projections chosen from the schema on the driver; the
only statistic (the median fill of converted date columns) is one distributed
aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.timecols import parse_event_time, utc_day
from riskweave.operators.preprocess import median_fills
from riskweave.session import shared_dir

# Text columns whose name contains one of these words hold dates.
DATE_NAME_PATTERN = re.compile(r"date|time|transaction", re.IGNORECASE)


def fallback_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Keep an existing label; else take ``FraudResult``; else flag negative amounts.

    The chosen label is an integer 0/1 column named ``label``.
    """
    if label in df.columns:
        return df
    if "FraudResult" in df.columns:
        return df.withColumn(label, F.col("FraudResult").cast("int"))
    if "Amount" in df.columns:
        return df.withColumn(label, F.when(F.col("Amount").isNotNull(),
                                           (F.col("Amount") < 0).cast("int")).otherwise(F.lit(0)))
    raise ValueError("no label, FraudResult or Amount column to derive a label from")


def date_text_columns(df: DataFrame) -> list[str]:
    """Text columns named like a date, time or transaction column."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and DATE_NAME_PATTERN.search(f.name)]


def to_epoch_days(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace date text columns by their UTC days since 1970-01-01, median-filled.

    Leading zeros of the text are stripped before parsing; text that does not
    read as a date or an event time becomes NULL and is then filled with the
    column's median day.  Columns given as ``None`` are found by name.
    """
    cols = date_text_columns(df) if cols is None else cols
    if not cols:
        return df
    plain = {c: F.regexp_replace(F.trim(F.col(c)), r"^0+(?=\d)", "") for c in cols}
    days = {c: F.unix_date(F.coalesce(utc_day(parse_event_time(x)), F.to_date(F.when(
        x.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(x, F.lit("yyyy-MM-dd")))))).cast("double")
        for c, x in plain.items()}
    converted = df.withColumns(days)
    med = {r["column"]: r["median"] for r in median_fills(converted, cols).collect()}
    return converted.withColumns({c: F.coalesce(F.col(c), F.lit(med.get(c)).cast("double")) for c in cols})


def select_features(df: DataFrame, preferred: list[str], keep: list[str] | None = None) -> DataFrame:
    """The preferred features that exist, in the preferred order, as doubles.

    Values that are not numbers become NULL.  Columns in ``keep`` (keys,
    labels) are carried in front unchanged.
    """
    keep = [c for c in (keep or []) if c in df.columns]
    present = [c for c in preferred if c in df.columns and c not in keep]
    return df.select(*keep, *[F.col(c).cast("string").try_cast("double").alias(c) for c in present])


def model_inputs(df: DataFrame, preferred: list[str], key: str) -> DataFrame:
    """``key`` and the preferred features that ``df`` has, as numbers without gaps.

    Text that is no decimal number is a gap, and gaps take the column's median.
    A column without any number stays null.
    """
    text = [f.name for f in df.schema.fields if f.name in preferred and isinstance(f.dataType, T.StringType)]
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    df = df.withColumns({c: F.when(F.rlike(c, F.lit(number)), F.col(c)) for c in text})
    shared_dir(df.sparkSession)
    # Stored, so that the passes for the medians do not compute the table again.
    chosen = select_features(df, preferred, [key]).checkpoint()
    names = [c for c in chosen.columns if c != key]
    medians = {r["column"]: r["median"] for r in median_fills(chosen, names).collect()}
    return chosen.select(key, *[F.coalesce(F.nanvl(c, F.lit(None)), F.lit(medians.get(c)).cast("double")).alias(c) for c in names])


def align_features(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Exactly the model's features, in the model's order; absent ones are 0."""
    keep = [c for c in (keep or []) if c in df.columns]
    return df.select(*keep, *[(F.col(c).cast("double") if c in df.columns else F.lit(0.0)).alias(c)
                              for c in names])
