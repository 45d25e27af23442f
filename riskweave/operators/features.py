"""Payment-level and customer-level features.

All customer roll-ups come from one hash aggregation keyed by ``CustomerId``
(:func:`customer_activity`).  Spark runs it as a partial aggregate on the map
side and a final one after the shuffle, so a customer holding a large share of
all payments costs one partial row per map task, not one hot reducer.
Table-wide scalars (the snapshot time) are scalar subqueries over that small
per-customer result, never a cross join or a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.bands import (
    AMOUNT_BAND_NAMES, AMOUNT_CUTS, COUNT_BAND_NAMES, COUNT_CUTS, MODEL_FEATURES,
    band_code, band_name, derived_feature_columns)
from riskweave.functions.timecols import (
    parse_event_time, time_feature_columns, utc_day, whole_days_between)
from riskweave.operators.columns import fallback_label
from riskweave.session import shared_dir
from riskweave.sources.tables import nan_to_null, require_columns

#: The model features that need no event times, in model order.
UNDATED_FEATURES = [
    "total_amount", "avg_amount", "log_total_amount", "transaction_count", "log_transaction_count", "avg_txn_size",
    "amount_category_code", "tx_count_category_code"]


def with_event_time(txn: DataFrame) -> DataFrame:
    """Add ``event_time`` (UTC instant or NULL) and ``is_valid``."""
    require_columns(txn, ["TransactionStartTime"])
    return (txn.withColumn("event_time", parse_event_time("TransactionStartTime"))
               .withColumn("is_valid", F.col("event_time").isNotNull()))


def parsed_event_times(txn: DataFrame) -> DataFrame:
    """One row per payment row: raw text, parsed instant and validity."""
    return (with_event_time(txn)
            .select("TransactionId", F.col("TransactionStartTime").alias("raw"),
                    "event_time", "is_valid"))


def time_features(txn: DataFrame) -> DataFrame:
    """Hour, day of month, Monday-0 weekday, weekend and business-hours flags."""
    t = parse_event_time("TransactionStartTime")
    cols = time_feature_columns(t)
    return txn.select("TransactionId", *[c.alias(n) for n, c in cols.items()])


def amount_features(txn: DataFrame) -> DataFrame:
    """Absolute amount and credit flag; NaN amounts are read as NULL."""
    amount = nan_to_null("Amount")
    return txn.select(
        "TransactionId",
        amount.alias("Amount"),
        F.abs(amount).alias("amount_abs"),
        F.when(amount < 0, F.lit(1)).otherwise(F.lit(0)).alias("is_credit"),
    )


def valid_payments(txn: DataFrame) -> DataFrame:
    """Rows whose event time is readable, with NaN amounts as NULL."""
    return (txn.select("CustomerId", nan_to_null("Amount").alias("Amount"),
                       parse_event_time("TransactionStartTime").alias("event_time"))
               .where(F.col("event_time").isNotNull()))


def customer_activity(valid: DataFrame) -> DataFrame:
    """Per-customer sums, counts, moments and time range of valid payments."""
    amount = F.col("Amount")
    return valid.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(amount).alias("n_amounts"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
        F.avg(amount).alias("mean_amount"),
        F.stddev_samp(amount).alias("std_amount"),
        F.avg(F.abs(amount)).alias("mean_abs_amount"),
        F.min("event_time").alias("first_t"),
        F.max("event_time").alias("last_t"),
        F.sum(F.weekday("event_time").isin(5, 6).cast("int")).alias("weekend_rows"),
    )


def _snapshot(valid: DataFrame):
    """Latest valid event time of the whole table, as a scalar subquery.

    Taken from the payment rows directly: a partial max per task and one row
    per task shuffled, instead of re-running the per-customer aggregation.
    """
    return valid.agg(F.max("event_time")).scalar()


def stored_activity(txn: DataFrame) -> DataFrame:
    """The customer roll-up of some payments, stored for jobs that derive several tables from it."""
    shared_dir(txn.sparkSession)
    return customer_activity(valid_payments(txn)).checkpoint()


def _activity(txn: DataFrame, stored: DataFrame | None):
    """The customer roll-up and the snapshot time, from the stored roll-up if there is one."""
    if stored is not None:
        return stored, stored.agg(F.max("last_t")).scalar()
    valid = valid_payments(txn)
    return customer_activity(valid), _snapshot(valid)


def rfm(txn: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Recency (whole days to the snapshot), frequency and signed monetary value.

    ``stored`` may hold the :func:`stored_activity` of the same payments.
    """
    act, snap = _activity(txn, stored)
    return act.select(
        "CustomerId",
        whole_days_between(F.col("last_t"), snap).alias("Recency"),
        F.col("n_amounts").alias("Frequency"),
        F.col("total").alias("Monetary"),
    )


def customer_features(txn: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Customer roll-up: total, mean, sample deviation and count of amounts; time range."""
    act, _ = _activity(txn, stored)
    return act.select(
        "CustomerId",
        F.col("total").alias("total_amount"),
        F.col("mean_amount").alias("avg_amount"),
        F.col("std_amount"),
        F.col("n_amounts").alias("transaction_count"),
        F.col("first_t").alias("first_transaction"),
        F.col("last_t").alias("last_transaction"),
    )


def undated_features(txn: DataFrame) -> DataFrame:
    """Per customer the model features that need no event times, and whether any payment has label 1."""
    rows = fallback_label(txn, "is_high_risk").select(
        "CustomerId", nan_to_null("Amount").alias("Amount"), F.col("is_high_risk").alias("label"))
    totals = rows.groupBy("CustomerId").agg(
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("T"), F.count("Amount").alias("N"),
        F.coalesce(F.max((F.col("label") == 1).cast("int")), F.lit(0)).alias("label"))
    features = derived_feature_columns("T", "N", F.lit(None), F.lit(None))
    return totals.select("CustomerId", *[features[f].alias(f) for f in UNDATED_FEATURES], "label")


def behaviour_profile(txn: DataFrame) -> DataFrame:
    """The five behaviour-profile inputs per customer, computed from payments."""
    valid = valid_payments(txn)
    act = customer_activity(valid)
    snap = _snapshot(valid)
    span = F.greatest(F.datediff(utc_day("last_t"), utc_day("first_t")), F.lit(1))
    s, m = F.col("std_amount"), F.col("mean_abs_amount")
    volatility = (F.when(s.isNull() | m.isNull() | (m == 0), F.lit(0.0))
                  .otherwise(F.least(F.lit(1.0), s / m)))
    return act.select(
        "CustomerId",
        whole_days_between(F.col("last_t"), snap).cast("double").alias("recency"),
        (F.lit(30.0) * F.col("n_amounts") / span).alias("frequency"),
        volatility.alias("monetary_volatility"),
        m.alias("avg_amount"),
        (F.col("weekend_rows") / F.col("n_rows")).alias("weekend_ratio"),
    )


def monthly_features(txn: DataFrame) -> DataFrame:
    """The 15 model features of every customer as they stood at the end of each month.

    ``month`` runs over the UTC calendar months in which anyone paid; a customer
    has a row from their first payment on, also for months without one of their
    own.  Payments are summed up by customer and month before the running totals,
    so that a customer with very many of them is a short history like any other.
    """
    partial = valid_payments(txn).groupBy("CustomerId", F.date_format("event_time", "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("total"), F.count("Amount").alias("n"),
        F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t"))
    calendar = partial.groupBy("month").agg(F.max("last_t").alias("snapshot")).agg(
        F.sort_array(F.collect_list(F.struct("month", "snapshot")))).scalar()
    in_order = Window.partitionBy("CustomerId").orderBy("month")
    history = partial.select(
        "CustomerId", "last_t", F.sum("total").over(in_order).alias("total"), F.sum("n").over(in_order).alias("n"),
        F.min("first_t").over(in_order).alias("first_t"), F.col("month").alias("since"),
        F.lead("month").over(in_order).alias("until"))
    # What a month left behind stands until the customer pays again.
    standing = history.withColumn("calendar", calendar).withColumn("at", F.explode(F.filter("calendar", lambda m: (
        m["month"] >= F.col("since")) & (F.col("until").isNull() | (m["month"] < F.col("until"))))))
    day = utc_day(F.col("at.snapshot"))
    features = derived_feature_columns("total", "n", F.datediff(day, utc_day("last_t")), F.datediff(day, utc_day("first_t")))
    return standing.select("CustomerId", F.col("at.month").alias("month"), *[features[f].alias(f) for f in MODEL_FEATURES])


def training_features(txn: DataFrame, date_basis: str = "age", clip_log: bool = True,
                      stored: DataFrame | None = None) -> DataFrame:
    """The 15 model features per customer.

    ``date_basis="age"`` gives the two day columns as ages at the table's
    snapshot day, as scoring requests send them.  ``"epoch"`` gives the UTC
    days since 1970-01-01 of the last and first payment instead, which
    reproduces models trained on calendar dates (their recency flag and
    spans then carry no age information).  ``clip_log`` clips the log inputs
    at 0.  ``stored`` may hold the :func:`stored_activity` of the same payments.
    """
    act, snap = _activity(txn, stored)
    if date_basis == "age":
        snap_day = utc_day(snap)
        last, first = F.datediff(snap_day, utc_day("last_t")), F.datediff(snap_day, utc_day("first_t"))
    elif date_basis == "epoch":
        last, first = F.unix_date(utc_day("last_t")), F.unix_date(utc_day("first_t"))
    else:
        raise ValueError(f"date_basis must be 'age' or 'epoch', not {date_basis!r}")
    cols = derived_feature_columns("total", "n_amounts", last, first, clip_log=clip_log)
    return act.select("CustomerId", *[cols[f].alias(f) for f in MODEL_FEATURES])


def bucket_codes(txn: DataFrame) -> DataFrame:
    """Right-closed bands of each customer's total amount and payment count."""
    act = customer_activity(valid_payments(txn))
    a_code = band_code("total", AMOUNT_CUTS)
    n_code = band_code("n_amounts", COUNT_CUTS)
    return act.select(
        "CustomerId",
        F.col("total").alias("total_amount"),
        a_code.cast("int").alias("amount_category_code"),
        band_name(a_code, AMOUNT_BAND_NAMES).alias("amount_category"),
        F.col("n_amounts").alias("transaction_count"),
        n_code.cast("int").alias("tx_count_category_code"),
        band_name(n_code, COUNT_BAND_NAMES).alias("tx_count_category"),
    )


def top_customers(txn: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most payment rows; ties broken by CustomerId."""
    top = (txn.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("n_rows"))
              .orderBy(F.desc("n_rows"), F.asc("CustomerId")).limit(k))
    # The window runs over at most k rows left by the top-k.
    w = Window.orderBy(F.desc("n_rows"), F.asc("CustomerId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "CustomerId", "n_rows")


def class_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and percent of rows per value of a column (NULL is its own value)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(column, "count", (F.lit(100.0) * F.col("count") / total).alias("pct"))


def customer_fraud_label(txn: DataFrame) -> DataFrame:
    """label = 1 when any of the customer's valid-time rows is marked fraudulent."""
    return (txn.where(parse_event_time("TransactionStartTime").isNotNull())
               .groupBy("CustomerId")
               .agg(F.max(F.when(F.col("FraudResult") == 1, 1).otherwise(0)).cast("int").alias("label")))
