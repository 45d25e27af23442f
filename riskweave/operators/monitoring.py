"""Checks of scores and inputs against what happened later.

* ``payments_after``: payments of a customer in a time window after each probe,
  by running counts over range-partitioned times; a customer with very many
  payments spreads over many tasks, and no payment is paired with a probe.
* ``feature_drift``: population stability of each month's values against a baseline.
* ``category_migration``: moves of customers between risk categories from month to month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.woe import bin_index, fit_quantile_edges
from riskweave.session import shared_dir

#: Keeps the logarithm finite where a bin is empty on one side.
EPSILON = 1e-10


def payments_after(probes: DataFrame, payments: DataFrame, days: int) -> DataFrame:
    """Add ``payments`` and ``fraud_payments``: those in (at, at + days] of the probe's customer.

    ``probes`` has ``customer_id`` and ``at``; ``payments`` has ``CustomerId``,
    ``event_time`` and ``FraudResult``, one row per payment.
    """
    spark = probes.sparkSession
    shared_dir(spark)
    names = probes.columns
    ends = F.explode(F.array(
        F.struct(F.col("at").alias("t"), F.lit(-1).alias("sign")),
        F.struct((F.col("at") + F.make_dt_interval(F.lit(days))).alias("t"), F.lit(1).alias("sign")))).alias("e")
    row = F.struct(*names).alias("row")
    marks = probes.select(F.col("customer_id").alias("c"), row, ends).select(
        "c", "e.t", F.lit(1).alias("last"), "row", "e.sign", F.lit(0).alias("n"), F.lit(0).alias("fraud"))
    paid = payments.groupBy(F.col("CustomerId").alias("c"), F.col("event_time").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("FraudResult") == 1).alias("fraud"))
    # Payments at the very time of a mark come before it, so a window excludes its start and includes its end.
    events = paid.withColumn("last", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    events = events.repartitionByRange(n_parts, "c", "t", "last").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    # One row for each partition: what lies in all earlier ones.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = events.groupBy("part").agg(F.sum("n").alias("n"), F.sum("fraud").alias("fraud")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("fraud").over(earlier), F.lit(0)).alias("fraud0"))
    within = Window.partitionBy("part").orderBy("c", "t", "last").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = events.withColumns({"n": F.sum("n").over(within), "fraud": F.sum("fraud").over(within)}).where(
        "last = 1").join(F.broadcast(offsets), "part")
    return running.groupBy("row").agg(
        F.sum(F.col("sign") * (F.col("n") + F.col("n0"))).alias("payments"),
        F.sum(F.col("sign") * (F.col("fraud") + F.col("fraud0"))).alias("fraud_payments")).select(
        "row.*", "payments", "fraud_payments")


def binned(df: DataFrame, features: list[str], edges: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """(keep, feature, bin): the number of the quantile bin, or the value itself without edges."""
    def place(f: str) -> Column:
        value = F.col(f).cast("double")
        return bin_index(value, edges[f]).cast("double") if f in edges else value
    return df.select(*keep, *[place(f).alias(f) for f in features]).unpivot(keep, features, "feature", "bin")


def feature_drift(baseline: DataFrame, later: DataFrame, features: list[str], codes: list[str]) -> DataFrame:
    """(month, feature, records, drift) of ``later``, which has a ``month``, against ``baseline``.

    ``codes`` are features whose every value is a bin; the others are cut at the
    baseline's quantiles.  Drift is the sum over the bins of the difference of
    shares times the logarithm of their ratio.
    """
    measured = [f for f in features if f not in codes]
    edges = {f: [] for f in measured} | fit_quantile_edges(baseline, measured)
    size = Window.partitionBy("feature")
    base = binned(baseline, features, edges, []).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    base = base.select("feature", "bin", (F.col("n") / F.sum("n").over(size)).alias("b"))
    shared_dir(baseline.sparkSession)
    found = binned(later, features, edges, ["month"]).groupBy("month", "feature", "bin").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    # Each month meets every bin of the baseline, also those without values in it.
    months = found.groupBy("month", "feature").agg(F.sum("n").alias("records"))
    bins = months.join(base, "feature").select("month", "feature", "bin", "b", F.lit(0).alias("n")).unionByName(
        found.withColumn("b", F.lit(0.0)))
    bins = bins.groupBy("month", "feature", "bin").agg(F.max("b").alias("b"), F.sum("n").alias("n"))
    a, b = F.col("n") / F.col("records"), F.col("b")
    return bins.join(months, ["month", "feature"]).groupBy("month", "feature").agg(
        F.first("records").alias("records"),
        F.sum((a - b) * F.log((a + EPSILON) / (b + EPSILON))).alias("drift"))


def category_migration(rated: DataFrame) -> DataFrame:
    """How many customers went from each ``risk_category`` to each other one, month by month.

    ``rated`` has one row for each customer and ``month`` from the customer's
    first one on.  A customer's first month counts as a move from ``New``.
    """
    before = F.lag("risk_category").over(Window.partitionBy("CustomerId").orderBy("month"))
    moves = rated.select("month", F.coalesce(before, F.lit("New")).alias("from_category"),
                         F.col("risk_category").alias("to_category"))
    counted = moves.groupBy("month", "from_category", "to_category").agg(F.count(F.lit(1)).alias("customers"))
    return counted.withColumn("share", F.col("customers") / F.sum("customers").over(
        Window.partitionBy("month", "from_category")))
