"""Fitted preprocessing: median and mode fills, scaling, one-hot encoding, RFM cleaning.

Every fit computes a small state (medians, means, deviations, vocabularies)
with one aggregation; transforms are narrow projections.  Where a statistic is
used inside the same plan it enters as a scalar subquery, so nothing goes
through the driver.
"""

from __future__ import annotations

import json

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.timecols import hour_of, parse_event_time
from riskweave.operators.profile import exact_quantiles, long_strings, long_values, value_counts
from riskweave.session import shared_dir
from riskweave.sources.tables import nan_to_null

ENCODER_NUMERIC = ["Amount", "Value", "transaction_hour"]
ENCODER_CATEGORICAL = ["ChannelId", "ProductCategory"]
#: Levels of one column up to which their table is broadcast; a larger one is joined by a shuffle.
BROADCAST_LEVELS = 200_000


def encoder_inputs(txn: DataFrame) -> DataFrame:
    """Payment rows with the encoder's inputs: NaN-free numbers and the event hour."""
    return txn.select(
        "TransactionId",
        nan_to_null("Amount").alias("Amount"),
        nan_to_null("Value").alias("Value"),
        hour_of(parse_event_time("TransactionStartTime")).cast("double").alias("transaction_hour"),
        "ChannelId", "ProductCategory")


def median_fills(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, median, n_filled): interpolated median of non-null values and the rows it fills."""
    spark = df.sparkSession
    med = exact_quantiles(long_values(df, cols), [0.5]).select("column", F.col("q")[0].alias("median"))
    nulls = df.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                     for c in cols])
    nulls = nulls.unpivot([], cols, "column", "n_filled")
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(med, "column", "left").join(nulls, "column", "left")
                 .select("column", "median", F.col("n_filled").cast("bigint").alias("n_filled")))


def mode_fills(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mode, n_filled): most frequent value (ties to the smallest) and the NULL rows."""
    spark = df.sparkSession
    vc = value_counts(long_strings(df, cols))
    best = vc.groupBy("column").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v"))).alias("b"))
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]) \
              .unpivot([], cols, "column", "n_filled")
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(best, "column", "left").join(nulls, "column", "left")
                 .select("column", F.col("b.v").alias("mode"),
                         F.col("n_filled").cast("bigint").alias("n_filled")))


def one_hot_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, level, position, ones): sorted vocabulary and how many rows set each indicator."""
    vc = value_counts(long_strings(df, cols))
    # The window runs per column over its distinct levels.
    pos = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    return vc.select("column", F.col("value").alias("level"), pos.cast("int").alias("position"),
                     F.col("count").cast("bigint").alias("ones"))


def population_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mu, sigma) with the population deviation."""
    long = long_values(df, cols)
    return long.groupBy("column").agg(F.avg("value").alias("mu"),
                                      F.stddev_pop("value").alias("sigma"))


def standardized(x: Column, mu: Column, sigma: Column) -> Column:
    """(x - mu) / sigma, and 0 for a constant column."""
    return F.when(sigma == 0, F.lit(0.0)).otherwise((x - mu) / sigma)


def standardize_long(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(key, feature, z) with z standardised over all rows by population deviation."""
    stats = population_stats(df, cols).withColumnRenamed("column", "feature")
    long = df.select(key, *cols).unpivot([key], cols, "feature", "x")
    return (long.join(F.broadcast(stats), "feature")
                .select(key, "feature", standardized(F.col("x"), F.col("mu"), F.col("sigma")).alias("z")))


class PaymentEncoder:
    """Median fill and scaling of numbers, mode fill and one-hot vectors of categories.

    The fitted state is a handful of numbers and a table of category levels,
    which may be of any length; both are saved and reapplied to new payments.
    """

    def __init__(self, medians: dict, mus: dict, sigmas: dict, modes: dict, levels: DataFrame):
        self.medians, self.mus, self.sigmas = medians, mus, sigmas
        self.modes, self.levels = modes, levels

    @classmethod
    def fit(cls, rows: DataFrame, numeric=ENCODER_NUMERIC, categorical=ENCODER_CATEGORICAL):
        med = {r["column"]: r["median"] for r in median_fills(rows, numeric).collect()}
        filled = rows.select(*[F.coalesce(F.col(c), F.lit(med.get(c))).cast("double").alias(c) for c in numeric])
        st = {r["column"]: (r["mu"], r["sigma"]) for r in population_stats(filled, numeric).collect()}
        modes = {r["column"]: r["mode"] for r in mode_fills(rows, categorical).collect()}
        shared_dir(rows.sparkSession)
        levels = one_hot_levels(rows, categorical).select("column", "level", "position").checkpoint()
        # A column without values has no statistics, and its encoded values are null.
        med, st = {c: med.get(c) for c in numeric}, {c: st.get(c, (None, None)) for c in numeric}
        modes = {c: modes.get(c) for c in categorical}
        return cls(med, {c: st[c][0] for c in numeric}, {c: st[c][1] for c in numeric}, modes, levels)

    def transform(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, the scaled numbers, and a sparse vector for each category column.

        A vector has a 1 at the level's position; a level that was not there
        when fitting has none.
        """
        numbers = [standardized(F.coalesce(F.col(c), F.lit(m)), F.lit(self.mus[c]), F.lit(self.sigmas[c])).alias(c)
                   for c, m in self.medians.items()]
        out = rows.select(*keep, *numbers, *[F.coalesce(F.col(c), F.lit(m)).alias(f"__{c}") for c, m in self.modes.items()])
        sizes = {r["column"]: r["n"] for r in self.levels.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        for c in self.modes:
            size = sizes.get(c, 0)
            lookup = self.levels.where(F.col("column") == c).select(F.col("level").alias(f"__{c}"), F.col("position").alias("__at"))
            out = out.join(F.broadcast(lookup) if size <= BROADCAST_LEVELS else lookup, f"__{c}", "left")
            # The declared number of values spares the encoder a pass over the rows.
            kind = {"ml_attr": {"type": "nominal", "num_vals": max(size, 1)}}
            position = F.coalesce(F.col("__at"), F.lit(size)).cast("double")
            out = out.withColumn(f"__{c}", position).withMetadata(f"__{c}", kind).drop("__at")
        names = list(self.modes)
        encoder = OneHotEncoder(inputCols=[f"__{c}" for c in names], outputCols=names, handleInvalid="keep")
        return encoder.fit(out).transform(out).select(*keep, *self.medians, *names)

    def save(self, path: str) -> None:
        spark = self.levels.sparkSession
        numbers = json.dumps({"medians": self.medians, "mus": self.mus, "sigmas": self.sigmas, "modes": self.modes})
        spark.createDataFrame([(numbers,)], "numbers string").write.mode("overwrite").json(f"{path}/numbers")
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PaymentEncoder":
        numbers = json.loads(spark.read.json(f"{path}/numbers").first()["numbers"])
        return cls(**numbers, levels=spark.read.parquet(f"{path}/levels"))


def clean_rfm(rfm: DataFrame, q: float = 0.99, ratio: float = 10.0) -> DataFrame:
    """Median-fill, floor Frequency at 1, add Monetary_abs, cap tails at the q quantile.

    A column is capped only when its q quantile exceeds ratio x its median.
    Signed Monetary is never capped.  The fitted statistics (three medians,
    three quantile pairs) are a handful of numbers brought to the driver, like
    an estimator's fit; pass a checkpointed table, as it is scanned three times.
    """
    base_cols = ["Recency", "Frequency", "Monetary"]
    meds = {r["column"]: r["q"][0]
            for r in exact_quantiles(long_values(rfm, base_cols), [0.5]).collect()}

    def fill(c):
        x = F.col(c).cast("double")
        return F.coalesce(x, F.lit(meds[c])) if meds.get(c) is not None else x

    filled = rfm.select("CustomerId", *[fill(c).alias(c) for c in base_cols])
    floored = filled.withColumn("Frequency", F.when(F.col("Frequency") < 1, F.lit(1.0))
                                .otherwise(F.col("Frequency"))) \
                    .withColumn("Monetary_abs", F.abs("Monetary"))
    capped_cols = ["Recency", "Frequency", "Monetary_abs"]
    qs = {r["column"]: r["q"]
          for r in exact_quantiles(long_values(floored, capped_cols), [q, 0.5]).collect()}

    def cap(c):
        x = F.col(c)
        if c not in qs:
            return x
        hi, m = qs[c]
        if hi > ratio * m:
            return F.when(x > F.lit(hi), F.lit(hi)).otherwise(x)
        return x

    return floored.select("CustomerId", cap("Recency").alias("Recency"),
                          cap("Frequency").alias("Frequency"), "Monetary",
                          cap("Monetary_abs").alias("Monetary_abs"))
