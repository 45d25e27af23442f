"""Landing raw payment records as a typed, deduplicated payments table.

Repeated deliveries of a payment are identical rows with the same
``TransactionId``.  Records whose event time cannot be read go to a
quarantine table with the raw text and a reason.  The payments table is written
partitioned by UTC event date; a rerun overwrites both outputs.

One shuffle does both the de-duplication and the date clustering of the
output files: rows are hash-partitioned on ``(event_date, salt)``, where the
salt is a hash of ``TransactionId``.  Because copies of a payment share all
columns, they share the date and the salt, so de-duplicating on
``(event_date, salt, TransactionId)`` after that exchange needs no second
shuffle.  A date may spread over all shuffle partitions; adaptive execution
merges small ones, so that writers and files follow the amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.timecols import parse_event_time
from riskweave.sources.tables import TRANSACTIONS_SCHEMA, nan_to_null

PAYMENT_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory",
    "ChannelId", "Amount", "Value", "event_time", "PricingStrategy", "FraudResult",
    "loaded_at",
]


def split_payments(raw: DataFrame):
    """Typed payments and quarantined records, each one row per TransactionId."""
    typed = raw.select(
        *[F.col(f.name).cast(f.dataType) for f in TRANSACTIONS_SCHEMA.fields])
    typed = (typed.withColumn("event_time", parse_event_time("TransactionStartTime"))
                  .withColumn("Amount", nan_to_null("Amount"))
                  .withColumn("Value", nan_to_null("Value")))
    salt = F.pmod(F.xxhash64("TransactionId"), F.lit(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    good = (typed.where(F.col("event_time").isNotNull())
                 .withColumn("event_date", F.to_date("event_time"))
                 .withColumn("_salt", salt)
                 .repartition("event_date", "_salt")
                 .dropDuplicates(["event_date", "_salt", "TransactionId"])
                 .select(*PAYMENT_COLUMNS, "event_date"))
    quarantine = (typed.where(F.col("event_time").isNull())
                       .select("TransactionId",
                               F.col("TransactionStartTime").alias("raw"),
                               F.when(F.col("TransactionStartTime").isNull(), F.lit("null_time"))
                                .otherwise(F.lit("invalid_time")).alias("reason"),
                               "loaded_at")
                       .dropDuplicates(["TransactionId"]))
    return good, quarantine


def ingest_transactions(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``payments`` (partitioned by event_date) and ``quarantine`` under out_dir.

    Returns the written payments table, read back from storage.
    """
    good, quarantine = split_payments(raw)
    payments_path = f"{out_dir.rstrip('/')}/payments"
    quarantine_path = f"{out_dir.rstrip('/')}/quarantine"
    good.write.mode("overwrite").partitionBy("event_date").parquet(payments_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(payments_path).select(*PAYMENT_COLUMNS)
