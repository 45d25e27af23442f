"""Continuously maintained recency, frequency and monetary value per customer.

The stream of raw payment records is aggregated per customer by Spark's
stateful streaming aggregation (latest valid event time, count and sum of
amounts).  There is no watermark: late records are never dropped, and the
state (one row per customer) lives in the checkpointed state store, so a
restart resumes without counting a record twice.

After each trigger the changed customers are merged into a versioned
``current`` table: version N is written to its own folder, built from the
newest earlier version plus the trigger's updates, so re-running a trigger
after a failure rewrites the same version.  Recency depends on the latest
event time of the whole table, which moves as data arrives, so it is computed
when the current table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.functions.timecols import parse_event_time, whole_days_between
from riskweave.sources.tables import nan_to_null


def customer_state(stream: DataFrame) -> DataFrame:
    """Streaming per-customer aggregates of valid payment rows."""
    valid = (stream.select("CustomerId", nan_to_null("Amount").alias("Amount"),
                           parse_event_time("TransactionStartTime").alias("event_time"))
                   .where(F.col("event_time").isNotNull()))
    return valid.groupBy("CustomerId").agg(
        F.max("event_time").alias("last_t"),
        F.count("Amount").alias("Frequency"),
        F.sum("Amount").alias("amount_sum"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def merge_updates(spark: SparkSession, table_dir: str, updates: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id`` of the current table: earlier version with these rows replaced."""
    earlier = [v for v in _versions(spark, table_dir) if v < batch_id]
    merged = updates
    if earlier:
        prev = spark.read.parquet(f"{table_dir}/v={earlier[-1]}")
        merged = prev.join(updates.select("CustomerId"), "CustomerId", "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")


def start_rfm_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stateful RFM query; each trigger merges its updates into ``table_dir``."""
    spark = stream.sparkSession

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        merge_updates(spark, table_dir, updates, batch_id)

    writer = (customer_state(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rfm(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed RFM table, with Recency against the latest valid event time."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], "CustomerId string, Recency bigint, Frequency bigint, Monetary double")
    cur = spark.read.parquet(f"{table_dir}/v={versions[-1]}")
    snap = cur.agg(F.max("last_t")).scalar()
    return cur.select("CustomerId", whole_days_between(F.col("last_t"), snap).alias("Recency"),
                      F.col("Frequency").cast("bigint").alias("Frequency"),
                      F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("Monetary"))
