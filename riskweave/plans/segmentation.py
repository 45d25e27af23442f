"""Customer tables and the proxy high-risk label.

``build_proxy_target`` rolls payments up to RFM, cleans it, clusters customers
into three segments and flags the least engaged one; ``build_customer_features``
and ``build_modeling_dataset`` produce the customer feature and modelling
tables.  Intermediate customer tables are checkpointed into the shared
checkpoint folder before they are scanned repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import features as ft
from riskweave.operators import preprocess as pp
from riskweave.operators import segments as sg
from riskweave.operators import woe as wo
from riskweave.plans.sql_common import CUSTOMER_ACTIVITY
from riskweave.session import job_dir, shared_dir
from riskweave.sources.tables import read_transactions


def cleaned_rfm(txn: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """The cleaned RFM table of some payments, stored for the passes of the clustering.

    ``activity`` may hold their stored customer roll-up.
    """
    return pp.clean_rfm(ft.rfm(txn, ft.stored_activity(txn) if activity is None else activity).checkpoint()).checkpoint()


def clean_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with gaps filled, frequency floored at one, |monetary| added and tails capped."""
    txn = read_transactions(spark, data_dir)
    return pp.clean_rfm(ft.rfm(txn, ft.stored_activity(txn)).checkpoint())


CLEAN_RFM_SQL = f"""
WITH {CUSTOMER_ACTIVITY},
r AS (SELECT CustomerId,
             ((epoch_us((SELECT s FROM snap)) - epoch_us(last_t)) // 86400000000)::DOUBLE AS Recency,
             n_amounts::DOUBLE AS Frequency, total AS Monetary FROM act),
f AS (SELECT CustomerId,
             coalesce(Recency, (SELECT median(Recency) FROM r)) AS Recency,
             greatest(coalesce(Frequency, (SELECT median(Frequency) FROM r)), 1.0) AS Frequency,
             coalesce(Monetary, (SELECT median(Monetary) FROM r)) AS Monetary FROM r),
g AS (SELECT *, abs(Monetary) AS Monetary_abs FROM f),
q AS (SELECT quantile_cont(Recency, 0.99) AS qr, median(Recency) AS mr,
             quantile_cont(Frequency, 0.99) AS qf, median(Frequency) AS mf,
             quantile_cont(Monetary_abs, 0.99) AS qm, median(Monetary_abs) AS mm FROM g)
SELECT CustomerId,
       CASE WHEN qr > 10 * mr AND Recency > qr THEN qr ELSE Recency END AS Recency,
       CASE WHEN qf > 10 * mf AND Frequency > qf THEN qf ELSE Frequency END AS Frequency,
       Monetary,
       CASE WHEN qm > 10 * mm AND Monetary_abs > qm THEN qm ELSE Monetary_abs END AS Monetary_abs
FROM g, q"""


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three standardised clustering inputs of every customer."""
    return sg.cluster_features(clean_rfm(spark, data_dir))


CLUSTER_FEATURES_SQL = f"""
WITH c AS ({CLEAN_RFM_SQL}),
r AS (SELECT CustomerId, Recency AS a, ln(1 + Frequency) AS b, ln(1 + Monetary_abs) AS c FROM c),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb,
             avg(c) AS mc, stddev_pop(c) AS sc FROM r)
SELECT CustomerId,
       CASE WHEN sa = 0 THEN 0.0 ELSE (coalesce(a, ma) - ma) / sa END AS recency_z,
       CASE WHEN sb = 0 THEN 0.0 ELSE (coalesce(b, mb) - mb) / sb END AS frequency_z,
       CASE WHEN sc = 0 THEN 0.0 ELSE (coalesce(c, mc) - mc) / sc END AS monetary_z
FROM r, s"""


def _segments(spark, data_dir, activity: DataFrame | None = None) -> DataFrame:
    return sg.segment_customers(cleaned_rfm(read_transactions(spark, data_dir), activity))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segment (0 = highest risk score) of every customer."""
    return _segments(spark, data_dir).select("CustomerId", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean cleaned R/F/|M|, normalised means, risk score and high-risk flag per segment."""
    prof = sg.cluster_profile(_segments(spark, data_dir), "cluster")
    return prof.select("cluster", F.col("n_customers").cast("bigint").alias("n_customers"),
                       "mean_recency", "mean_frequency", "mean_monetary_abs",
                       "norm_recency", "norm_frequency", "norm_monetary_abs", "risk_score",
                       "is_high_risk")


def build_proxy_target(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proxy high-risk label per customer; writes RFM, target and per-cluster statistics."""
    out = out_dir or job_dir(spark, "build_proxy_target", key=data_dir)
    seg = _segments(spark, data_dir)
    seg.write.mode("overwrite").parquet(f"{out}/rfm")
    seg = spark.read.parquet(f"{out}/rfm")
    seg.select("CustomerId", "is_high_risk").write.mode("overwrite").parquet(f"{out}/target")
    sg.cluster_profile(seg, "cluster").write.mode("overwrite").parquet(f"{out}/cluster_stats")
    return seg


def proxy_target(spark: SparkSession, data_dir: str, activity: DataFrame | None = None) -> DataFrame:
    """(CustomerId, is_high_risk) for other jobs, which leave the tables of ``build_proxy_target`` alone."""
    shared_dir(spark)
    return _segments(spark, data_dir, activity).select("CustomerId", "is_high_risk").checkpoint()


def build_customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer feature table; also writes encoded payment rows and the fitted encoder."""
    out = out_dir or job_dir(spark, "build_customer_features", key=data_dir)
    txn = read_transactions(spark, data_dir)
    ft.customer_features(txn).write.mode("overwrite").parquet(f"{out}/customer_features")
    rows = pp.encoder_inputs(txn)
    enc = pp.PaymentEncoder.fit(rows)
    enc.save(f"{out}/encoder")
    enc.transform(rows, ["TransactionId"]).write.mode("overwrite").parquet(f"{out}/encoded_payments")
    return spark.read.parquet(f"{out}/customer_features")


def build_modeling_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer features left-joined to the proxy label (0 when absent); writes the modelling table."""
    out = out_dir or job_dir(spark, "build_modeling_dataset", key=data_dir)
    txn = read_transactions(spark, data_dir)
    activity = ft.stored_activity(txn)
    feats = ft.customer_features(txn, activity)
    target = proxy_target(spark, data_dir, activity)
    model_table = (feats.join(target, "CustomerId", "left")
                        .withColumn("is_high_risk", F.coalesce(F.col("is_high_risk"), F.lit(0)).cast("int")))
    model_table.write.mode("overwrite").parquet(f"{out}/modeling")
    return spark.read.parquet(f"{out}/modeling")


def woe_against_proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of the payment features against the clustering-derived label."""
    txn = read_transactions(spark, data_dir)
    target = proxy_target(spark, data_dir)
    labelled = txn.join(target, "CustomerId", "inner")
    rows = wo.woe_inputs(labelled, "is_high_risk")
    model = wo.fit_woe(rows)
    return wo.information_value(model.table, wo.CATEGORICAL_FEATURES)
