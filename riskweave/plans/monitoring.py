"""Monitoring jobs: do scores and labels hold against what customers did next, and do inputs drift?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.functions.timecols import parse_event_time
from riskweave.operators import features as ft
from riskweave.operators import monitoring as mo
from riskweave.operators import scoring as sc
from riskweave.operators import segments as sg
from riskweave.plans.applications import scored_features_sql
from riskweave.plans.segmentation import cleaned_rfm
from riskweave.plans.sql_common import FEATURES_FROM_BASE, VALID_PAYMENTS
from riskweave.session import shared_dir
from riskweave.sources.tables import read_applications, read_scorecard, read_transactions

#: Days in which a scored or labelled customer is watched.
OUTCOME_DAYS = 30
CODE_FEATURES = ["active_recently", "amount_category_code", "tx_count_category_code"]


def backtest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored application with the applicant's payments and frauds in the 30 days after it."""
    apps = read_applications(spark, data_dir)
    shared_dir(spark)
    # Stored before any filter or join, which would take the optimizer minutes over the scoring expressions.
    graded = sc.graded_records(apps, sc.Scorecard.from_table(read_scorecard(spark, data_dir))).checkpoint()
    scored = graded.where(F.col("item").isNotNull() & F.col("accepted")).select(
        "request_id", "item", "customer_id", "risk_probability", "risk_category")
    probes = scored.join(apps.select("request_id", F.col("received_at").alias("at")), "request_id")
    payments = ft.with_event_time(read_transactions(spark, data_dir)).where("is_valid").select(
        "TransactionId", "CustomerId", "event_time", "FraudResult")
    latest = payments.agg(F.max("event_time")).scalar()
    found = mo.payments_after(probes, payments.dropDuplicates(["TransactionId"]), OUTCOME_DAYS)
    complete = F.col("at") + F.make_dt_interval(F.lit(OUTCOME_DAYS)) <= latest
    return found.withColumn("window_complete", F.coalesce(complete, F.lit(False))).drop("at")


def backtest_proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proxy label from earlier payments: how many customers came back or committed fraud in the last 30 days."""
    txn = read_transactions(spark, data_dir)
    t = parse_event_time("TransactionStartTime")
    latest = txn.agg(F.max(t)).first()[0]
    if latest is None:
        return spark.createDataFrame([], "is_high_risk int, customers bigint, returned bigint, "
                                         "return_share double, fraud_customers bigint")
    shared_dir(spark)
    cut = F.lit(latest) - F.make_dt_interval(F.lit(OUTCOME_DAYS))
    labels = sg.segment_customers(cleaned_rfm(txn.where(t <= cut))).select("CustomerId", "is_high_risk")
    later = txn.where(t > cut).groupBy("CustomerId").agg(F.max(F.col("FraudResult") == 1).alias("fraud"))
    returned = F.count("fraud")
    return labels.join(later, "CustomerId", "left").groupBy("is_high_risk").agg(
        F.count(F.lit(1)).alias("customers"), returned.alias("returned"),
        (returned / F.count(F.lit(1))).alias("return_share"), F.count_if("fraud").alias("fraud_customers"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's applications have moved from the customers that the model is trained on."""
    apps = read_applications(spark, data_dir)
    shared_dir(spark)
    later = sc.application_features(apps).checkpoint().where("accepted").join(
        apps.select("request_id", F.date_format("received_at", "yyyy-MM").alias("month")), "request_id")
    baseline = ft.training_features(read_transactions(spark, data_dir))
    return mo.feature_drift(baseline, later, MODEL_FEATURES, CODE_FEATURES)


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between the scorecard's risk categories: does the portfolio get better or worse?"""
    features = ft.monthly_features(read_transactions(spark, data_dir))
    card = sc.Scorecard.from_table(read_scorecard(spark, data_dir))
    return mo.category_migration(sc.scored(features, card, ["CustomerId", "month"]))


RISK_MIGRATION_SQL = f"""
WITH {VALID_PAYMENTS},
months AS (SELECT *, row_number() OVER (ORDER BY month) AS k
           FROM (SELECT strftime(t, '%Y-%m') AS month, max(t) AS s FROM valid GROUP BY 1)),
base AS (
    SELECT CustomerId, month, k, coalesce(sum(Amount), 0)::DOUBLE AS T, count(Amount) AS N,
           date_diff('day', max(t)::DATE, s::DATE) AS L, date_diff('day', min(t)::DATE, s::DATE) AS F
    FROM months JOIN valid ON t <= s GROUP BY CustomerId, month, k, s),
feats AS (SELECT CustomerId, month, k, {FEATURES_FROM_BASE} FROM base),
rated AS (SELECT CustomerId, month, k, CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.7 THEN 'Medium' ELSE 'High' END AS c
          FROM {scored_features_sql('feats')}),
moves AS (SELECT now.month, coalesce(before.c, 'New') AS from_category, now.c AS to_category, count(*) AS customers
          FROM rated now LEFT JOIN rated before ON before.CustomerId = now.CustomerId AND before.k = now.k - 1
          GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY month, from_category) AS share FROM moves"""
