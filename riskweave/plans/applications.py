"""Scoring jobs: application requests, behaviour profiles and customer offers.

The scorecard table is loaded once per job; every job is a narrow plan over
its input apart from de-duplicating repeated profile requests and the
per-request counts of the batch summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.operators import features as ft
from riskweave.operators import scoring as sc
from riskweave.plans.sql_common import CUSTOMER_ACTIVITY, TRAINING_FEATURES
from riskweave.session import job_dir, shared_dir
from riskweave.sources import requests as rq
from riskweave.sources.tables import (
    read_applications, read_assessments, read_scorecard, read_transactions)


def _card(spark, data_dir) -> sc.Scorecard:
    return sc.Scorecard.from_table(read_scorecard(spark, data_dir))


def parse_application_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application record with its required fields as received."""
    return rq.parsed_application_requests(read_applications(spark, data_dir))


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance and sorted reasons per record, and per malformed body."""
    return rq.validated_applications(read_applications(spark, data_dir))


def complete_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 model features of every accepted application record."""
    feats = sc.completed_application_features(read_applications(spark, data_dir))
    return feats.drop("customer_id")


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard probability, flag and band of every accepted application record."""
    return sc.score_applications(read_applications(spark, data_dir), _card(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received, scored, rejected and high risk per batch request."""
    return sc.batch_summary(read_applications(spark, data_dir), _card(spark, data_dir))


def score_application_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and score all logged applications; write scored rows, rejects and the summary."""
    apps = read_applications(spark, data_dir)
    card = _card(spark, data_dir)
    out = out_dir or job_dir(spark, "score_application_batch", key=data_dir)
    shared_dir(spark)
    graded = sc.graded_records(apps, card).checkpoint()
    scored = graded.where(F.col("item").isNotNull() & F.col("accepted")).select(
        "request_id", "item", "customer_id", "is_high_risk", "risk_probability", "risk_category")
    # A body that cannot be read is one reject; a well-formed one without records is none.
    bad_body = ~F.col("body_ok")
    rejects = graded.where(bad_body | (F.col("item").isNotNull() & ~F.col("accepted"))).select(
        "request_id", F.when(bad_body, F.lit(-1)).otherwise(F.col("item")).alias("item"), "customer_id",
        F.lit(False).alias("accepted"), F.when(bad_body, F.array("body_error")).otherwise(F.col("errors")).alias("errors"))
    summary = sc.summarize_batches(graded)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/scored")


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance and sorted reasons per distinct behaviour-profile request."""
    return sc.validate_profiles(read_assessments(spark, data_dir))


_PROFILE_ERRORS = """list_sort(list_filter([
    CASE WHEN avg_amount IS NULL THEN 'avg_amount:missing' WHEN avg_amount < 0 THEN 'avg_amount:range' END,
    CASE WHEN frequency IS NULL THEN 'frequency:missing'
         WHEN frequency < 0 OR frequency > 100 THEN 'frequency:range' END,
    CASE WHEN monetary_volatility IS NULL THEN 'monetary_volatility:missing'
         WHEN monetary_volatility < 0 OR monetary_volatility > 1 THEN 'monetary_volatility:range' END,
    CASE WHEN recency IS NULL THEN 'recency:missing' WHEN recency < 0 OR recency > 365 THEN 'recency:range' END,
    CASE WHEN weekend_ratio IS NULL THEN 'weekend_ratio:missing'
         WHEN weekend_ratio < 0 OR weekend_ratio > 1 THEN 'weekend_ratio:range' END], lambda x: x IS NOT NULL))"""

VALIDATE_PROFILES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM assessments)
SELECT request_id, coalesce(customer_id, 'DASHBOARD_USER') AS customer_id,
       len({_PROFILE_ERRORS}) = 0 AS accepted, {_PROFILE_ERRORS} AS errors
FROM r"""


def expand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four application numbers and average amount of every accepted profile."""
    return sc.expand_profiles(read_assessments(spark, data_dir))


EXPAND_PROFILES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM assessments),
ok AS (SELECT * FROM r WHERE len({_PROFILE_ERRORS}) = 0)
SELECT request_id, coalesce(customer_id, 'DASHBOARD_USER') AS customer_id,
       avg_amount * greatest(floor(frequency * 6), 1) AS total_amount,
       greatest(floor(frequency * 6), 1)::BIGINT AS transaction_count,
       recency AS days_since_last_transaction,
       greatest(180, recency + 180)::DOUBLE AS days_since_first_transaction,
       avg_amount
FROM ok"""


def assess_behaviour_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit offers for valid profile requests; rejected requests are written with reasons."""
    asm = read_assessments(spark, data_dir)
    out = out_dir or job_dir(spark, "assess_behaviour_profiles", key=data_dir)
    offers = sc.assess_profiles(asm, _card(spark, data_dir))
    rejected = sc.validate_profiles(asm).where(~F.col("accepted"))
    offers.write.mode("overwrite").parquet(f"{out}/offers")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/offers")


def scored_features_sql(features_rel: str) -> str:
    """SQL computing p from a relation with the 15 features and the scorecard table."""
    terms = " + ".join(
        f"(SELECT weight FROM scorecard WHERE feature = '{f}') * "
        f"({f} - (SELECT center FROM scorecard WHERE feature = '{f}')) / "
        f"(SELECT scale FROM scorecard WHERE feature = '{f}')" for f in MODEL_FEATURES)
    return f"""(SELECT *, 1 / (1 + exp(-((SELECT weight FROM scorecard WHERE feature = 'intercept') + {terms})))
                AS p FROM {features_rel})"""


_OFFER_COLUMNS = """p AS risk_score,
       CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.7 THEN 'Medium' ELSE 'High' END AS category,
       least(greatest(10 * avg_amount * CASE WHEN p < 0.3 THEN 1.5 WHEN p < 0.7 THEN 1.0 ELSE 0.5 END,
                      50000), 5000000) AS credit_limit,
       p AS pd,
       8 + 17 * p AS interest_rate,
       p * least(greatest(10 * avg_amount * CASE WHEN p < 0.3 THEN 1.5 WHEN p < 0.7 THEN 1.0 ELSE 0.5 END,
                          50000), 5000000) * 0.5 AS expected_loss"""

_PROFILE_FEATURES = """
    SELECT *, T::DOUBLE AS total_amount, avg_amount AS avg_amount_in,
           ln(1 + greatest(T, 0)) AS log_total_amount, N::DOUBLE AS transaction_count,
           ln(1 + greatest(N, 0)) AS log_transaction_count, T / greatest(N, 1) AS avg_txn_size,
           L AS days_since_last_transaction, F AS days_since_first_transaction,
           N / greatest(F - L, 1) AS transaction_frequency,
           greatest(F - L, 1) / greatest(N, 1) AS avg_days_between_transactions,
           CASE WHEN L <= 30 THEN 1.0 ELSE 0.0 END AS active_recently,
           F / 7.0 AS customer_tenure_weeks, T / greatest(F - L, 1) AS monetary_per_day,
           (CASE WHEN T <= 100 THEN 0 WHEN T <= 500 THEN 1 WHEN T <= 2000 THEN 2 ELSE 3 END)::DOUBLE
               AS amount_category_code,
           (CASE WHEN N <= 5 THEN 0 WHEN N <= 20 THEN 1 WHEN N <= 50 THEN 2 ELSE 3 END)::DOUBLE
               AS tx_count_category_code
    FROM (SELECT *, avg_amount * greatest(floor(frequency * 6), 1) AS T,
                 greatest(floor(frequency * 6), 1) AS N, recency AS L,
                 greatest(180, recency + 180) AS F FROM ok)"""

ASSESS_BEHAVIOUR_PROFILES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM assessments),
ok AS (SELECT * FROM r WHERE len({_PROFILE_ERRORS}) = 0),
feats AS ({_PROFILE_FEATURES}),
s AS {scored_features_sql('feats')}
SELECT request_id, coalesce(customer_id, 'DASHBOARD_USER') AS customer_id, {_OFFER_COLUMNS}
FROM s"""


def score_customers_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard probability, flag and band of every customer's payment history."""
    feats = ft.training_features(read_transactions(spark, data_dir))
    return sc.scored(feats, _card(spark, data_dir), ["CustomerId"]).select(
        "CustomerId", "risk_probability", "is_high_risk", "risk_category")


SCORE_CUSTOMERS_FROM_TRANSACTIONS_SQL = f"""
WITH {TRAINING_FEATURES},
s AS {scored_features_sql('tf')}
SELECT CustomerId, p AS risk_probability, p >= 0.5 AS is_high_risk,
       CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.7 THEN 'Medium' ELSE 'High' END AS risk_category
FROM s"""


def _profile_rule_failures(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("errors", sc.profile_errors(profiles))


def offers_from_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit offers priced straight from payments; customers left out are written with rules."""
    profiles = _profile_rule_failures(ft.behaviour_profile(read_transactions(spark, data_dir)))
    out = out_dir or job_dir(spark, "offers_from_transactions", key=data_dir)
    offers = sc.price_offers(profiles.where(F.size("errors") == 0), _card(spark, data_dir),
                             ["CustomerId"])
    profiles.where(F.size("errors") > 0).select("CustomerId", "errors") \
        .write.mode("overwrite").parquet(f"{out}/left_out")
    return offers


OFFERS_FROM_TRANSACTIONS_SQL = f"""
WITH {CUSTOMER_ACTIVITY},
bp AS (
    SELECT CustomerId,
           ((epoch_us((SELECT s FROM snap)) - epoch_us(last_t)) // 86400000000)::DOUBLE AS recency,
           30.0 * n_amounts / greatest(date_diff('day', first_t::DATE, last_t::DATE), 1) AS frequency,
           CASE WHEN std_amount IS NULL OR mean_abs_amount IS NULL OR mean_abs_amount = 0 THEN 0.0
                ELSE least(1.0, std_amount / mean_abs_amount) END AS monetary_volatility,
           mean_abs_amount AS avg_amount,
           weekend_rows / n_rows AS weekend_ratio
    FROM act),
ok AS (SELECT * FROM bp WHERE len({_PROFILE_ERRORS}) = 0),
feats AS ({_PROFILE_FEATURES}),
s AS {scored_features_sql('feats')}
SELECT CustomerId, {_OFFER_COLUMNS}
FROM s"""


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit offered each month by risk category and in all: limits and expected loss."""
    asm = read_assessments(spark, data_dir).dropDuplicates(["request_id"])
    offers = sc.assess_profiles(asm, _card(spark, data_dir)).join(
        asm.select("request_id", F.date_format("received_at", "yyyy-MM").alias("month")), "request_id")
    sums = offers.select("month", F.explode(F.array("category", F.lit("All"))).alias("category"),
                         "credit_limit", "expected_loss", "pd").groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("credit_limit").alias("total_limit"),
        F.sum("expected_loss").alias("total_expected_loss"), F.avg("pd").alias("mean_pd"))
    return sums.withColumn("loss_rate", F.try_divide("total_expected_loss", "total_limit"))
