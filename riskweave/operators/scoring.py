"""Scorecard scoring, behaviour-profile expansion and credit pricing.

The scorecard is a fixed 16-row logistic model (an intercept and 15 weighted,
standardised features).  It is read once per job and folded into one column
expression, so scoring is a narrow projection with no shuffle and no Python on
the executors; batch and streaming jobs share the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.bands import (
    MODEL_FEATURES, credit_limit, derived_feature_columns, expected_loss,
    interest_rate, risk_category)
from riskweave.sources.requests import OPTIONAL_FEATURES, checked_records

DEFAULT_CUSTOMER = "DASHBOARD_USER"
HIGH_RISK_THRESHOLD = 0.5

# Meant ranges of the behaviour-profile inputs, inclusive (None: no upper bound).
PROFILE_RANGES = {
    "avg_amount": (0.0, None),
    "frequency": (0.0, 100.0),
    "monetary_volatility": (0.0, 1.0),
    "recency": (0.0, 365.0),
    "weekend_ratio": (0.0, 1.0),
}
# A profile covers six months of payments.
PROFILE_MONTHS = 6
PROFILE_MIN_TENURE_DAYS = 180.0


class Scorecard:
    """The logistic scorecard: bias plus, per feature, center, scale and weight."""

    def __init__(self, bias: float, terms: dict[str, tuple[float, float, float]]):
        missing = [f for f in MODEL_FEATURES if f not in terms]
        if missing:
            raise ValueError(f"scorecard lacks features: {missing}")
        self.bias = bias
        self.terms = terms

    @classmethod
    def from_table(cls, scorecard: DataFrame) -> "Scorecard":
        """Load the fixed-size scorecard table (one row per term) once per job."""
        known = F.col("feature").isin("intercept", *MODEL_FEATURES)
        rows = scorecard.where(known).select("feature", "center", "scale", "weight").collect()
        bias = None
        terms = {}
        for r in rows:
            if r["feature"] == "intercept":
                bias = float(r["weight"])
            else:
                terms[r["feature"]] = (float(r["center"]), float(r["scale"]), float(r["weight"]))
        if bias is None:
            raise ValueError("scorecard has no intercept row")
        return cls(bias, terms)

    def z(self, feature: str, x: Column) -> Column:
        center, scale, _ = self.terms[feature]
        return (x - F.lit(center)) / F.lit(scale)

    def logit(self, cols: dict[str, Column]) -> Column:
        expr = F.lit(self.bias)
        for f in MODEL_FEATURES:
            expr = expr + F.lit(self.terms[f][2]) * self.z(f, cols[f])
        return expr

    def probability(self, cols: dict[str, Column]) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(cols)))


def scored(df: DataFrame, card: Scorecard, keep: list[str]) -> DataFrame:
    """Score rows holding the 15 model features: probability, flag and band."""
    p = card.probability({f: F.col(f) for f in MODEL_FEATURES})
    return (df.select(*keep, p.alias("risk_probability"))
              .withColumn("is_high_risk", F.col("risk_probability") >= F.lit(HIGH_RISK_THRESHOLD))
              .withColumn("risk_category", risk_category("risk_probability")))


def _complete(recs: DataFrame) -> dict[str, Column]:
    """The 15 features of checked records, null for rejected ones; supplied optional values stay."""
    number = lambda name: F.when(F.col("accepted"), F.col(name)).try_cast("double")
    derived = derived_feature_columns(*[number(f) for f in (
        "total_amount", "transaction_count", "days_since_last_transaction", "days_since_first_transaction")])
    return {f: F.coalesce(number(f), derived[f]) if f in OPTIONAL_FEATURES else derived[f] for f in MODEL_FEATURES}


def completed_application_features(applications: DataFrame) -> DataFrame:
    """Accepted records with all 15 features; supplied optional values are kept."""
    recs = checked_records(applications).where("accepted")
    return recs.select("request_id", "item", "customer_id", *[c.alias(f) for f, c in _complete(recs).items()])


def application_features(applications: DataFrame) -> DataFrame:
    """Every record with all 15 features, null unless ``accepted``."""
    recs = checked_records(applications)
    return recs.select("request_id", "item", "accepted", *[c.alias(f) for f, c in _complete(recs).items()])


def score_applications(applications: DataFrame, card: Scorecard) -> DataFrame:
    feats = completed_application_features(applications)
    return scored(feats, card, ["request_id", "item", "customer_id"]).select(
        "request_id", "item", "customer_id", "is_high_risk", "risk_probability", "risk_category")


def graded_records(applications: DataFrame, card: Scorecard) -> DataFrame:
    """Every record, accepted or not, with its errors and score: each body is parsed once.

    A request without records has one row with a null item.
    """
    recs = checked_records(applications, all_requests=True)
    keep = ["request_id", "item", "endpoint", "body_ok", "body_error", "customer_id", "accepted", "errors"]
    return scored(recs.select(*keep, *[c.alias(f) for f, c in _complete(recs).items()]), card, keep)


def summarize_batches(graded: DataFrame) -> DataFrame:
    """Per batch request: records received, scored, rejected and found high risk."""
    received = F.col("item").isNotNull()
    return graded.where(F.col("endpoint") == "predict_batch").groupBy("request_id").agg(
        F.bool_and("body_ok").alias("body_ok"),
        F.count("item").alias("total_customers"),
        F.count_if(received & F.col("accepted")).alias("scored"),
        F.count_if(received & ~F.col("accepted")).alias("rejected"),
        F.count_if(received & F.col("accepted") & F.col("is_high_risk")).alias("high_risk_count"))


def batch_summary(applications: DataFrame, card: Scorecard) -> DataFrame:
    return summarize_batches(graded_records(applications.where(F.col("endpoint") == "predict_batch"), card))


def profile_errors(prof: DataFrame) -> Column:
    """Sorted '<field>:missing' / '<field>:range' errors of a behaviour profile."""
    errs = []
    for name, (lo, hi) in PROFILE_RANGES.items():
        c = F.col(name)
        out_of_range = c < F.lit(lo)
        if hi is not None:
            out_of_range = out_of_range | (c > F.lit(hi))
        errs.append(F.when(c.isNull(), F.lit(f"{name}:missing"))
                    .when(out_of_range, F.lit(f"{name}:range")))
    return F.array_sort(F.array_compact(F.array(*errs)))


def validate_profiles(assessments: DataFrame) -> DataFrame:
    """One row per distinct request with acceptance and errors."""
    req = assessments.dropDuplicates(["request_id"])
    return req.select(
        "request_id",
        F.coalesce(F.col("customer_id"), F.lit(DEFAULT_CUSTOMER)).alias("customer_id"),
        profile_errors(req).alias("errors"),
    ).select("request_id", "customer_id", (F.size("errors") == 0).alias("accepted"), "errors")


def expanded_profile_columns() -> dict[str, Column]:
    """Profile -> the four required application numbers plus the average amount."""
    count = F.greatest(F.floor(F.col("frequency") * F.lit(PROFILE_MONTHS)), F.lit(1)).cast("bigint")
    return {
        "total_amount": F.col("avg_amount") * count,
        "transaction_count": count,
        "days_since_last_transaction": F.col("recency"),
        "days_since_first_transaction": F.greatest(F.lit(PROFILE_MIN_TENURE_DAYS),
                                                   F.col("recency") + F.lit(PROFILE_MIN_TENURE_DAYS)),
        "avg_amount": F.col("avg_amount"),
    }


def accepted_profiles(assessments: DataFrame) -> DataFrame:
    req = assessments.dropDuplicates(["request_id"])
    return (req.withColumn("errors", profile_errors(req))
               .where(F.size("errors") == 0)
               .withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(DEFAULT_CUSTOMER))))


def expand_profiles(assessments: DataFrame) -> DataFrame:
    exp = expanded_profile_columns()
    return accepted_profiles(assessments).select(
        "request_id", "customer_id", *[c.alias(n) for n, c in exp.items()])


def profile_features() -> dict[str, Column]:
    """The 15 model features of a behaviour profile; its average amount counts as supplied."""
    exp = expanded_profile_columns()
    feats = derived_feature_columns(exp["total_amount"], exp["transaction_count"],
                                    exp["days_since_last_transaction"],
                                    exp["days_since_first_transaction"])
    return feats | {"avg_amount": F.coalesce(F.col("avg_amount"), feats["avg_amount"])}


def price(scored: DataFrame, keep: list[str]) -> DataFrame:
    """The offer for each row with a default probability ``p`` and an ``avg_amount``."""
    cat = risk_category("p")
    limit = credit_limit(cat, "avg_amount")
    return scored.select(
        *keep,
        F.col("p").alias("risk_score"),
        cat.alias("category"),
        limit.alias("credit_limit"),
        F.col("p").alias("pd"),
        interest_rate("p").alias("interest_rate"),
        expected_loss("p", limit).alias("expected_loss"),
    )


def price_offers(profiles: DataFrame, card: Scorecard, keep: list[str]) -> DataFrame:
    """Offers for valid profiles (columns recency, frequency, avg_amount, ...)."""
    return price(profiles.select(*keep, "avg_amount", card.probability(profile_features()).alias("p")), keep)


def assess_profiles(assessments: DataFrame, card: Scorecard) -> DataFrame:
    return price_offers(accepted_profiles(assessments), card, ["request_id", "customer_id"])
