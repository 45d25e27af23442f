"""Banding, pricing and model-feature expressions shared by training and scoring.

One set of expressions serves the training table (built from payments), the
scoring of application records and the behaviour-profile offers, so the three
can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 15 model features, in model order (positions 1..15).
MODEL_FEATURES = [
    "total_amount",
    "avg_amount",
    "log_total_amount",
    "transaction_count",
    "log_transaction_count",
    "avg_txn_size",
    "days_since_last_transaction",
    "days_since_first_transaction",
    "transaction_frequency",
    "avg_days_between_transactions",
    "active_recently",
    "customer_tenure_weeks",
    "monetary_per_day",
    "amount_category_code",
    "tx_count_category_code",
]

# Right-closed band cuts and names: total amount at 100, 500, 2000; payment count at 5, 20, 50.
AMOUNT_CUTS = (100.0, 500.0, 2000.0)
AMOUNT_BAND_NAMES = ("very_low", "low", "medium", "high")
COUNT_CUTS = (5.0, 20.0, 50.0)
COUNT_BAND_NAMES = ("few", "moderate", "many", "very_many")

# Risk bands on the probability: below 0.3 Low, below 0.7 Medium, else High.
RISK_CUTS = (0.3, 0.7)
# Credit pricing: limit = 10 x average amount x band multiplier, clamped; rate = 8 + 17 p percent.
LIMIT_MULTIPLIERS = {"Low": 1.5, "Medium": 1.0, "High": 0.5}
LIMIT_FLOOR, LIMIT_CAP = 50_000.0, 5_000_000.0
RATE_BASE, RATE_SLOPE = 8.0, 17.0
LOSS_GIVEN_DEFAULT = 0.5
ACTIVE_DAYS = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_code(value, cuts) -> Column:
    """Right-closed band code 0..len(cuts); NULL input gives -1."""
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(-1))
    for i, cut in enumerate(cuts):
        expr = expr.when(v <= F.lit(cut), F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def band_name(code, names) -> Column:
    c = _col(code)
    expr = None
    for i, name in enumerate(names):
        expr = (F.when(c == i, F.lit(name)) if expr is None
                else expr.when(c == i, F.lit(name)))
    return expr


def risk_category(p, cuts=RISK_CUTS) -> Column:
    p = _col(p)
    low, high = cuts
    return (F.when(p < F.lit(low), F.lit("Low"))
            .when(p < F.lit(high), F.lit("Medium"))
            .when(p.isNotNull(), F.lit("High")))


def credit_limit(category, avg_amount) -> Column:
    cat = _col(category)
    base = F.lit(10.0) * _col(avg_amount)
    mult = (F.when(cat == "Low", F.lit(LIMIT_MULTIPLIERS["Low"]))
            .when(cat == "Medium", F.lit(LIMIT_MULTIPLIERS["Medium"]))
            .when(cat == "High", F.lit(LIMIT_MULTIPLIERS["High"])))
    raw = base * mult
    # least/greatest skip NULLs, so guard: a NULL limit must stay NULL.
    return F.when(raw.isNotNull(),
                  F.least(F.greatest(raw, F.lit(LIMIT_FLOOR)), F.lit(LIMIT_CAP)))


def interest_rate(p) -> Column:
    return F.lit(RATE_BASE) + F.lit(RATE_SLOPE) * _col(p)


def expected_loss(p, limit, lgd: float = LOSS_GIVEN_DEFAULT) -> Column:
    return _col(p) * _col(limit) * F.lit(lgd)


def derived_feature_columns(total, count, days_last, days_first, clip_log: bool = True) -> dict[str, Column]:
    """The 15 model features from total T, count N and the two day ages.

    avg = T/max(1, N); logs clip at 0; D = max(1, first - last); frequency N/D;
    gap D/max(1, N); active when last <= 30; tenure first/7; per day T/D; bands.
    With ``clip_log=False`` the logs take T and N as they are, so a total
    below -1 has no log (NULL), as in models trained that way.
    """
    def log1p(x):
        return F.log1p(F.greatest(x, F.lit(0.0))) if clip_log else F.log1p(x)

    t = _col(total).cast("double")
    n = _col(count).cast("double")
    last = _col(days_last).cast("double")
    first = _col(days_first).cast("double")
    n1 = F.greatest(n, F.lit(1.0))
    d = F.greatest(first - last, F.lit(1.0))
    return {
        "total_amount": t,
        "avg_amount": t / n1,
        "log_total_amount": log1p(t),
        "transaction_count": n,
        "log_transaction_count": log1p(n),
        "avg_txn_size": t / n1,
        "days_since_last_transaction": last,
        "days_since_first_transaction": first,
        "transaction_frequency": n / d,
        "avg_days_between_transactions": d / n1,
        "active_recently": F.when(last.isNull(), F.lit(None).cast("double"))
                            .otherwise((last <= F.lit(ACTIVE_DAYS)).cast("double")),
        "customer_tenure_weeks": first / F.lit(7.0),
        "monetary_per_day": t / d,
        "amount_category_code": F.when(t.isNotNull(), band_code(t, AMOUNT_CUTS).cast("double")),
        "tx_count_category_code": F.when(n.isNotNull(), band_code(n, COUNT_CUTS).cast("double")),
    }
