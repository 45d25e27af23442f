import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskweave.operators import features as ft
from riskweave.operators import monitoring as mo
from riskweave.plans import applications as ap
from riskweave.plans import modelling as md
from riskweave.plans import monitoring as mn
from riskweave.sources.tables import read_applications, read_feature_list, read_transactions
from tests.support import assert_same_rows, duck

DAYS = timedelta(days=30)


def test_window_bounds(spark):
    at = datetime(2024, 3, 1)
    times = [at, at + timedelta(microseconds=1), at + DAYS, at + DAYS, at + DAYS + timedelta(microseconds=1)]
    payments = spark.createDataFrame([("a", t, i % 2) for i, t in enumerate(times)],
                                     "CustomerId string, event_time timestamp, FraudResult int")
    probes = spark.createDataFrame([(1, "a", at), (2, "a", at + DAYS), (3, "b", at), (4, None, at)],
                                   "id int, customer_id string, at timestamp")
    got = {r.id: (r.payments, r.fraud_payments) for r in mo.payments_after(probes, payments, 30).collect()}
    assert got == {1: (3, 2), 2: (1, 0), 3: (0, 0), 4: (0, 0)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_backtest_scorecard_equals_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    paid = {}
    for r in ft.with_event_time(read_transactions(spark, data_dir)).where("is_valid").collect():
        paid[r.TransactionId] = (r.CustomerId, r.event_time, r.FraudResult)
    received = {r.request_id: r.received_at for r in read_applications(spark, data_dir).collect()}
    latest = max((t for _, t, _ in paid.values()), default=None)
    want = {}
    for r in ap.score_applications(spark, data_dir).collect():
        at = received[r.request_id]
        found = [fraud for customer, t, fraud in paid.values() if customer == r.customer_id and at < t <= at + DAYS]
        want[r.request_id, r.item] = (len(found), sum(found), latest is not None and at + DAYS <= latest)
    got = mn.backtest_scorecard(spark, data_dir).collect()
    assert {(r.request_id, r.item): (r.payments, r.fraud_payments, r.window_complete) for r in got} == want
    assert len(got) == len(want)


def test_drift_of_shares(spark):
    baseline = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0), (0.0, 2.0), (1.0, 2.0)], "code double, size double")
    rows = [("2024-01", c, s) for c, s in [(0.0, 1.0), (0.0, 0.5), (0.0, 9.0), (1.0, 9.0)]]
    later = spark.createDataFrame(rows + [("2024-02", 2.0, 1.0)], "month string, code double, size double")
    got = {(r.month, r.feature): (r.records, r.drift) for r in
           mo.feature_drift(baseline, later, ["code", "size"], ["code"]).collect()}
    assert got["2024-01", "code"] == (4, pytest.approx(0.274653, abs=1e-6))
    assert got["2024-01", "size"] == (4, pytest.approx(0, abs=1e-9))
    missing = -0.5 * math.log(1e-10 / 0.5) * 2 + math.log(1 / 1e-10)
    assert got["2024-02", "code"] == (1, pytest.approx(missing, rel=1e-6))


def test_feature_drift_on_data(spark, sf0001):
    got = mn.feature_drift(spark, sf0001).collect()
    months = Counter(r.month for r in got)
    assert months and set(months.values()) == {15} and all(r.drift >= -1e-12 for r in got)
    assert sum(r.records for r in got) == 15 * ap.complete_application_features(spark, sf0001).count()


def test_backtest_proxy_label_laws(spark, sf0001):
    got = mn.backtest_proxy_label(spark, sf0001).collect()
    txn = ft.with_event_time(read_transactions(spark, sf0001)).where("is_valid")
    cut = txn.agg(F.max("event_time")).first()[0] - DAYS
    earlier = {r.CustomerId for r in txn.where(F.col("event_time") <= cut).collect()}
    later = txn.where(F.col("event_time") > cut).collect()
    assert sum(r.customers for r in got) == len(earlier)
    assert sum(r.returned for r in got) == len(earlier & {r.CustomerId for r in later})
    assert sum(r.fraud_customers for r in got) == len(earlier & {r.CustomerId for r in later if r.FraudResult == 1})
    assert all(r.return_share == r.returned / r.customers for r in got)


def test_woe_model_selection(spark, sf0001, tmp_path):
    board = md.woe_model_selection(spark, sf0001, str(tmp_path)).collect()
    names = read_feature_list(spark, f"{tmp_path}/feature_list")
    assert len(board) == 3 and sum(r.is_best for r in board) == 1
    assert {r.n_features for r in board} == {len(names)} and all(n.endswith("_WOE") for n in names)
    assert max(r.roc_auc for r in board if r.roc_auc is not None) >= 0.5


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_risk_migration_equals_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(mn.risk_migration(spark, data_dir), duck(data_dir, mn.RISK_MIGRATION_SQL))


def test_a_customer_keeps_a_standing_in_months_without_payments(spark):
    rows = [("a", "2024-01-31T23:59:59Z", 10.0), ("b", "2024-02-01T00:00:00Z", float("nan")), ("b", "2024-05-02T00:00:00Z", 5.0),
            ("a", "2024-05-01T00:00:00Z", -4.0), ("c", "unreadable", 1.0)]
    got = ft.monthly_features(spark.createDataFrame(rows, "CustomerId string, TransactionStartTime string, Amount double"))
    assert {(r.CustomerId, r.month): (r.total_amount, r.transaction_count, r.days_since_last_transaction)
            for r in got.collect()} == {
        ("a", "2024-01"): (10, 1, 0), ("a", "2024-02"): (10, 1, 1), ("a", "2024-05"): (6, 2, 1),
        ("b", "2024-02"): (0, 0, 0), ("b", "2024-05"): (5, 1, 0)}


def test_moves_between_categories(spark):
    rows = [("a", "2024-01", "Low"), ("a", "2024-02", "High"), ("b", "2024-01", "Low"), ("b", "2024-02", "Low"), ("c", "2024-02", "Low")]
    got = mo.category_migration(spark.createDataFrame(rows, "CustomerId string, month string, risk_category string"))
    assert sorted(map(tuple, got.collect())) == [
        ("2024-01", "New", "Low", 2, 1.0), ("2024-02", "Low", "High", 1, 0.5), ("2024-02", "Low", "Low", 1, 0.5),
        ("2024-02", "New", "Low", 1, 1.0)]
