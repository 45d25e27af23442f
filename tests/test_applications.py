import math

import pytest
from pyspark.sql import functions as F

from riskweave.operators import scoring as sc
from riskweave.plans import applications as ap
from riskweave.sources import requests as rq
from riskweave.sources.tables import APPLICATIONS_SCHEMA
from tests.support import assert_same_rows, duck

CASES = [
    (ap.validate_profiles, ap.VALIDATE_PROFILES_SQL),
    (ap.expand_profiles, ap.EXPAND_PROFILES_SQL),
    (ap.assess_behaviour_profiles, ap.ASSESS_BEHAVIOUR_PROFILES_SQL),
    (ap.score_customers_from_transactions, ap.SCORE_CUSTOMERS_FROM_TRANSACTIONS_SQL),
    (ap.offers_from_transactions, ap.OFFERS_FROM_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


# Made-up request bodies for the test, including malformed ones.
BODIES = [
    (1, "predict", '{"CustomerId": "CU1", "total_amount": 1500.75, "transaction_count": 12, '
                   '"days_since_last_transaction": 7, "days_since_first_transaction": 365}'),
    (2, "predict", '{"CustomerId": "CU2", "total_amount": "not_a_number", "transaction_count": 5.5, '
                   '"days_since_last_transaction": 7}'),
    (3, "predict_batch", '{"customers": [{"CustomerId": "CU3", "total_amount": "1500", '
                         '"transaction_count": 5.0, "days_since_last_transaction": -7, '
                         '"days_since_first_transaction": 365, "avg_amount": 125.06, "std_amount": 3}, '
                         '{"CustomerId": 7, "total_amount": 1, "transaction_count": "5", '
                         '"days_since_last_transaction": 1, "days_since_first_transaction": null}]}'),
    (4, "predict", '{"CustomerId": "CU4", "total_amount": 1'),
    (5, "predict_batch", '{"customers": []}'),
    (6, "predict_batch", '{"clients": []}'),
    (7, "predict", '{}'),
    (8, "predict", '[1, 2]'),
]


@pytest.fixture(scope="module")
def apps(spark):
    from datetime import datetime
    rows = [(rid, datetime(2025, 12, 1), ep, body) for rid, ep, body in BODIES]
    return spark.createDataFrame(rows, APPLICATIONS_SCHEMA)


def test_parse_keeps_text_as_received(apps):
    got = {(r.request_id, r.item): r for r in rq.parsed_application_requests(apps).collect()}
    assert set(got) == {(1, 0), (2, 0), (3, 0), (3, 1), (7, 0)}
    assert got[(3, 0)].transaction_count == "5.0"
    assert got[(3, 0)].total_amount == "1500"
    assert got[(3, 0)].n_fields == 7
    assert got[(3, 1)].CustomerId == "7"
    assert got[(3, 1)].days_since_first_transaction is None
    assert got[(7, 0)].n_fields == 0


def test_validation_reasons(apps):
    got = {(r.request_id, r.item): r for r in rq.validated_applications(apps).collect()}
    assert got[(1, 0)].accepted and got[(1, 0)].errors == []
    assert got[(2, 0)].errors == ["days_since_first_transaction:missing", "total_amount:type",
                                  "transaction_count:type"]
    assert got[(3, 0)].accepted and got[(3, 0)].customer_id == "CU3"
    assert got[(3, 1)].errors == ["CustomerId:type", "days_since_first_transaction:missing"]
    assert got[(3, 1)].customer_id is None
    assert got[(4, -1)].errors == ["body:invalid_json"]
    assert got[(6, -1)].errors == ["body:shape"]
    assert got[(8, -1)].errors == ["body:shape"]
    assert (5, -1) not in got and (5, 0) not in got
    assert len(got[(7, 0)].errors) == 5


def test_completed_features_example(apps):
    rows = {(r.request_id, r.item): r for r in sc.completed_application_features(apps).collect()}
    r = rows[(1, 0)]
    assert r.avg_amount == pytest.approx(125.0625)
    assert r.log_total_amount == pytest.approx(7.314386, abs=1e-6)
    assert r.log_transaction_count == pytest.approx(2.564949, abs=1e-6)
    assert r.transaction_frequency == pytest.approx(0.033520, abs=1e-6)
    assert r.avg_days_between_transactions == pytest.approx(29.833333, abs=1e-6)
    assert r.customer_tenure_weeks == pytest.approx(52.142857, abs=1e-6)
    assert r.monetary_per_day == pytest.approx(4.192039, abs=1e-6)
    assert (r.amount_category_code, r.tx_count_category_code, r.active_recently) == (2.0, 1.0, 1.0)
    s = rows[(3, 0)]
    assert s.avg_amount == pytest.approx(125.06)          # supplied value kept
    assert s.avg_txn_size == pytest.approx(300.0)         # formula: 1500 / 5
    assert s.days_since_last_transaction == -7.0


def test_batch_summary_law(spark, apps):
    from riskweave.sources.tables import SCORECARD_SCHEMA
    from riskweave.functions.bands import MODEL_FEATURES
    card_rows = [("intercept", 0, 0.0, 1.0, 0.0)] + [
        (f, i + 1, 0.0, 1.0, 0.0) for i, f in enumerate(MODEL_FEATURES)]
    card = sc.Scorecard.from_table(spark.createDataFrame(card_rows, SCORECARD_SCHEMA))
    got = {r.request_id: r for r in sc.batch_summary(apps, card).collect()}
    assert set(got) == {3, 5, 6}
    assert (got[3].total_customers, got[3].scored, got[3].rejected, got[3].high_risk_count) == (2, 1, 1, 1)
    assert got[5].body_ok and got[5].total_customers == 0
    assert not got[6].body_ok and got[6].total_customers == 0
    scored = sc.score_applications(apps, card).collect()
    assert all(r.risk_probability == 0.5 and r.is_high_risk and r.risk_category == "Medium" for r in scored)


def test_offer_examples(spark):
    from riskweave.functions.bands import credit_limit, expected_loss, interest_rate, risk_category
    df = spark.createDataFrame([(75000.0, 0.35), (150000.0, 0.2), (25000.0, 0.8)], "avg double, p double")
    cat = risk_category("p")
    lim = credit_limit(cat, "avg")
    got = df.select(cat.alias("c"), lim.alias("l"), interest_rate("p").alias("r"),
                    expected_loss("p", lim).alias("e")).collect()
    assert [(g.c, g.l) for g in got] == [("Medium", 750000.0), ("Low", 2250000.0), ("High", 125000.0)]
    assert [round(g.r, 6) for g in got] == [13.95, 11.4, 21.6]
    assert [round(g.e, 6) for g in got] == [131250.0, 225000.0, 50000.0]


def _requests(spark, bodies):
    rows = [(i, "predict_batch" if '"customers"' in body else "predict", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, endpoint string, payload string")


RECORD = ('{"CustomerId": "C 1-2", "total_amount": 12345678.90, "transaction_count": 5.0, '
          '"days_since_last_transaction": 0.10, "days_since_first_transaction": "1e2", "note": "9 \\" 8"}')


def test_numbers_keep_their_text(spark):
    from riskweave.sources.requests import parsed_application_requests
    frame = _requests(spark, [RECORD, f'{{"customers": [{RECORD}, {RECORD}]}}'])
    found = parsed_application_requests(frame).collect()
    assert len(found) == 3
    for r in found:
        assert (r.CustomerId, r.total_amount, r.transaction_count, r.days_since_last_transaction,
                r.days_since_first_transaction, r.n_fields) == ("C 1-2", "12345678.90", "5.0", "0.10", "1e2", 6)


def test_nothing_may_follow_a_body_or_a_number(spark):
    from riskweave.sources.requests import validated_applications
    bad = [RECORD + " x", RECORD + RECORD, RECORD + "," + RECORD, "", '{"a": 1']
    frame = _requests(spark, [RECORD, *bad, RECORD.replace('"1e2"', '"5\\n"')])
    found = {r.request_id: (r["item"], r.accepted, r.errors) for r in validated_applications(frame).collect()}
    assert found[0] == (0, True, [])
    assert all(found[i] == (-1, False, ["body:invalid_json"]) for i in range(1, 6))
    assert found[6] == (0, False, ["days_since_first_transaction:type"])


def test_one_pass_summary_agrees_with_single_scores(spark):
    import math

    from riskweave.functions.bands import MODEL_FEATURES
    from riskweave.operators import scoring
    card = scoring.Scorecard(-1.0, {f: (1.0, 2.0, 0.5 if f == "transaction_count" else 0.0) for f in MODEL_FEATURES})
    batch = f'{{"customers": [{RECORD}, {RECORD.replace("5.0", "1")}, {{}}]}}'
    frame = _requests(spark, [RECORD, batch, '{"customers": []}', '{"customers": 1}'])
    scores = {(r.request_id, r["item"]): r.risk_probability for r in scoring.score_applications(frame, card).collect()}
    assert {k: round(p, 9) for k, p in scores.items()} == {
        (0, 0): 0.5, (1, 0): 0.5, (1, 1): round(1 / (1 + math.exp(1)), 9)}
    found = {r.request_id: tuple(r)[1:] for r in scoring.batch_summary(frame, card).collect()}
    assert found == {1: (True, 3, 2, 1, 1), 2: (True, 0, 0, 0, 0), 3: (False, 0, 0, 0, 0)}
