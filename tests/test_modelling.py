import math
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.operators import sampling as sm
from riskweave.operators import training as tr
from riskweave.plans import modelling as md
from tests.support import duck


def test_class_quotas():
    assert sm.class_quotas({0: 80, 1: 20}, 0.2) == {0: 16, 1: 4}
    q = sm.class_quotas({0: 7, 1: 3}, 0.2)
    assert sum(q.values()) == 2 and q == {0: 1, 1: 1}
    q = sm.class_quotas({0: 5, 1: 5}, 0.25)
    assert q == {0: 2, 1: 1}


def test_split_sizes_and_stability(spark):
    df = spark.createDataFrame([(f"C{i:03d}", 1 if i % 10 == 0 else 0) for i in range(100)],
                               "CustomerId string, label int")
    a = sm.stratified_split(df, "CustomerId", "label")
    b = sm.stratified_split(df.repartition(7), "CustomerId", "label")
    ta = {r.CustomerId for r in a.where("split = 'test'").collect()}
    tb = {r.CustomerId for r in b.where("split = 'test'").collect()}
    assert ta == tb and len(ta) == 20
    assert a.where("split = 'test' AND label = 1").count() == 2


def test_stratified_split_on_data(spark, sf001):
    got = md.stratified_split(spark, sf001).toPandas()
    n = len(got)
    assert (got.split == "test").sum() == math.ceil(0.2 * n)
    assert set(got.columns) == {"CustomerId", "label", "split"}


def test_balanced_weights_law(spark, sf001):
    rows = md.balanced_weights(spark, sf001).collect()
    n = duck(sf001, "SELECT count(DISTINCT CustomerId) AS n FROM transactions").n[0]
    assert sum(r.n_class * r.weight for r in rows) == pytest.approx(sum(r.n_class for r in rows))


def test_fit_logistic_stationary(spark, sf001):
    coef = {r.term: r.coefficient for r in md.fit_logistic(spark, sf001).collect()}
    assert list(coef)[0] == "intercept" and len(coef) == 16
    cust = md._fraud_customers(spark, sf001).toPandas()
    x = cust[MODEL_FEATURES].to_numpy(dtype=float)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    y = cust["label"].to_numpy()
    n = len(y)
    counts = {c: (y == c).sum() for c in set(y)}
    w = np.array([n / (len(counts) * counts[c]) for c in y])
    b = coef["intercept"]
    beta = np.array([coef[f] for f in MODEL_FEATURES])
    p = 1 / (1 + np.exp(-(b + z @ beta)))
    g_b = (w * (p - y)).sum()
    g = beta + z.T @ (w * (p - y))
    assert abs(g_b) < 1e-6 * n and np.abs(g).max() < 1e-6 * n


def test_training_and_selection(spark, sf001, tmp_path):
    board = md.train_and_select_model(spark, sf001, str(tmp_path / "train")).collect()
    assert sorted(r.model for r in board) == ["gradient_boosting", "logistic_regression", "random_forest"]
    assert sum(r.is_best for r in board) == 1
    best = [r for r in board if r.is_best][0]
    assert best.roc_auc == max(r.roc_auc for r in board) and best.roc_auc >= 0.8
    assert all(r.n_features == 15 for r in board)
    prep = md.prepare_training(spark, sf001).toPandas()
    tr = np.stack(prep[prep.split == "train"].features.to_numpy())
    assert np.allclose(tr.mean(axis=0), 0, atol=1e-9)
    assert np.all((np.abs(tr.std(axis=0) - 1) < 1e-9) | (tr.std(axis=0) == 0))
    forest = md.fit_forest(spark, sf001).toPandas()
    assert forest.p.between(0, 1).all()
    assert len(forest) == (prep.split == "test").sum()
    boost = md.fit_boosting(spark, sf001).toPandas()
    assert ((boost.p > 0) & (boost.p < 1)).all()
    imp = md.feature_importance(spark, sf001).toPandas()
    for m, g in imp.groupby("model"):
        assert g.importance.sum() == pytest.approx(1.0) and (g.importance >= 0).all()
        assert sorted(g["rank"]) == list(range(1, 16))
    same = md.save_load_model(spark, sf001, str(tmp_path / "saved")).toPandas()
    assert (same.p_before == same.p_after).all() and (same.n_features == 15).all()
    log1 = md.log_training_runs(spark, sf001, str(tmp_path / "log")).toPandas()
    log2 = md.log_training_runs(spark, sf001, str(tmp_path / "log")).toPandas()
    assert log2.run_id.nunique() == 2 and len(log2) == 2 * len(log1)
    auc = log1[(log1.model == best.model) & (log1.key == "roc_auc")].value.iloc[0]
    assert float(auc) == pytest.approx(best.roc_auc)


def test_changed_payments_are_noticed_without_reading_them(spark, tmp_path):
    (tmp_path / "transactions.parquet").mkdir()
    part = tmp_path / "transactions.parquet" / "part.parquet"
    made = []
    # Made up for the test: no table at all, so reading it would fail.
    for text in ("one", "one", "three"):
        if not part.exists() or part.read_text() != text:
            part.write_text(text)
        md._once(spark, str(tmp_path), "step", lambda: made.append(text))
    assert made == ["one", "three"]


@pytest.mark.parametrize("name", ["logistic_regression", "gradient_boosting"])
def test_counted_rows_teach_what_single_ones_do(spark, name):
    kinds = [(0.0, 1.5, 0, 40), (0.0, 1.5, 1, 5), (2.0, 1.5, 0, 10), (2.0, -1.0, 1, 30), (5.0, -1.0, 0, 3), (5.0, -1.0, 1, 9)]
    counted = spark.createDataFrame(kinds, "a double, b double, label int, copies bigint").withColumn("weight", F.lit(2.0))
    single = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")
    counted = counted.withColumn("weight", F.col("weight") * F.col("copies"))
    scalers = [tr.Scaler.fit(single, ["a", "b"]), tr.Scaler.fit_counted(counted, ["a", "b"])]
    assert scalers[0].mus == pytest.approx(scalers[1].mus) and scalers[0].sigmas == pytest.approx(scalers[1].sigmas)
    one, other = (tr.fit_model(name, rows, scaler) for rows, scaler in zip((single, counted), scalers))
    p, q = ({(r.a, r.b): r.p for r in tr.class1_probability(m, counted, ["a", "b"]).collect()} for m in (one, other))
    assert p == pytest.approx(q, abs=1e-6) and len(set(p.values())) > 1
    assert tr.evaluate(tr.class1_probability(one, single, ["label"])) == pytest.approx(
        tr.evaluate(tr.class1_probability(one, counted, ["label", "copies"])))


def test_models_are_fitted_side_by_side(spark):
    all_started = Barrier(len(tr.MODEL_ORDER), timeout=20)

    def fit(name):
        all_started.wait()
        raise ValueError(name)

    run = md._compete(spark.range(1), fit)
    assert run["failures"] == {name: repr(ValueError(name)) for name in tr.MODEL_ORDER}
    assert run["best"] is None and not run["models"] and not run["results"]


def test_tree_models_for_importance_are_fitted_side_by_side(spark, monkeypatch):
    both_started = Barrier(2, timeout=20)
    monkeypatch.setattr(md, "_prepared", lambda spark, data_dir: None)
    monkeypatch.setattr(md, "_model", lambda spark, data_dir, name: both_started.wait())
    monkeypatch.setattr(tr, "importances", lambda model, name: [(name, "a", 0.25), (name, "b", 0.75)])
    ranked = [(r.model, r.feature, r["rank"]) for r in md.feature_importance(spark, "none").collect()]
    assert ranked == [("random_forest", "b", 1), ("random_forest", "a", 2),
                      ("gradient_boosting", "b", 1), ("gradient_boosting", "a", 2)]
