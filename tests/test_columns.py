import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.operators import columns as co
from riskweave.operators import features as ft
from riskweave.sources.tables import (
    TRANSACTIONS_SCHEMA, read_feature_list, read_payments_csv, read_stage_table, read_transactions, write_feature_list)


def test_fallback_label_order(spark):
    both = spark.createDataFrame([(1, 0, -5.0)], "label int, FraudResult int, Amount double")
    assert co.fallback_label(both).first().label == 1
    fraud = spark.createDataFrame([(1, -5.0)], "FraudResult int, Amount double")
    assert co.fallback_label(fraud).first().label == 1
    amounts = spark.createDataFrame([(-5.0,), (3.0,), (None,)], "Amount double")
    assert [r.label for r in co.fallback_label(amounts).collect()] == [1, 0, 0]
    with pytest.raises(ValueError):
        co.fallback_label(spark.createDataFrame([(1,)], "x int"))


def test_to_epoch_days(spark):
    rows = [("2019-01-02", "x", "2019-01-01T10:00:00Z"), ("02019-01-04", "y", None),
            ("N/A", "z", "2019-01-03 23:59:59"), (None, "w", "bad")]
    df = spark.createDataFrame(rows, "last_transaction_date string, name string, TransactionStartTime string")
    assert co.date_text_columns(df) == ["last_transaction_date", "TransactionStartTime"]
    got = co.to_epoch_days(df).collect()

    def day(y, m, d):
        return float((date(y, m, d) - date(1970, 1, 1)).days)

    # Two readable values per column; the rest take the median of those two.
    assert [r.last_transaction_date for r in got] == [day(2019, 1, 2), day(2019, 1, 4), day(2019, 1, 3), day(2019, 1, 3)]
    assert [r.TransactionStartTime for r in got] == [day(2019, 1, 1), day(2019, 1, 2), day(2019, 1, 3), day(2019, 1, 2)]
    assert [r.name for r in got] == ["x", "y", "z", "w"]


def test_select_and_align_features(spark):
    df = spark.createDataFrame([("c1", "12.5", 3, "oops")], "CustomerId string, a string, b int, c string")
    sel = co.select_features(df, ["c", "missing", "a", "b"], keep=["CustomerId"])
    assert sel.columns == ["CustomerId", "c", "a", "b"]
    r = sel.first()
    assert (r.c, r.a, r.b) == (None, 12.5, 3.0)
    al = co.align_features(df.select("CustomerId", "b"), ["x", "b"], keep=["CustomerId"])
    assert al.columns == ["CustomerId", "x", "b"]
    assert tuple(al.first()) == ("c1", 0.0, 3.0)


def test_training_feature_bases(spark, sf0001):
    txn = read_transactions(spark, sf0001)
    age = {r.CustomerId: r for r in ft.training_features(txn).collect()}
    epoch = {r.CustomerId: r for r in ft.training_features(txn, date_basis="epoch", clip_log=False).collect()}
    assert age.keys() == epoch.keys()
    for k, a in age.items():
        e = epoch[k]
        # Epoch days are far from ages; spans computed from them collapse to one day.
        assert e.days_since_first_transaction <= e.days_since_last_transaction
        assert e.transaction_frequency == e.transaction_count
        if a.total_amount is not None and a.total_amount >= 0:
            assert e.log_total_amount == pytest.approx(a.log_total_amount)
        elif a.total_amount is not None and a.total_amount < -1:
            assert e.log_total_amount is None or math.isnan(e.log_total_amount)
    with pytest.raises(ValueError):
        ft.training_features(txn, date_basis="weeks")
    assert ft.training_features(txn).columns == ["CustomerId", *MODEL_FEATURES]


def test_feature_list_round_trip(spark, tmp_path):
    names = ["b_WOE", "a_WOE", "c_WOE"]
    path = str(tmp_path / "features")
    assert [r.feature for r in write_feature_list(spark, names, path).orderBy("position").collect()] == names
    assert read_feature_list(spark, path) == names
    with pytest.raises(FileNotFoundError):
        read_stage_table(spark, str(tmp_path / "absent"))


def test_model_inputs_of_an_unknown_table(spark):
    from riskweave.operators.columns import model_inputs
    rows = [("a", "1.5", 2.0, "x", None), ("b", " -2e1 ", None, "y", None), ("c", "unknown", 4.0, None, None),
            ("d", "7d", float("nan"), "z", None), ("e", "NaN", 9.0, "z", None)]
    table = spark.createDataFrame(rows, "id string, f string, h double, other string, g double")
    found = model_inputs(table, ["h", "missing", "f", "g"], "id")
    assert found.columns == ["id", "h", "f", "g"]
    assert sorted(map(tuple, found.collect())) == [
        ("a", 2.0, 1.5, None), ("b", 4.0, -20.0, None), ("c", 4.0, -9.25, None), ("d", 4.0, -9.25, None), ("e", 9.0, -9.25, None)]


def test_model_inputs_compute_their_table_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(i):
        seen.add(1)
        return float(i)

    table = spark.range(5).select(F.col("id").cast("string").alias("id"), counted("id").alias("f"))
    assert co.model_inputs(table, ["f"], "id").count() == 5
    assert seen.value == 5


@pytest.mark.parametrize("odd, shared", [
    ("plain", True), ('with "quotes", and commas', True), ("two\nlines", False), ('an end"\n"and a start', False), ("a\rreturn", False)])
def test_csv_files_are_shared_by_tasks_where_lines_are_records(spark, tmp_path, odd, shared):
    # Made up for the test.
    rows = spark.range(500).select(*[
        (F.col("id") if f.name == "TransactionId" else F.when(F.col("id") == 300, odd).otherwise("x") if f.name == "ProductId"
         else F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTIONS_SCHEMA]).coalesce(1)
    rows.write.option("header", True).option("escape", '"').csv(str(tmp_path / "export"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = read_payments_csv(spark, str(tmp_path / "export"))
        assert (found.rdd.getNumPartitions() > 1) == shared
        assert sorted(found.select("TransactionId", "ProductId").collect()) == sorted(rows.select("TransactionId", "ProductId").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
