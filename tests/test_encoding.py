"""Encoded payments and exact quantiles against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import preprocess as pp
from riskweave.operators import profile as pf
from riskweave.plans import profiling, segmentation
from riskweave.sources.tables import read_transactions


def test_encoded_payments(spark, sf0001, tmp_path):
    segmentation.build_customer_features(spark, sf0001, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/encoded_payments").toPandas().set_index("TransactionId").sort_index()
    raw = pp.encoder_inputs(read_transactions(spark, sf0001)).toPandas()
    encoded = profiling.encode_transactions(spark, sf0001).toPandas()
    assert len(encoded) == len(written) == len(raw)
    raw, encoded = (d.drop_duplicates("TransactionId").set_index("TransactionId").sort_index() for d in (raw, encoded))
    everything = pp.encoder_inputs(read_transactions(spark, sf0001)).toPandas()
    for name in pp.ENCODER_NUMERIC:
        filled = everything[name].fillna(everything[name].median())
        want = (raw[name].fillna(everything[name].median()) - filled.mean()) / filled.std(ddof=0)
        assert np.allclose(encoded[name], want, atol=1e-9)
    for name in pp.ENCODER_CATEGORICAL:
        levels = sorted(everything[name].dropna().unique(), key=lambda x: x.encode())
        counts = everything[name].value_counts()
        usual = min(counts[counts == counts.max()].index)
        for vector, value in zip(encoded[name], raw[name].fillna(usual)):
            assert vector.size == len(levels) and list(vector.indices) == [levels.index(value)] and list(vector.values) == [1.0]


@pytest.mark.parametrize("broadcast", [10, 200_000])
def test_very_many_levels(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(pp, "BROADCAST_LEVELS", broadcast)
    rows = spark.range(100_000).select("id", F.lit(1.0).alias("x"), F.concat(F.lit("shop "), "id").alias("shop"), F.lit(None).cast("string").alias("none"))
    encoder = pp.PaymentEncoder.fit(rows, ["x"], ["shop", "none"])
    encoder.save(str(tmp_path))
    some = rows.where("id % 9999 = 0").union(spark.createDataFrame([(-1, 1.0, "new", None)], rows.schema))
    found = {r.id: r.shop for r in pp.PaymentEncoder.load(spark, str(tmp_path)).transform(some, ["id"]).collect()}
    order = {name: i for i, name in enumerate(sorted(f"shop {i}" for i in range(100_000)))}
    assert found.pop(-1).numNonzeros() == 0
    assert {i: (v.size, list(v.indices)) for i, v in found.items()} == {i: (100_000, [order[f"shop {i}"]]) for i in range(0, 100_000, 9999)}


def test_exact_quantiles_between_brackets(spark, monkeypatch):
    monkeypatch.setattr(pf, "SKETCH_ACCURACY", 100)
    rng = np.random.default_rng(1)
    table = {"smooth": rng.normal(size=20_000), "ties": np.floor(rng.exponential(size=20_000) * 3), "same": np.full(20_000, 7.0),
             "few": np.where(np.arange(20_000) < 50, rng.normal(size=20_000), np.nan)}
    df = spark.createDataFrame(list(zip(*(v.tolist() for v in table.values()))), ", ".join(f"{c} double" for c in table))
    probs = [0.0, 0.01, 0.25, 0.5, 0.503, 0.99, 1.0]
    long = pf.long_values(df, list(table))
    brackets = pf.quantile_brackets(long, probs)
    left = long.withColumn("value", pf.squeezed(brackets)).distinct().groupBy("column").count().collect()
    assert {r["column"]: r["count"] for r in left}["smooth"] < 6_000
    for r in pf.exact_quantiles(long, probs).collect():
        values = table[r["column"]]
        assert np.allclose(r["q"], np.quantile(values[~np.isnan(values)], probs), atol=1e-12)


def test_exact_quantiles_are_computed_once(spark):
    long = spark.range(100).select(F.lit("c").alias("column"), F.col("id").cast("double").alias("value"))
    found = pf.exact_quantiles(long, [0.5])
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first()["q"] == [49.5]
