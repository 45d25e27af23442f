import pytest
from pyspark.sql import functions as F

from riskweave.operators import woe as wo
from riskweave.plans import evidence as ev
from riskweave.plans import profiling as pf
from riskweave.sources.tables import TRANSACTIONS_SCHEMA
from tests.support import assert_same_rows, duck

CASES = [
    (ev.woe_table, ev.WOE_TABLE_SQL),
    (ev.information_value, ev.INFORMATION_VALUE_SQL),
    (ev.selected_woe_features, ev.SELECTED_WOE_FEATURES_SQL),
    (ev.iv_summary, ev.IV_SUMMARY_SQL),
    (ev.top_iv_features, ev.TOP_IV_FEATURES_SQL),
    (pf.quantile_bins, ev.QUANTILE_BINS_SQL),
    (pf.equal_width_bins, ev.EQUAL_WIDTH_BINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_woe_example_and_one_class(spark):
    rows = [("A", 0)] * 3 + [("A", 1)] + [("B", 0)] + [("B", 1)] * 3
    df = spark.createDataFrame(rows, "c string, y int")
    t = {r.bin: r.woe for r in wo.woe_table(df, {}, ["c"]).collect()}
    assert t["A"] == pytest.approx(1.098612, abs=1e-6)
    assert t["B"] == pytest.approx(-1.098612, abs=1e-6)
    one = spark.createDataFrame([("A", 0), ("B", 0), (None, 0)], "c string, y int")
    t1 = wo.woe_table(one, {}, ["c"]).collect()
    assert all(r.woe == 0 and r.iv_component == 0 for r in t1)
    assert {r.bin for r in t1} == {"A", "B", "MISSING"}


def test_encode_unseen_and_missing(spark):
    train = spark.createDataFrame([(1.0, "A", 0), (2.0, "A", 1), (3.0, "B", 0), (4.0, "B", 0)],
                                  "x double, c string, y int")
    edges = wo.fit_quantile_edges(train, ["x"])
    model = wo.WoeModel(edges, ["c"], wo.woe_table(train, edges, ["c"]))
    new = spark.createDataFrame([(1, 0.5, "Z"), (2, None, None), (3, 99.0, "A")], "id int, x double, c string")
    got = {r.id: r for r in model.transform(new, ["id"]).collect()}
    assert got[1].c_WOE == 0.0 and got[2].c_WOE == 0.0 and got[2].x_WOE == 0.0
    table = {(r.feature, r.bin): r.woe for r in model.table.collect()}
    assert got[1].x_WOE == table[("x", "0")]
    assert got[3].x_WOE == table[("x", str(len(edges["x"]) - 2))]


def test_woe_encode_shape(spark, sf0001):
    enc = ev.woe_encode(spark, sf0001)
    assert enc.columns == ["TransactionId", "FraudResult"] + [f"{f}_WOE" for f in wo.WOE_FEATURES]
    n = duck(sf0001, "SELECT count(*) AS n FROM transactions").n[0]
    assert enc.count() == n
    assert enc.where(F.col("Amount_WOE").isNull()).count() == 0


def test_build_writes_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "woe")
    iv = ev.build_woe_features(spark, sf0001, out).collect()
    assert len(iv) == 12
    model = wo.WoeModel.load(spark, f"{out}/model")
    assert set(model.features) == set(wo.WOE_FEATURES)
    assert spark.read.parquet(f"{out}/encoded").count() > 0


def test_event_times_are_read_once_for_all_features(spark):
    payments = spark.createDataFrame([(None,) * len(TRANSACTIONS_SCHEMA)], TRANSACTIONS_SCHEMA)
    plan = wo.woe_inputs(payments)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_bins_are_closed_on_the_right(spark):
    values = [None, -9.0, 1.0, 2.0, 2.5, 3.0, 4.0, 99.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = df.select(wo.bin_index(F.col("v"), [1.0, 2.0, 3.0, 4.0]).alias("bin"), wo.bin_index(F.col("v"), [1.0]).alias("one"))
    assert [tuple(r) for r in found.collect()] == [
        (None, None), (0, 0), (0, 0), (0, 0), (1, 0), (1, 0), (2, 0), (2, 0), (2, 0)]
