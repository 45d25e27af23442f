import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import preprocess as pp
from riskweave.operators import segments as sg
from riskweave.plans import segmentation as seg
from riskweave.sources.tables import read_transactions
from tests.support import assert_same_rows, duck

CASES = [
    (seg.clean_rfm, seg.CLEAN_RFM_SQL),
    (seg.cluster_features, seg.CLUSTER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_clean_rfm_caps_only_heavy_tails(spark):
    rows = [(f"C{i}", 1, 1, 1.0) for i in range(99)] + [("C99", 10001, 10001, 10001.0)]
    df = spark.createDataFrame(rows, "CustomerId string, Recency long, Frequency long, Monetary double")
    got = {r.CustomerId: r for r in pp.clean_rfm(df).collect()}
    assert got["C99"].Recency == pytest.approx(101.0)
    assert got["C99"].Monetary_abs == pytest.approx(101.0)
    assert got["C99"].Monetary == 10001.0
    flat = spark.createDataFrame([(f"C{i}", i, i, float(i)) for i in range(1, 101)],
                                 "CustomerId string, Recency long, Frequency long, Monetary double")
    assert pp.clean_rfm(flat).agg(F.max("Recency")).first()[0] == 100.0


def test_cluster_profile_example(spark):
    rows = [(0, 100.0, 1.0, 10.0), (1, 50.0, 5.0, 50.0), (2, 0.0, 9.0, 90.0)]
    df = spark.createDataFrame(rows, "cluster int, Recency double, Frequency double, Monetary_abs double")
    got = {r.cluster: r for r in sg.cluster_profile(df).collect()}
    assert [got[i].risk_score for i in range(3)] == pytest.approx([1.0, 0.5, 0.0])
    assert [got[i].is_high_risk for i in range(3)] == [True, False, False]


def test_segments_are_a_kmeans_partition(spark, sf001):
    out = seg.build_proxy_target(spark, sf001).cache()
    feats = seg.cluster_features(spark, sf001)
    pdf = out.join(feats, "CustomerId").toPandas()
    x = pdf[sg.CLUSTER_INPUTS].to_numpy()
    labels = pdf["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2}
    centers = np.stack([x[labels == c].mean(axis=0) for c in range(3)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) + 1e-9).all()
    high = pdf[pdf.is_high_risk == 1]
    assert set(high.cluster) == {0}
    assert (pdf[pdf.cluster == 0].is_high_risk == 1).all()
    prof = seg.cluster_profile(spark, sf001).orderBy("cluster").collect()
    scores = [r.risk_score for r in prof]
    assert scores == sorted(scores, reverse=True)
    assert sum(r.n_customers for r in prof) == len(pdf)
    assert [r.is_high_risk for r in prof] == [True, False, False]


def test_all_starts_share_their_passes(spark, sf001):
    clean = seg.cleaned_rfm(read_transactions(spark, sf001))
    spark.sparkContext.setJobGroup("segments", "clustering")
    try:
        sg.segment_customers(clean)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Ten starts that each took its own passes would need several hundred jobs.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("segments")) < 150


def test_fewer_distinct_customers_than_segments(spark):
    rows = [(f"C{i}", 5.0, 2.0, 10.0 + i // 2, 10.0 + i // 2) for i in range(4)]
    df = spark.createDataFrame(rows, "CustomerId string, Recency double, Frequency double, Monetary double, Monetary_abs double")
    got = {r.CustomerId: r.cluster for r in sg.segment_customers(df).collect()}
    assert got["C0"] == got["C1"] != got["C2"] == got["C3"] and set(got.values()) == {0, 1}


def test_cluster_sums_match_a_plain_count(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-2, 3, (500, 3)).astype(float)  # whole numbers: many customers are equally near to two centres
    points = spark.createDataFrame(x.tolist(), ", ".join(f"{c} double" for c in sg.CLUSTER_INPUTS)).repartition(3)
    centres = rng.integers(-2, 3, (4, 3, 3)).astype(float)
    want = np.zeros((4, 3, 5))
    for s, start in enumerate(centres):
        for row in x:
            far = [sum((row - c) ** 2) for c in start]
            want[s, far.index(min(far))] += [1, *row, min(far)]
    assert np.array_equal(sg.cluster_sums(sg.number_blocks(points), centres), want)
