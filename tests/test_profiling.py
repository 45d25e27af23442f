import pytest
from pyspark.sql import functions as F

from riskweave.operators import profile as pr
from riskweave.operators import woe as wo
from riskweave.plans import profiling as pf
from tests.support import assert_same_rows, duck

CASES = [
    (pf.describe_numeric, pf.DESCRIBE_NUMERIC_SQL),
    (pf.describe_categorical, pf.DESCRIBE_CATEGORICAL_SQL),
    (pf.amount_histogram, pf.AMOUNT_HISTOGRAM_SQL),
    (pf.category_counts, pf.CATEGORY_COUNTS_SQL),
    (pf.correlation_matrix, pf.CORRELATION_MATRIX_SQL),
    (pf.strong_correlations, pf.STRONG_CORRELATIONS_SQL),
    (pf.box_stats, pf.BOX_STATS_SQL),
    (pf.iqr_outliers, pf.IQR_OUTLIERS_SQL),
    (pf.grid_counts, pf.GRID_COUNTS_SQL),
    (pf.impute_median, pf.IMPUTE_MEDIAN_SQL),
    (pf.impute_mode, pf.IMPUTE_MODE_SQL),
    (pf.one_hot_encode, pf.ONE_HOT_ENCODE_SQL),
    (pf.standardize_features, pf.STANDARDIZE_FEATURES_SQL),
    (pf.feature_stats, pf.FEATURE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_overview_and_missing(spark, sf001):
    ov = pf.column_overview(spark, sf001).collect()
    assert [r.column for r in ov][:3] == ["TransactionId", "BatchId", "AccountId"]
    assert {r.type for r in ov} >= {"bigint", "int", "double", "string", "timestamp"}
    assert len({r.n_rows for r in ov}) == 1
    miss = pf.missing_report(spark, sf001).orderBy("rank").collect()
    assert len(miss) == 17 and miss[0].n_missing >= miss[-1].n_missing
    n = ov[0].n_rows
    amount = [r for r in miss if r.column == "Amount"][0]
    expect = duck(sf001, "SELECT count(*) FILTER (WHERE Amount IS NULL OR isnan(Amount)) AS c FROM transactions")
    assert amount.n_missing == int(expect.c[0])
    assert amount.pct_missing == pytest.approx(100.0 * amount.n_missing / n)


def test_density_grid(spark, sf001):
    rows = pf.amount_density(spark, sf001).orderBy("point").collect()
    assert [r.point for r in rows] == list(range(200))
    assert all(r.density >= 0 for r in rows)
    bounds = duck(sf001, "SELECT min(Value) AS lo, max(Value) AS hi FROM transactions WHERE NOT isnan(Value)")
    assert rows[0].x == pytest.approx(bounds.lo[0]) and rows[-1].x == pytest.approx(bounds.hi[0])


def test_density_brute_force(spark):
    import math
    vals = [1.0, 2.0, 2.0, 3.5, None, float("nan"), 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "Value double")
    got = pr.gaussian_density(df, "Value", 5).orderBy("point").collect()
    xs = [1.0, 2.0, 2.0, 3.5, 10.0]
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = s * n ** -0.2
    for r in got:
        x = 1.0 + r.point * (9.0 / 4)
        d = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(d, rel=1e-9)


def test_approx_quantiles_rank_error(spark, sf001):
    got = pf.approx_amount_quantiles(spark, sf001).orderBy("p").collect()
    vals = duck(sf001, "SELECT Amount AS v FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)").v
    n = len(vals)
    prev = None
    for r in got:
        # With tied values the rank of v spans count(< v) + 1 .. count(<= v).
        below, upto = int((vals < r.value).sum()), int((vals <= r.value).sum())
        tol = 0.001 * n + 1
        assert below - tol <= r.p * n <= upto + tol
        assert (vals == r.value).any()
        assert prev is None or r.value >= prev
        prev = r.value


def test_quantile_bins_rule(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(None,)], "x double")
    edges = wo.fit_quantile_edges(df, ["x"])
    assert edges["x"] == pytest.approx([1.0, 2.8, 4.6, 6.4, 8.2, 10.0])
    got = {r.bin: r["count"] for r in wo.binned_counts(df, edges).collect()}
    assert got == {0: 2, 1: 2, 2: 2, 3: 2, 4: 2}
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = wo.binned_counts(const, wo.fit_quantile_edges(const, ["x"])).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(0, 3.0, 3.0, 2)]


def test_equal_width_bins_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 2, 4, 6, 8, 10]], "x double")
    got = sorted((r.bin, r["count"]) for r in wo.binned_counts(df, wo.fit_equal_width_edges(df, ["x"])).collect())
    assert got == [(0, 2), (1, 1), (2, 1), (3, 1), (4, 1)]


def test_approx_quantile_bins_counts_sum(spark, sf001):
    rows = pf.approx_quantile_bins(spark, sf001).collect()
    per = {}
    for r in rows:
        per[r.feature] = per.get(r.feature, 0) + r["count"]
    exact = {}
    for r in pf.quantile_bins(spark, sf001).collect():
        exact[r.feature] = exact.get(r.feature, 0) + r["count"]
    assert per == exact


def test_profile_writes_every_section(spark, sf0001, tmp_path):
    idx = pf.profile_transactions(spark, sf0001, str(tmp_path / "profile")).collect()
    assert len(idx) == 14
    for r in idx:
        assert spark.read.parquet(r.path).count() >= 0


def _brute_quantile(values, p):
    v = sorted(values)
    h = p * (len(v) - 1)
    lo, hi = int(h // 1), int(-(-h // 1))
    if lo == hi or v[lo] == v[hi]:
        return v[lo]
    return (hi - h) * v[lo] + (h - lo) * v[hi]


def test_exact_quantiles_match_brute_force(spark):
    # Heavy ties, a hot value holding most rows, negatives, a one-row column
    # and a column of only nulls, spread over more range partitions than values.
    rows = ([("a", 7.0)] * 40 + [("a", float(v)) for v in range(-5, 20)] + [("a", None)]
            + [("b", 2.5)] + [("c", None)] + [("d", float(v % 3)) for v in range(11)])
    long = spark.createDataFrame(rows, "column string, value double").where(F.col("value").isNotNull())
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["column"]: r["q"] for r in pr.exact_quantiles(long.repartition(13), probs).collect()}
    assert set(got) == {"a", "b", "d"}
    for col in got:
        vals = [v for c, v in rows if c == col and v is not None]
        assert got[col] == pytest.approx([_brute_quantile(vals, p) for p in probs], rel=1e-12)
