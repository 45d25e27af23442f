"""Exploratory profile and preprocessing-fit jobs over the payment table.

``profile_transactions`` runs the whole profile and writes one table per
section; the other jobs return a single section or fit.  The ``*_SQL``
constants state the results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.operators import features as ft
from riskweave.operators import preprocess as pp
from riskweave.operators import profile as pr
from riskweave.operators import woe as wo
from riskweave.plans.sql_common import AMOUNT, EVENT_TIME, TRAINING_FEATURES, VALUE
from riskweave.session import job_dir
from riskweave.sources.tables import read_transactions

CORRELATION_COLUMNS = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]
AMOUNT_COLUMNS = ["Amount", "Value"]
QUANTILE_BIN_FEATURES = ["Amount", "Value", "amount_abs", "transaction_hour"]

_NUMERIC_COLUMNS = ["TransactionId", "BatchId", "CountryCode", "Amount", "Value",
                    "PricingStrategy", "FraudResult"]
_STRING_COLUMNS = ["AccountId", "SubscriptionId", "CustomerId", "CurrencyCode", "ProviderId",
                   "ProductId", "ProductCategory", "ChannelId", "TransactionStartTime"]


def _txn(spark, data_dir):
    return read_transactions(spark, data_dir)


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the payment table with its type, kind and the row count."""
    return pr.column_overview(spark, _txn(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column."""
    return pr.describe_numeric(_txn(spark, data_dir))


def _long_numeric_sql(cols):
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS value "
        f"FROM transactions" for c in cols)
    return f"(SELECT * FROM ({parts}) WHERE value IS NOT NULL)"


def _long_string_sql(cols):
    parts = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM transactions" for c in cols)
    return f"(SELECT * FROM ({parts}) WHERE value IS NOT NULL)"


DESCRIBE_NUMERIC_SQL = f"""
WITH names AS (SELECT unnest({_NUMERIC_COLUMNS}) AS "column"),
l AS {_long_numeric_sql(_NUMERIC_COLUMNS)},
s AS (SELECT "column", count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
             min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
             quantile_cont(value, 0.75) AS p75, max(value) AS max
      FROM l GROUP BY "column")
SELECT names."column", coalesce(count, 0)::BIGINT AS count, mean, std, min, p25, p50, p75, max
FROM names LEFT JOIN s USING ("column")"""


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of every text column."""
    return pr.describe_categorical(_txn(spark, data_dir))


DESCRIBE_CATEGORICAL_SQL = f"""
WITH vc AS (SELECT "column", value, count(*) AS c FROM {_long_string_sql(_STRING_COLUMNS)} GROUP BY "column", value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY c DESC, value ASC) AS rn FROM vc)
SELECT "column", sum(c)::BIGINT AS count, count(*)::BIGINT AS n_distinct,
       max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN c END)::BIGINT AS freq
FROM ranked GROUP BY "column"
"""


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column, highest first."""
    return pr.missing_report(_txn(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of the signed amount."""
    return pr.equal_width_histogram(_txn(spark, data_dir), "Amount", 50)


AMOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {AMOUNT} AS v FROM transactions WHERE {AMOUNT} IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v - b.lo) / b.w), 49) END::INTEGER AS bin,
             count(*) AS n FROM v, b GROUP BY ALL),
g AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT g.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + g.bin * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (g.bin + 1) * b.w END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
WHERE b.hi IS NOT NULL AND (b.hi <> b.lo OR g.bin = 0)"""


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of payment values on a 200-point grid."""
    return pr.gaussian_density(_txn(spark, data_dir), "Value", 200)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the low-cardinality text columns."""
    return pr.category_counts(_txn(spark, data_dir), 20)


CATEGORY_COUNTS_SQL = f"""
WITH vc AS (SELECT "column", value, count(*)::BIGINT AS count FROM {_long_string_sql(_STRING_COLUMNS)}
            GROUP BY "column", value),
small AS (SELECT "column" FROM vc GROUP BY "column" HAVING count(*) < 20)
SELECT "column", value, count FROM vc WHERE "column" IN (SELECT "column" FROM small)"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measure and code columns."""
    return pr.correlation_matrix(_txn(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql():
    rows = []
    for x in CORRELATION_COLUMNS:
        for y in CORRELATION_COLUMNS:
            xv = f"CASE WHEN isnan({x}::DOUBLE) THEN NULL ELSE {x}::DOUBLE END"
            yv = f"CASE WHEN isnan({y}::DOUBLE) THEN NULL ELSE {y}::DOUBLE END"
            both = f"({xv}) IS NOT NULL AND ({yv}) IS NOT NULL"
            xs = f"CASE WHEN {both} THEN {xv} END"
            ys = f"CASE WHEN {both} THEN {yv} END"
            r = ("1.0" if x == y else f"greatest(-1.0, least(1.0, covar_samp({xs}, {ys}) / "
                 f"(stddev_samp({xs}) * stddev_samp({ys}))))")
            rows.append(f"""SELECT '{x}' AS x, '{y}' AS y,
                CASE WHEN count({xs}) >= 2 AND stddev_samp({xs}) > 0 AND stddev_samp({ys}) > 0
                     THEN {r} END AS r FROM transactions""")
    return "\nUNION ALL\n".join(rows)


CORRELATION_MATRIX_SQL = _corr_sql()


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different columns with |r| above 0.5, strongest first."""
    return pr.strong_correlations(pr.correlation_matrix(_txn(spark, data_dir), CORRELATION_COLUMNS))


STRONG_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT (row_number() OVER (ORDER BY abs(r) DESC, x, y))::INTEGER AS rank, x, y, r
FROM m WHERE x <> y AND abs(r) > 0.5"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the signed and unsigned amounts."""
    return pr.box_stats(_txn(spark, data_dir), AMOUNT_COLUMNS)


_FENCES_SQL = f"""
l AS {_long_numeric_sql(AMOUNT_COLUMNS)},
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY "column"),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

BOX_STATS_SQL = f"""
WITH {_FENCES_SQL}
SELECT f."column", q1, median, q3, iqr,
       min(CASE WHEN value >= lo THEN value END) AS lower_whisker,
       max(CASE WHEN value <= hi THEN value END) AS upper_whisker,
       count(CASE WHEN value < lo OR value > hi THEN 1 END)::BIGINT AS n_outliers
FROM l JOIN f USING ("column") GROUP BY f."column", q1, median, q3, iqr"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences, outlier counts and shares of the signed and unsigned amounts."""
    return pr.iqr_outliers(_txn(spark, data_dir), AMOUNT_COLUMNS, 1.5)


IQR_OUTLIERS_SQL = f"""
WITH {_FENCES_SQL}
SELECT f."column", lo AS lower_bound, hi AS upper_bound,
       count(CASE WHEN value < lo OR value > hi THEN 1 END)::BIGINT AS n_outliers,
       100.0 * count(CASE WHEN value < lo OR value > hi THEN 1 END) / count(*) AS pct_outliers
FROM l JOIN f USING ("column") GROUP BY f."column", lo, hi"""


def grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 grid of signed amount against value with counts and fraud rate."""
    return pr.grid_counts(_txn(spark, data_dir), "Amount", "Value", "FraudResult", 20)


GRID_COUNTS_SQL = f"""
WITH r AS (SELECT {AMOUNT} AS x, {VALUE} AS y, FraudResult FROM transactions
           WHERE {AMOUNT} IS NOT NULL AND {VALUE} IS NOT NULL),
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM r)
SELECT (CASE WHEN xh = xl THEN 0 ELSE least(floor(20.0 * (x - xl) / (xh - xl)), 19) END)::INTEGER AS ax,
       (CASE WHEN yh = yl THEN 0 ELSE least(floor(20.0 * (y - yl) / (yh - yl)), 19) END)::INTEGER AS vx,
       count(*)::BIGINT AS count, avg(FraudResult) AS fraud_rate
FROM r, b GROUP BY ALL"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap percentiles of the signed amount from a bounded-memory sketch."""
    return pr.approx_percentiles(_txn(spark, data_dir), "Amount",
                                 [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99], 10000)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fills of Amount, Value and the event hour, with the rows each fills."""
    return pp.median_fills(pp.encoder_inputs(_txn(spark, data_dir)), pp.ENCODER_NUMERIC)


IMPUTE_MEDIAN_SQL = f"""
WITH r AS (SELECT {AMOUNT} AS Amount, {VALUE} AS Value, hour({EVENT_TIME})::DOUBLE AS transaction_hour
           FROM transactions)
SELECT 'Amount' AS "column", median(Amount) AS median, count(*) FILTER (WHERE Amount IS NULL)::BIGINT AS n_filled FROM r
UNION ALL
SELECT 'Value', median(Value), count(*) FILTER (WHERE Value IS NULL)::BIGINT FROM r
UNION ALL
SELECT 'transaction_hour', median(transaction_hour),
       count(*) FILTER (WHERE transaction_hour IS NULL)::BIGINT FROM r"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-frequent-value fills of channel and product category."""
    return pp.mode_fills(_txn(spark, data_dir), pp.ENCODER_CATEGORICAL)


IMPUTE_MODE_SQL = """
WITH l AS (SELECT 'ChannelId' AS "column", ChannelId AS value FROM transactions
           UNION ALL SELECT 'ProductCategory', ProductCategory FROM transactions),
vc AS (SELECT "column", value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY ALL),
best AS (SELECT "column", arg_min(value, (-c, value)) AS mode FROM vc GROUP BY "column"),
nulls AS (SELECT "column", count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_filled FROM l GROUP BY "column")
SELECT "column", mode, n_filled FROM nulls LEFT JOIN best USING ("column")"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabulary of channel and product category with indicator counts."""
    return pp.one_hot_levels(_txn(spark, data_dir), pp.ENCODER_CATEGORICAL)


ONE_HOT_ENCODE_SQL = """
WITH l AS (SELECT 'ChannelId' AS "column", ChannelId AS value FROM transactions
           UNION ALL SELECT 'ProductCategory', ProductCategory FROM transactions),
vc AS (SELECT "column", value, count(*)::BIGINT AS ones FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value AS level,
       (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS position, ones
FROM vc"""


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment encoded for models: filled, scaled numbers and one-hot categories."""
    rows = pp.encoder_inputs(_txn(spark, data_dir))
    return pp.PaymentEncoder.fit(rows).transform(rows, ["TransactionId"])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 customer model features standardised by population deviation (long form)."""
    tf = ft.training_features(_txn(spark, data_dir))
    return pp.standardize_long(tf, "CustomerId", MODEL_FEATURES)


STANDARDIZE_FEATURES_SQL = f"""
WITH {TRAINING_FEATURES},
l AS (UNPIVOT tf ON {', '.join(MODEL_FEATURES)} INTO NAME feature VALUE x),
s AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sigma FROM l GROUP BY feature)
SELECT CustomerId, feature, CASE WHEN sigma = 0 THEN 0.0 ELSE (x - mu) / sigma END AS z
FROM l JOIN s USING (feature)"""


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each of the 15 customer model features."""
    tf = ft.training_features(_txn(spark, data_dir))
    long = pr.long_values(tf, MODEL_FEATURES)
    stats = long.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    order = spark.createDataFrame([(i + 1, f) for i, f in enumerate(MODEL_FEATURES)],
                                  "position int, feature string")
    return order.join(stats.withColumnRenamed("column", "feature"), "feature", "left") \
                .select("position", "feature", "mean", "std")


FEATURE_STATS_SQL = f"""
WITH {TRAINING_FEATURES},
l AS (UNPIVOT tf ON {', '.join(MODEL_FEATURES)} INTO NAME feature VALUE x),
o AS (SELECT unnest({MODEL_FEATURES}) AS feature, unnest(range(1, 16))::INTEGER AS position)
SELECT position, feature, avg(x) AS mean, stddev_samp(x) AS std
FROM l JOIN o USING (feature) GROUP BY position, feature"""


def _bin_inputs(spark, data_dir):
    return wo.woe_inputs(_txn(spark, data_dir))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five quantile bins of the main numeric features with row counts."""
    rows = _bin_inputs(spark, data_dir)
    return wo.binned_counts(rows, wo.fit_quantile_edges(rows, QUANTILE_BIN_FEATURES))


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile bins from approximate edges, for tables too large for exact quantiles."""
    rows = _bin_inputs(spark, data_dir)
    return wo.binned_counts(rows, wo.fit_quantile_edges(rows, QUANTILE_BIN_FEATURES, approximate=True))


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width, right-closed bins of the signed and unsigned amounts."""
    rows = _bin_inputs(spark, data_dir)
    return wo.binned_counts(rows, wo.fit_equal_width_edges(rows, AMOUNT_COLUMNS, 5))


def profile_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every section of the exploratory profile; return the index of sections written."""
    out = out_dir or job_dir(spark, "profile_transactions", key=data_dir)
    sections = {
        "overview": column_overview, "describe_numeric": describe_numeric,
        "describe_categorical": describe_categorical, "missing": missing_report,
        "amount_histogram": amount_histogram, "value_density": amount_density,
        "category_counts": category_counts, "correlations": correlation_matrix,
        "strong_correlations": strong_correlations, "box_stats": box_stats,
        "iqr_outliers": iqr_outliers, "grid": grid_counts,
        "fraud_distribution": lambda s, d: ft.class_distribution(_txn(s, d), "FraudResult"),
        "top_customers": lambda s, d: ft.top_customers(_txn(s, d), 10),
    }
    index = []
    for name, job in sections.items():
        path = f"{out}/{name}"
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        index.append((name, path))
    return spark.createDataFrame(index, "section string, path string")
