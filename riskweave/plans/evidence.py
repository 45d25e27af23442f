"""Weight-of-evidence jobs: bins, WoE table, information value, encoding and selection.

The label is the payment's fraud flag.  ``build_woe_features`` fits once and
writes every output; the other jobs return one of its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import woe as wo
from riskweave.plans.sql_common import AMOUNT, EVENT_TIME, VALUE
from riskweave.session import job_dir
from riskweave.sources.tables import read_transactions


def _fitted(spark, data_dir):
    rows = wo.woe_inputs(read_transactions(spark, data_dir))
    return rows, wo.fit_woe(rows)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE of every bin of every payment feature against the fraud flag."""
    return _fitted(spark, data_dir)[1].table


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value and strength band of each payment feature."""
    return wo.information_value(_fitted(spark, data_dir)[1].table, wo.CATEGORICAL_FEATURES)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row with its features replaced by their bins' WoE."""
    rows, model = _fitted(spark, data_dir)
    return model.transform(rows.withColumnRenamed("y", "FraudResult"), ["TransactionId", "FraudResult"])


def selected_woe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature names kept because their information value reaches 0.02."""
    return wo.selected_features(information_value(spark, data_dir))


def iv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many features are predictive and how many strong."""
    return wo.iv_summary(information_value(spark, data_dir))


def top_iv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features with the highest information value."""
    return wo.top_features(information_value(spark, data_dir), 5)


def build_woe_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit WoE against the fraud flag; write the WoE table, encoded rows, IV, selection and bins."""
    out = out_dir or job_dir(spark, "build_woe_features", key=data_dir)
    rows, model = _fitted(spark, data_dir)
    model.table.write.mode("overwrite").parquet(f"{out}/woe_table")
    model = wo.WoeModel(model.edges, model.categorical, spark.read.parquet(f"{out}/woe_table"))
    model.save(f"{out}/model")
    iv = wo.information_value(model.table, wo.CATEGORICAL_FEATURES)
    iv.write.mode("overwrite").parquet(f"{out}/iv")
    iv = spark.read.parquet(f"{out}/iv")
    sel = wo.selected_features(iv)
    sel.write.mode("overwrite").parquet(f"{out}/selected")
    encoded = model.transform(rows.withColumnRenamed("y", "FraudResult"), ["TransactionId", "FraudResult"])
    encoded.write.mode("overwrite").parquet(f"{out}/encoded")
    return iv


# --- Reference SQL -----------------------------------------------------------

def _woe_sql(label_rel: str) -> str:
    """WoE table SQL over a relation `src` with the 12 features and y."""
    numeric = wo.NUMERIC_FEATURES
    longs = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f}::DOUBLE AS v FROM src WHERE {f} IS NOT NULL"
                               for f in numeric)
    labels = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, y, CASE WHEN {f} IS NULL THEN 'MISSING' ELSE "
        f"(SELECT len(list_filter(e[2:len(e) - 1], lambda x: x < {f}::DOUBLE)) FROM edges "
        f"WHERE feature = '{f}')::VARCHAR END AS bin FROM src" for f in numeric)
    cats = " UNION ALL ".join(f"SELECT '{f}' AS feature, y, coalesce({f}, 'MISSING') AS bin FROM src"
                              for f in wo.CATEGORICAL_FEATURES)
    return f"""
src AS ({label_rel}),
lv AS ({longs}),
edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
    FROM lv GROUP BY feature),
binned AS ({labels} UNION ALL {cats}),
c AS (SELECT feature, bin, count(*)::BIGINT AS total, sum(y)::BIGINT AS bad,
             (count(*) - sum(y))::BIGINT AS good FROM binned GROUP BY feature, bin),
t AS (SELECT *, sum(good) OVER (PARTITION BY feature) AS tg, sum(bad) OVER (PARTITION BY feature) AS tb FROM c),
w AS (SELECT feature, bin, total, bad, good,
             CASE WHEN tg = 0 THEN 0.0 ELSE good / tg END AS pct_good,
             CASE WHEN tb = 0 THEN 0.0 ELSE bad / tb END AS pct_bad,
             CASE WHEN tg = 0 OR tb = 0 THEN 0.0
                  ELSE ln((good / tg + 1e-10) / (bad / tb + 1e-10)) END AS woe
      FROM t),
wt AS (SELECT *, CASE WHEN woe = 0 THEN 0.0 ELSE (pct_good - pct_bad) * woe END AS iv_component FROM w)"""


_FRAUD_SRC = f"""
SELECT FraudResult AS y, {AMOUNT} AS Amount, {VALUE} AS Value,
       hour({EVENT_TIME}) AS transaction_hour, isodow({EVENT_TIME}) - 1 AS transaction_dayofweek,
       CASE WHEN {EVENT_TIME} IS NULL THEN NULL WHEN isodow({EVENT_TIME}) IN (6, 7) THEN 1 ELSE 0 END
           AS is_weekend,
       abs({AMOUNT}) AS amount_abs, CASE WHEN {AMOUNT} < 0 THEN 1 ELSE 0 END AS is_credit,
       CountryCode, PricingStrategy, ChannelId, ProductCategory, ProviderId
FROM transactions"""

WOE_TABLE_SQL = f"""
WITH {_woe_sql(_FRAUD_SRC)}
SELECT feature, bin, total, bad, good, pct_good, pct_bad, woe, iv_component FROM wt"""

_IV_SELECT = """
SELECT feature, sum(iv_component) AS iv,
       CASE WHEN feature IN ('ChannelId', 'ProductCategory', 'ProviderId') THEN 'Categorical'
            ELSE 'Numerical' END AS type,
       CASE WHEN sum(iv_component) < 0.02 THEN 'Not predictive' WHEN sum(iv_component) < 0.1 THEN 'Weak'
            WHEN sum(iv_component) < 0.3 THEN 'Medium' ELSE 'Strong' END AS strength
FROM wt GROUP BY feature"""

INFORMATION_VALUE_SQL = f"""
WITH {_woe_sql(_FRAUD_SRC)}
{_IV_SELECT}"""

BUILD_WOE_FEATURES_SQL = INFORMATION_VALUE_SQL

SELECTED_WOE_FEATURES_SQL = f"""
WITH {_woe_sql(_FRAUD_SRC)}, iv AS ({_IV_SELECT})
SELECT (row_number() OVER (ORDER BY iv DESC, feature))::INTEGER AS position, feature || '_WOE' AS name, iv
FROM iv WHERE iv >= 0.02"""

IV_SUMMARY_SQL = f"""
WITH {_woe_sql(_FRAUD_SRC)}, iv AS ({_IV_SELECT})
SELECT count(*)::BIGINT AS n_features, count(*) FILTER (WHERE iv >= 0.02)::BIGINT AS n_predictive,
       100.0 * count(*) FILTER (WHERE iv >= 0.02) / count(*) AS pct_predictive,
       count(*) FILTER (WHERE iv >= 0.3)::BIGINT AS n_strong,
       100.0 * count(*) FILTER (WHERE iv >= 0.3) / count(*) AS pct_strong
FROM iv"""

TOP_IV_FEATURES_SQL = f"""
WITH {_woe_sql(_FRAUD_SRC)}, iv AS ({_IV_SELECT})
SELECT (row_number() OVER (ORDER BY iv DESC, feature))::INTEGER AS rank, feature, iv, strength
FROM iv ORDER BY iv DESC, feature LIMIT 5"""

QUANTILE_BINS_SQL = f"""
WITH src AS (SELECT {AMOUNT} AS Amount, {VALUE} AS Value, abs({AMOUNT}) AS amount_abs,
                    hour({EVENT_TIME})::DOUBLE AS transaction_hour FROM transactions),
lv AS (SELECT 'Amount' AS feature, Amount AS v FROM src WHERE Amount IS NOT NULL
       UNION ALL SELECT 'Value', Value FROM src WHERE Value IS NOT NULL
       UNION ALL SELECT 'amount_abs', amount_abs FROM src WHERE amount_abs IS NOT NULL
       UNION ALL SELECT 'transaction_hour', transaction_hour FROM src WHERE transaction_hour IS NOT NULL),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
          FROM lv GROUP BY feature),
b AS (SELECT lv.feature, len(list_filter(e[2:len(e) - 1], lambda x: x < v)) AS bin
      FROM lv JOIN edges USING (feature)),
g AS (SELECT feature, unnest(range(greatest(len(e) - 1, 1)))::INTEGER AS bin, e FROM edges)
SELECT g.feature, g.bin, g.e[g.bin + 1] AS lower, CASE WHEN len(g.e) = 1 THEN g.e[1] ELSE g.e[g.bin + 2] END AS upper,
       (SELECT count(*) FROM b WHERE b.feature = g.feature AND b.bin = g.bin)::BIGINT AS count
FROM g"""

EQUAL_WIDTH_BINS_SQL = f"""
WITH src AS (SELECT {AMOUNT} AS Amount, {VALUE} AS Value FROM transactions),
lv AS (SELECT 'Amount' AS feature, Amount AS v FROM src WHERE Amount IS NOT NULL
       UNION ALL SELECT 'Value', Value FROM src WHERE Value IS NOT NULL),
mm AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM lv GROUP BY feature),
edges AS (SELECT feature, CASE WHEN lo = hi THEN [lo]
                          ELSE [lo + i * (hi - lo) / 5 FOR i IN range(6)] END AS e FROM mm),
b AS (SELECT lv.feature, len(list_filter(e[2:len(e) - 1], lambda x: x < v)) AS bin
      FROM lv JOIN edges USING (feature)),
g AS (SELECT feature, unnest(range(greatest(len(e) - 1, 1)))::INTEGER AS bin, e FROM edges)
SELECT g.feature, g.bin, g.e[g.bin + 1] AS lower, CASE WHEN len(g.e) = 1 THEN g.e[1] ELSE g.e[g.bin + 2] END AS upper,
       (SELECT count(*) FROM b WHERE b.feature = g.feature AND b.bin = g.bin)::BIGINT AS count
FROM g"""
