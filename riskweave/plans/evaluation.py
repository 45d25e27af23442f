"""Evaluation of the scorecard against the customers' fraud label.

Customers are those with readable payment times; the label is 1 when any of
their readable-time payments was found fraudulent.  Scores and labels come
from the same per-customer aggregation of the payment table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import features as ft
from riskweave.operators import metrics as mt
from riskweave.operators import scoring as sc
from riskweave.plans.applications import SCORE_CUSTOMERS_FROM_TRANSACTIONS_SQL
from riskweave.plans.sql_common import EVENT_TIME
from riskweave.sources.tables import read_scorecard, read_transactions


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(CustomerId, label, p, pred): scorecard probability, fraud label and p > 0.5 call."""
    txn = read_transactions(spark, data_dir)
    card = sc.Scorecard.from_table(read_scorecard(spark, data_dir))
    scored = sc.scored(ft.training_features(txn), card, ["CustomerId"])
    return (scored.join(ft.customer_fraud_label(txn), "CustomerId")
                  .select("CustomerId", "label", F.col("risk_probability").alias("p"),
                          (F.col("risk_probability") > F.lit(0.5)).cast("int").alias("pred")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the scorecard's high-risk calls."""
    return mt.classification_metrics(scored_customers(spark, data_dir), "label", "pred")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by actual fraud label and predicted class."""
    return mt.confusion_matrix(scored_customers(spark, data_dir), "label", "pred")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the scorecard probability against the fraud label."""
    return mt.roc_auc(scored_customers(spark, data_dir), "label", "p")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve: one point per distinct score plus the origin."""
    return mt.roc_curve(scored_customers(spark, data_dir), "label", "p")


_SCORED = f"""
sc AS ({SCORE_CUSTOMERS_FROM_TRANSACTIONS_SQL}),
lab AS (SELECT CustomerId, max(CASE WHEN FraudResult = 1 THEN 1 ELSE 0 END) AS label
        FROM transactions WHERE {EVENT_TIME} IS NOT NULL GROUP BY CustomerId),
s AS (SELECT CustomerId, label, risk_probability AS p,
             CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS pred
      FROM sc JOIN lab USING (CustomerId))"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_SCORED},
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn FROM s),
r AS (SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT n::BIGINT AS n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED},
g AS (SELECT a::INTEGER AS actual, p::INTEGER AS predicted FROM range(2) t1(a), range(2) t2(p))
SELECT actual, predicted,
       (SELECT count(*) FROM s WHERE s.label = g.actual AND s.pred = g.predicted)::BIGINT AS count
FROM g"""

ROC_AUC_SQL = f"""
WITH {_SCORED},
pos AS (SELECT p FROM s WHERE label = 1), neg AS (SELECT p FROM s WHERE label = 0),
np AS (SELECT count(*) AS n FROM pos), nn AS (SELECT count(*) AS n FROM neg),
w AS (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS won
      FROM pos, neg)
SELECT CASE WHEN np.n > 0 AND nn.n > 0 THEN w.won / (np.n * nn.n) END AS auc,
       np.n::BIGINT AS n_pos, nn.n::BIGINT AS n_neg
FROM w, np, nn"""

ROC_CURVE_SQL = f"""
WITH {_SCORED},
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s),
d AS (SELECT DISTINCT p AS threshold FROM s)
SELECT threshold,
       CASE WHEN t.N > 0 THEN (SELECT count(*) FROM s WHERE label = 0 AND s.p >= d.threshold) / t.N END AS fpr,
       CASE WHEN t.P > 0 THEN (SELECT count(*) FROM s WHERE label = 1 AND s.p >= d.threshold) / t.P END AS tpr
FROM d, t
UNION ALL
SELECT 'Infinity'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM t"""
