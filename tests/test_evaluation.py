import pytest
from pyspark.sql import functions as F

from riskweave.operators import metrics as mt
from riskweave.plans import evaluation as ev
from tests.support import assert_same_rows, duck

CASES = [
    (ev.classification_metrics, ev.CLASSIFICATION_METRICS_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.roc_curve, ev.ROC_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_metric_examples(spark):
    labels = [0, 1, 0, 1, 0, 1, 0, 1]
    preds = [0, 1, 0, 0, 1, 1, 0, 1]
    df = spark.createDataFrame(list(zip(labels, preds)), "label int, pred int")
    r = mt.classification_metrics(df).first()
    assert (r.accuracy, r.precision, r.recall) == (0.75, 0.75, 0.75)
    auc = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, p double")
    assert mt.roc_auc(auc).first().auc == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.1), (1, 0.5)], "label int, p double")
    r1 = mt.roc_auc(one).first()
    assert r1.auc is None and (r1.n_pos, r1.n_neg) == (2, 0)
    empty = spark.createDataFrame([(1, 1)], "label int, pred int").where("label = 0")
    assert mt.classification_metrics(empty).first().accuracy == 0.0


def test_roc_curve_monotone(spark, sf001):
    pts = sorted(ev.roc_curve(spark, sf001).collect(), key=lambda r: -r.threshold)
    assert pts[0].threshold == float("inf") and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    for a, b in zip(pts, pts[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_roc_auc_matches_pair_count(spark):
    # Many tied scores, one score shared by both classes, a null score (left
    # out) and more range partitions than distinct scores.
    rows = ([(1, 0.9)] * 5 + [(0, 0.9)] * 3 + [(1, 0.5), (0, 0.5), (0, 0.1), (1, 0.1)]
            + [(0, float(i) / 50) for i in range(30)] + [(1, None)])
    df = spark.createDataFrame(rows, "label int, p double").repartition(11)
    scored = [(y, p) for y, p in rows if p is not None]
    pos = [p for y, p in scored if y == 1]
    neg = [p for y, p in scored if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    got = mt.roc_auc(df, "label", "p").first()
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    curve = mt.roc_curve(df, "label", "p").orderBy(F.desc("threshold")).collect()
    assert len(curve) == len({p for _, p in scored}) + 1
    for r in curve[1:]:
        assert r.tpr == pytest.approx(sum(p >= r.threshold for p in pos) / len(pos))
        assert r.fpr == pytest.approx(sum(p >= r.threshold for p in neg) / len(neg))
