"""Classification metrics, confusion matrix and exact ROC analysis.

ROC work needs, for every distinct score, how many positives and negatives
score at least as high.  Instead of one global window (a single task), scores
are first reduced to (score, positives, negatives), then range-partitioned by
score, so each partition holds a contiguous score range of bounded size
whatever the score distribution.  Partition totals are tiny, their running sums
give each partition's offset, and running sums are taken only within a
partition.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import shared_dir


def rows_if(condition: Column, copies: str | None) -> Column:
    """How many rows meet a condition, where each stands for ``copies`` equal ones."""
    if copies is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(copies))), F.lit(0))


def classification_metrics(df: DataFrame, label: str = "label", pred: str = "pred",
                           copies: str | None = None) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1; 0 on a zero denominator."""
    y, p = F.col(label), F.col(pred)
    m = df.agg(rows_if(F.lit(True), copies).alias("n"),
               rows_if((y == 1) & (p == 1), copies).alias("tp"),
               rows_if((y == 0) & (p == 0), copies).alias("tn"),
               rows_if((y == 0) & (p == 1), copies).alias("fp"),
               rows_if((y == 1) & (p == 0), copies).alias("fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))
    prec = ratio(tp, tp + fp)
    rec = ratio(tp, tp + fn)
    return m.select(F.col("n").cast("bigint").alias("n"), ratio(tp + tn, n).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"),
                    ratio(F.lit(2.0) * prec * rec, prec + rec).alias("f1"))


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Four rows (actual, predicted) in {0,1}^2 with counts, zero-filled."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label).cast("int").alias("actual"),
                        F.col(pred).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left") \
               .select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def score_counts(df: DataFrame, label: str, score: str, copies: str | None = None) -> DataFrame:
    """Per distinct non-null score: positives and negatives with that score, and with a higher one.

    The per-score table is checkpointed after range partitioning, which fixes
    each score's partition for the totals and the running sums alike.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                  spark.sparkContext.defaultParallelism)
    per = (df.groupBy(F.col(score).alias("s"))
             .agg(rows_if(F.col(label) == 1, copies).alias("pos"), rows_if(F.col(label) != 1, copies).alias("neg"))
             .where(F.col("s").isNotNull())
             .repartitionByRange(n_parts, F.desc("s"))
             .withColumn("_b", F.spark_partition_id())
             .checkpoint())
    totals = per.groupBy("_b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    # Partitions run from the highest scores down; the window spans one row per partition.
    higher = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("on"))
    within = Window.partitionBy("_b").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    return (per.join(F.broadcast(offsets), "_b")
               .select("s", "pos", "neg",
                       (F.col("op") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_above"),
                       (F.col("on") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_above")))


def roc_auc(df: DataFrame, label: str = "label", score: str = "p", copies: str | None = None) -> DataFrame:
    """Exact AUC with tied scores counted one half; NULL when a class is absent."""
    sc = score_counts(df, label, score, copies)
    agg = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                 F.sum(F.col("pos").cast("double") * F.lit(0.5) * F.col("neg")).alias("half_ties"),
                 F.sum(F.col("pos").cast("double") * F.col("neg_above")).alias("lost"))
    P, N = F.col("P"), F.col("N")
    # Of the P*N positive-negative pairs, a positive loses to every negative
    # scored above it and draws (half a win) with every tied negative.
    pairs = P.cast("double") * N
    auc = F.when((P > 0) & (N > 0), (pairs - F.col("lost") - F.col("half_ties")) / pairs)
    return agg.select(auc.alias("auc"), F.coalesce(P, F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(N, F.lit(0)).cast("bigint").alias("n_neg"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "p") -> DataFrame:
    """One point per distinct score (rates of rows scoring at least it), plus the origin."""
    sc = score_counts(df, label, score)
    totals = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P = totals.select("P").scalar()
    N = totals.select("N").scalar()
    pts = sc.select(F.col("s").cast("double").alias("threshold"),
                    F.try_divide((F.col("neg_above") + F.col("neg")).cast("double"), N).alias("fpr"),
                    F.try_divide((F.col("pos_above") + F.col("pos")).cast("double"), P).alias("tpr"))
    origin = sc.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"),
        F.when(N > 0, F.lit(0.0)).alias("fpr"), F.when(P > 0, F.lit(0.0)).alias("tpr"))
    return pts.unionByName(origin)
