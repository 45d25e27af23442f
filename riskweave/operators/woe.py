"""Binning, weight of evidence (WoE) and information value (IV).

Fitting takes two passes over the rows whatever the number of features: one
aggregation computes every numeric feature's quantile edges, and one computes
good/bad counts for every (feature, bin) from a long view.  The fitted state is
small and bounded: at most six edges per numeric feature, and one WoE per bin
or category.  Edges and the WoE of numeric bins are inlined into expressions;
categories look theirs up in a small table, which is broadcast after a check of
its size.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.timecols import parse_event_time, time_feature_columns
from riskweave.operators.profile import approx_quantiles, exact_quantiles, long_values
from riskweave.session import shared_dir
from riskweave.sources.tables import nan_to_null

NUMERIC_FEATURES = ["Amount", "Value", "transaction_hour", "transaction_dayofweek", "is_weekend",
                    "amount_abs", "is_credit", "CountryCode", "PricingStrategy"]
CATEGORICAL_FEATURES = ["ChannelId", "ProductCategory", "ProviderId"]
WOE_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
QUANTILE_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
MISSING = "MISSING"
EPSILON = 1e-10
# IV strength bands: below 0.02 Not predictive, below 0.1 Weak, below 0.3 Medium, else Strong.
IV_CUTS = ((0.02, "Not predictive"), (0.1, "Weak"), (0.3, "Medium"))
IV_STRONG = "Strong"
MIN_IV = 0.02
#: Categories of one feature up to which their table is broadcast; a larger one is joined by a shuffle.
BROADCAST_CATEGORIES = 200_000


def woe_inputs(txn: DataFrame, label: str | Column = "FraudResult") -> DataFrame:
    """Payment rows with the 12 WoE features and the label ``y``."""
    # A column of its own is read once for all features.  It also keeps the generated code short enough for
    # the JVM to compile it, as bins and weights of many features are added to it later.
    txn = txn.withColumn("__time", parse_event_time("TransactionStartTime"))
    tf = time_feature_columns("__time")
    amount = nan_to_null("Amount")
    y = F.col(label) if isinstance(label, str) else label
    return txn.select(
        *[c for c in ["TransactionId", "CustomerId"] if c in txn.columns],
        y.cast("int").alias("y"),
        amount.alias("Amount"),
        nan_to_null("Value").alias("Value"),
        tf["transaction_hour"].alias("transaction_hour"),
        tf["transaction_dayofweek"].alias("transaction_dayofweek"),
        tf["is_weekend"].alias("is_weekend"),
        F.abs(amount).alias("amount_abs"),
        F.when(amount < 0, F.lit(1)).otherwise(F.lit(0)).alias("is_credit"),
        "CountryCode", "PricingStrategy", "ChannelId", "ProductCategory", "ProviderId")


def fit_quantile_edges(df: DataFrame, features: list[str], approximate: bool = False,
                       accuracy: int = 500) -> dict[str, list[float]]:
    """Distinct quantile edges at 0, 0.2, ..., 1 per feature (one aggregation for all).

    The result is at most six numbers per feature; it is brought to the driver
    as the fitted state of the binning.
    """
    long = long_values(df, features)
    if approximate:
        inner = approx_quantiles(long, QUANTILE_PROBS[1:-1], accuracy)
        ext = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        q = inner.join(ext, "column").select(
            "column", F.concat(F.array("lo"), "q", F.array("hi")).alias("q"))
    else:
        q = exact_quantiles(long, QUANTILE_PROBS)
    edges = {}
    for r in q.collect():
        dedup = []
        for v in r["q"]:
            if not dedup or v != dedup[-1]:
                dedup.append(float(v))
        edges[r["column"]] = sorted(set(dedup))
    return edges


def fit_equal_width_edges(df: DataFrame, features: list[str], n: int = 5) -> dict[str, list[float]]:
    long = long_values(df, features)
    out = {}
    for r in long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect():
        lo, hi = float(r["lo"]), float(r["hi"])
        out[r["column"]] = [lo] if lo == hi else [lo + i * (hi - lo) / n for i in range(n + 1)]
    return out


def by_bin(value: Column, edges: list[float], results: list[Column]) -> Column:
    """The result for the bin of a value: right-closed bins, the first holds the minimum; null for null."""
    found = F.when(value.isNull(), F.lit(None))
    for e, result in zip(edges[1:-1], results):
        found = found.when(value <= F.lit(e), result)
    return found.otherwise(results[max(len(edges) - 2, 0)])


def bin_index(value: Column, edges: list[float]) -> Column:
    """Number of inner edges strictly below the value."""
    return by_bin(value, edges, [F.lit(i) for i in range(max(len(edges) - 1, 1))])


def binned_counts(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """(feature, bin, lower, upper, count) for every bin of every feature, empty bins included."""
    spark = df.sparkSession
    feats = list(edges)
    binned = df.select(*[bin_index(F.col(f).cast("double"), edges[f]).alias(f) for f in feats])
    long = binned.unpivot([], feats, "feature", "bin").where(F.col("bin").isNotNull())
    counts = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    rows = []
    for f in feats:
        e = edges[f]
        if len(e) <= 1:
            rows.append((f, 0, e[0], e[0]))
        else:
            rows += [(f, i, e[i], e[i + 1]) for i in range(len(e) - 1)]
    grid = spark.createDataFrame(rows, "feature string, bin int, lower double, upper double")
    return (grid.join(F.broadcast(counts), ["feature", "bin"], "left")
                .select("feature", "bin", "lower", "upper",
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def bin_labels(edges: dict[str, list[float]], categorical: list[str]) -> dict[str, Column]:
    """Bin label per feature: '0', '1', ... for numeric, the value itself for categories, 'MISSING' for NULL."""
    out = {}
    for f, e in edges.items():
        names = [F.lit(str(i)) for i in range(max(len(e) - 1, 1))]
        out[f] = F.coalesce(by_bin(F.col(f).cast("double"), e, names), F.lit(MISSING))
    for f in categorical:
        out[f] = F.coalesce(F.col(f).cast("string"), F.lit(MISSING))
    return out


class WoeModel:
    """Fitted WoE binning: numeric edges plus a (feature, bin, woe) table."""

    def __init__(self, edges: dict[str, list[float]], categorical: list[str], table: DataFrame):
        self.edges = edges
        self.categorical = categorical
        self.table = table

    @property
    def features(self) -> list[str]:
        return list(self.edges) + list(self.categorical)

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Replace each feature by the WoE of its bin; unseen bins give 0."""
        labels = bin_labels({}, self.categorical)
        fitted: dict[str, dict[str, float]] = {f: {} for f in self.edges}
        for r in self.table.where(F.col("feature").isin(*self.edges)).collect():  # a few bins each
            fitted[r["feature"]][r["bin"]] = r["woe"]
        columns = {}
        for f, bins in fitted.items():
            e = self.edges[f]
            values = [F.lit(bins.get(str(i), 0.0)) for i in range(max(len(e) - 1, 1))]
            columns[f"{f}_WOE"] = F.coalesce(by_bin(F.col(f).cast("double"), e, values), F.lit(bins.get(MISSING, 0.0)))
        out = df.select(*keep, *[c.alias(name) for name, c in columns.items()],
                        *[labels[f].alias(f"__bin_{f}") for f in self.categorical])
        for f in self.categorical:
            lookup = self.table.where(F.col("feature") == f).select(
                F.col("bin").alias(f"__bin_{f}"), F.col("woe").alias(f"{f}_WOE"))
            small = lookup.count() <= BROADCAST_CATEGORIES
            out = out.join(F.broadcast(lookup) if small else lookup, f"__bin_{f}", "left")
        return out.select(*keep, *[F.coalesce(F.col(f"{f}_WOE"), F.lit(0.0)).alias(f"{f}_WOE")
                                   for f in self.features])

    def save(self, path: str) -> None:
        spark = self.table.sparkSession
        meta = json.dumps({"edges": self.edges, "categorical": self.categorical})
        spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").json(f"{path}/meta")
        self.table.write.mode("overwrite").parquet(f"{path}/table")

    @classmethod
    def load(cls, spark, path: str) -> "WoeModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(meta["edges"], meta["categorical"], spark.read.parquet(f"{path}/table"))


def woe_table(df: DataFrame, edges: dict[str, list[float]], categorical: list[str]) -> DataFrame:
    """Per feature and bin: total, bad, good, shares, WoE and IV component.

    ``df`` holds the features and the 0/1 label ``y``.  With a one-class label,
    WoE and IV components are 0.
    """
    labels = bin_labels(edges, categorical)
    feats = list(edges) + list(categorical)
    binned = df.select("y", *[labels[f].alias(f) for f in feats])
    long = binned.unpivot(["y"], feats, "feature", "bin")
    counts = long.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("total"), F.sum("y").cast("bigint").alias("bad"))
    counts = counts.withColumn("good", F.col("total") - F.col("bad"))
    # Per-feature totals over the bins of one feature: a window over at most a
    # few hundred (feature, bin) rows.
    w = Window.partitionBy("feature")
    tg = F.sum("good").over(w)
    tb = F.sum("bad").over(w)
    pct_good = F.try_divide(F.col("good"), tg)
    pct_bad = F.try_divide(F.col("bad"), tb)
    one_class = (tg == 0) | (tb == 0)
    woe = F.when(one_class, F.lit(0.0)).otherwise(
        F.log((pct_good + F.lit(EPSILON)) / (pct_bad + F.lit(EPSILON))))
    out = counts.select(
        "feature", "bin", "total", "bad", "good",
        F.coalesce(pct_good, F.lit(0.0)).alias("pct_good"),
        F.coalesce(pct_bad, F.lit(0.0)).alias("pct_bad"),
        woe.alias("woe"))
    return out.withColumn(
        "iv_component",
        F.when(F.col("woe") == 0, F.lit(0.0)).otherwise((F.col("pct_good") - F.col("pct_bad")) * F.col("woe")))


def iv_strength(iv: Column) -> Column:
    expr = None
    for cut, name in IV_CUTS:
        expr = F.when(iv < F.lit(cut), F.lit(name)) if expr is None else expr.when(iv < F.lit(cut), F.lit(name))
    return expr.otherwise(F.lit(IV_STRONG))


def information_value(table: DataFrame, categorical: list[str]) -> DataFrame:
    iv = table.groupBy("feature").agg(F.sum("iv_component").alias("iv"))
    kind = F.when(F.col("feature").isin(*categorical), F.lit("Categorical")).otherwise(F.lit("Numerical"))
    return iv.select("feature", "iv", kind.alias("type"), iv_strength(F.col("iv")).alias("strength"))


def selected_features(iv: DataFrame, min_iv: float = MIN_IV) -> DataFrame:
    # The window ranks one row per rated feature.
    w = Window.orderBy(F.desc("iv"), F.asc("feature"))
    return (iv.where(F.col("iv") >= F.lit(min_iv))
              .select(F.row_number().over(w).cast("int").alias("position"),
                      F.concat(F.col("feature"), F.lit("_WOE")).alias("name"), "iv"))


def iv_summary(iv: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    pred = F.count_if(F.col("iv") >= F.lit(MIN_IV))
    strong = F.count_if(F.col("iv") >= F.lit(0.3))
    return iv.agg(n.cast("bigint").alias("n_features"), pred.cast("bigint").alias("n_predictive"),
                  (F.lit(100.0) * pred / n).alias("pct_predictive"),
                  strong.cast("bigint").alias("n_strong"), (F.lit(100.0) * strong / n).alias("pct_strong"))


def top_features(iv: DataFrame, k: int = 5) -> DataFrame:
    top = iv.orderBy(F.desc("iv"), F.asc("feature")).limit(k)
    # The window ranks the k rows left by the top-k.
    w = Window.orderBy(F.desc("iv"), F.asc("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "iv", "strength")


def fit_woe(df: DataFrame, numeric: list[str] = NUMERIC_FEATURES,
            categorical: list[str] = CATEGORICAL_FEATURES) -> WoeModel:
    """Fit edges and the WoE table on rows holding the features and ``y``."""
    edges = fit_quantile_edges(df, numeric)
    # A numeric feature with no values still gets a MISSING bin; keep it in the feature list.
    for f in numeric:
        edges.setdefault(f, [])
    edges = {f: edges[f] for f in numeric}
    # A few rows for each feature, which every encoded column looks up.
    shared_dir(df.sparkSession)
    table = woe_table(df, edges, categorical).checkpoint()
    return WoeModel(edges, categorical, table)
