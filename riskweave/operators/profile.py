"""Exploratory profile of a table: the numbers behind each chart and summary.

Most statistics are computed per column over a long ``(column, value)`` view
built with ``unpivot``, so one aggregation serves every column instead of one
scan per column.  Exact quantiles never sort a whole column: a sketch tells
where they lie, and only the values there are ranked, by running counts.
``approx_quantiles`` offers the one-pass alternative (Greenwald-Khanna
sketches).  Table-wide scalars enter row expressions as scalar subqueries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
#: Ranks of the sketch that brackets exact quantiles are right within one in so many rows.
SKETCH_ACCURACY = 5000


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_double(c: str) -> Column:
    """Column as double with NaN read as NULL."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) for every non-null, non-NaN value of the given columns."""
    wide = df.select(*[clean_double(c).alias(c) for c in cols])
    return (wide.unpivot([], cols, "column", "value")
                .where(F.col("value").isNotNull()))


def long_strings(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) for every non-null value of the given text columns."""
    return (df.select(*cols).unpivot([], cols, "column", "value")
              .where(F.col("value").isNotNull()))


def value_counts(long: DataFrame) -> DataFrame:
    """(column, value, count): the long view reduced to distinct values."""
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def quantile_brackets(long: DataFrame, probs: list[float]) -> dict[str, list[tuple[float, float]]]:
    """Disjoint intervals of each column that surely hold the values around its quantiles.

    They come from a sketch, widened by three times its rank error; a column
    with few values for that error has its whole range.
    """
    margin = 3 / SKETCH_ACCURACY
    lows, highs = [max(p - margin, 0.0) for p in probs], [min(p + margin, 1.0) for p in probs]
    found = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", F.array(*[F.lit(p) for p in lows + highs]), SKETCH_ACCURACY).alias("at"))
    brackets = {}
    for r in found.collect():  # two numbers for each column and probability
        if r["n"] < 10 * SKETCH_ACCURACY:
            brackets[r["column"]] = [(r["min"], r["max"])]
            continue
        low = [r["min"] if p == 0 else v for p, v in zip(lows, r["at"])]
        high = [r["max"] if p == 1 else v for p, v in zip(highs, r["at"][len(probs):])]
        own = []
        for start, end in sorted(zip(low, high)):
            if own and start <= own[-1][1]:
                own[-1] = (own[-1][0], max(end, own[-1][1]))
            else:
                own.append((start, end))
        brackets[r["column"]] = own
    return brackets


def squeezed(brackets: dict[str, list[tuple[float, float]]]) -> Column:
    """``value``, or outside all brackets of its column the end of the next lower one: order and ranks stay."""
    result = F.when(F.lit(False), F.col("value"))
    for column, intervals in brackets.items():
        own, below = F.when(F.lit(False), F.col("value")), float("-inf")
        for start, end in intervals:
            own = own.when(F.col("value") < F.lit(start), F.lit(below)).when(F.col("value") <= F.lit(end), F.col("value"))
            below = end
        result = result.when(F.col("column") == column, own.otherwise(F.lit(below)))
    return result


def exact_quantiles(long: DataFrame, probs: list[float]) -> DataFrame:
    """(column, q array) with quantiles interpolated linearly at p*(n-1).

    A sketch brackets each quantile, and what lies between the brackets is only
    counted.  This leaves about one row in a thousand for each quantile, whose
    running counts give the values at the two ranks around p*(n-1).  The result,
    a few numbers for each column, is brought to the driver.
    """
    few = value_counts(long.withColumn("value", squeezed(quantile_brackets(long, probs))))
    column = Window.partitionBy("column")
    ranked = few.select("column", "value", F.sum("count").over(column.orderBy("value")).alias("upto"),
                        F.sum("count").over(column).alias("n"))
    position = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    at = [F.min(F.when(F.col("upto") > end(h), F.col("value"))) for h in position for end in (F.floor, F.ceil)]
    rows = []
    for r in ranked.groupBy("column").agg(F.max("n").alias("n"), F.array(*at).alias("at")).collect():
        q = []
        for p, low, high in zip(probs, r["at"][::2], r["at"][1::2]):
            h = float(p) * (r["n"] - 1)
            q.append(low if low == high else (math.ceil(h) - h) * low + (h - math.floor(h)) * high)
        rows.append((r["column"], q))
    return long.sparkSession.createDataFrame(rows, "column string, q array<double>")


def approx_quantiles(long: DataFrame, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """(column, q array) from bounded-memory sketches; rank error about n/accuracy."""
    pct = F.array(*[F.lit(float(p)) for p in probs])
    return long.groupBy("column").agg(F.percentile_approx("value", pct, accuracy).alias("q"))


def column_overview(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Every column with its stored type, numeric/categorical kind and the row count."""
    meta = [(i + 1, f.name, f.dataType.simpleString(),
             "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "categorical")
            for i, f in enumerate(df.schema.fields)]
    schema = "position int, column string, type string, kind string"
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    return spark.createDataFrame(meta, schema).withColumn("n_rows", n_rows)


def describe_numeric(df: DataFrame) -> DataFrame:
    cols = numeric_columns(df)
    long = long_values(df, cols)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(long, [0.25, 0.5, 0.75])
    names = F.broadcast(_names(df.sparkSession, cols))
    out = names.join(moments, "column", "left").join(qs, "column", "left")
    return out.select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def _names(spark: SparkSession, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cols], "column string")


def describe_categorical(df: DataFrame) -> DataFrame:
    cols = string_columns(df)
    vc = value_counts(long_strings(df, cols))
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v")))
    per = vc.groupBy("column").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_distinct"), best.alias("b"))
    names = F.broadcast(_names(df.sparkSession, cols))
    out = names.join(per, "column", "left")
    return out.select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("b.v").alias("top"), (-F.col("b.neg")).cast("bigint").alias("freq"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null (or NaN, for floating columns) count and percent per column, highest first."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, FLOAT_TYPES):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    cols = df.columns
    long = wide.unpivot(["__n"], cols, "column", "n_missing")
    # The window ranks one row per column of the table.
    w = Window.orderBy(F.desc("n_missing"), F.asc("column"))
    return long.select(
        F.row_number().over(w).cast("int").alias("rank"), "column",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("__n")).alias("pct_missing"))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """All `bins` equal-width bins of a column: left-closed, the last closed on both sides."""
    spark = df.sparkSession
    v = df.select(clean_double(column).alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = v.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    constant = hi == lo
    return (out.where(~constant | (F.col("bin") == 0))
               .select("bin",
                       F.when(constant, lo).otherwise(lo + F.col("bin") * width).alias("lower"),
                       F.when(constant, lo).otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
               .where(hi.isNotNull()))


def gaussian_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max; bandwidth s*n^(-1/5).

    Values are first reduced to (value, count); each distinct value adds its
    kernel to every grid point, and the per-point sums are partial aggregates,
    so the shuffle carries at most `points` rows per task.
    """
    spark = df.sparkSession
    v = df.select(clean_double(column).alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    n = stats.select("n").scalar()
    s = stats.select("s").scalar()
    # A column with one distinct value has no bandwidth, and so no density.
    h = F.nullif(s * F.pow(n.cast("double"), F.lit(-0.2)), F.lit(0.0))
    step = (hi - lo) / F.lit(float(points - 1))
    distinct = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    idx = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = distinct.select(F.posexplode(idx).alias("point", "i"), "v", "c").select(
        "point",
        (F.col("c") * F.exp(F.lit(-0.5) * F.pow(((lo + F.col("point") * step) - F.col("v")) / h, 2)))
        .alias("k"))
    sums = contrib.groupBy("point").agg(F.sum("k").alias("k"))
    norm = F.lit(1.0) / (n * h * F.lit((2 * 3.141592653589793) ** 0.5))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    return (grid.join(F.broadcast(sums), "point", "left")
                .select("point", (lo + F.col("point") * step).alias("x"),
                        (F.coalesce(F.col("k"), F.lit(0.0)) * norm).alias("density")))


def category_counts(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """Value counts of text columns with fewer than max_distinct distinct values."""
    cols = string_columns(df)
    vc = value_counts(long_strings(df, cols))
    small = (vc.groupBy("column").agg(F.count(F.lit(1)).alias("nd"))
               .where(F.col("nd") < max_distinct).select("column"))
    return (vc.join(F.broadcast(small), "column", "left_semi")
              .select("column", "value", F.col("count").cast("bigint").alias("count")))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows; NULL when undefined."""
    spark = df.sparkSession
    wide = df.select(*[clean_double(c).alias(c) for c in cols])
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
            key = f"{x}\u0001{y}"
            pairs.append((x, y, key))
            aggs += [F.covar_samp(xv, yv).alias(key + "c"),
                     F.stddev_samp(xv).alias(key + "sx"),
                     F.stddev_samp(yv).alias(key + "sy"),
                     F.count(xv).alias(key + "n")]
    row = wide.agg(*aggs)
    exprs = []
    for x, y, key in pairs:
        c, sx, sy, n = (F.col(f"`{key}c`"), F.col(f"`{key}sx`"), F.col(f"`{key}sy`"),
                        F.col(f"`{key}n`"))
        defined = (n >= 2) & (sx > 0) & (sy > 0)
        r = F.when(defined, F.lit(1.0) if x == y else F.least(F.lit(1.0), F.greatest(
            F.lit(-1.0), F.try_divide(c, sx * sy))))
        exprs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
        if x != y:
            exprs.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), r.alias("r")))
    return row.select(F.explode(F.array(*exprs)).alias("p")).select("p.x", "p.y", "p.r")


def strong_correlations(matrix: DataFrame, threshold: float = 0.5) -> DataFrame:
    strong = matrix.where((F.col("x") != F.col("y")) & (F.abs("r") > threshold))
    # The window ranks pairs of a small correlation matrix.
    w = Window.orderBy(F.desc(F.abs("r")), F.asc("x"), F.asc("y"))
    return strong.select(F.row_number().over(w).cast("int").alias("rank"), "x", "y", "r")


def _fences(df: DataFrame, cols: list[str], k: float) -> tuple[DataFrame, DataFrame]:
    long = long_values(df, cols)
    qs = exact_quantiles(long, [0.25, 0.5, 0.75]).select(
        "column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"))
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1")) \
           .withColumn("lo_fence", F.col("q1") - F.lit(k) * F.col("iqr")) \
           .withColumn("hi_fence", F.col("q3") + F.lit(k) * F.col("iqr"))
    return long, qs


def box_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    long, qs = _fences(df, cols, k)
    v = F.col("value")
    per = long.join(F.broadcast(qs), "column").groupBy("column").agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("n_outliers"))
    return qs.join(per, "column").select(
        "column", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("bigint").alias("n_outliers"))


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    long, qs = _fences(df, cols, k)
    v = F.col("value")
    per = long.join(F.broadcast(qs), "column").groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("n_outliers"))
    return qs.join(per, "column").select(
        "column", F.col("lo_fence").alias("lower_bound"), F.col("hi_fence").alias("upper_bound"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
        (F.lit(100.0) * F.col("n_outliers") / F.col("n")).alias("pct_outliers"))


def grid_counts(df: DataFrame, x: str, y: str, value: str, cells: int = 20) -> DataFrame:
    """2-D equal-width cells of x against y, with a row count and the mean of value."""
    rows = df.select(clean_double(x).alias("x"), clean_double(y).alias("y"),
                     F.col(value).cast("double").alias("val")) \
             .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    b = rows.agg(F.min("x").alias("xl"), F.max("x").alias("xh"),
                 F.min("y").alias("yl"), F.max("y").alias("yh"))
    xl, xh = b.select("xl").scalar(), b.select("xh").scalar()
    yl, yh = b.select("yl").scalar(), b.select("yh").scalar()

    def cell(c, lo, hi):
        return F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor(F.lit(float(cells)) * (F.col(c) - lo) / (hi - lo)),
                    F.lit(cells - 1))).cast("int")

    return (rows.select(cell("x", xl, xh).alias("ax"), cell("y", yl, yh).alias("vx"), "val")
                .groupBy("ax", "vx")
                .agg(F.count(F.lit(1)).alias("count"), F.avg("val").alias("fraud_rate")))


def approx_percentiles(df: DataFrame, column: str, probs: list[float],
                       accuracy: int = 10000) -> DataFrame:
    """(p, value) from a Greenwald-Khanna sketch; rank error at most n/accuracy."""
    long = long_values(df, [column])
    q = approx_quantiles(long, probs, accuracy)
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value")
