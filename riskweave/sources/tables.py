"""Readers for the raw input tables, with explicit schemas.

The raw tables are Parquet files named after the table in one folder:
``transactions`` (payment records), ``applications`` (logged scoring requests),
``assessments`` (behaviour-profile requests) and ``scorecard`` (the logistic
scoring model).  Reading with a declared schema keeps column types stable when
files are rewritten, and lets Catalyst prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.session import use_utc

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.LongType()),
    T.StructField("BatchId", T.LongType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ASSESSMENTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("monetary_volatility", T.DoubleType()),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("weekend_ratio", T.DoubleType()),
])

SCORECARD_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "applications": APPLICATIONS_SCHEMA,
    "assessments": ASSESSMENTS_SCHEMA,
    "scorecard": SCORECARD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def read_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def read_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorecard")


def require_columns(df: DataFrame, columns) -> None:
    """Refuse input that lacks a needed column, naming what is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def nan_to_null(column: str):
    """A double column with NaN read as SQL NULL (NaN poisons sums and counts)."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """Reload a table an earlier job wrote (Parquet), refusing a missing one by name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        raise FileNotFoundError(f"stage output {path} is missing; run the job that writes it first")
    return spark.read.parquet(path)


def write_feature_list(spark: SparkSession, names: list[str], path: str) -> DataFrame:
    """Write an ordered feature list as a (position, feature) table and return it."""
    df = spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_feature_list(spark: SparkSession, path: str) -> list[str]:
    """The features of a list written by ``write_feature_list``, in order."""
    return [r["feature"] for r in read_stage_table(spark, path).orderBy("position").collect()]


def one_record_a_line(spark: SparkSession, path: str) -> bool:
    """Whether each line of some CSV files is surely a whole record, so that many tasks can share a file."""
    field = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
    line = F.col("value")
    whole = ~line.contains('"') | line.rlike(rf"\A{field}(?:,{field})*+\z")
    # Other line ends, and lines of white space, mean different things to a reader of lines.
    plain = whole & ~line.contains("\r") & ((line == "") | (F.trim(line) != ""))
    return bool(spark.read.option("lineSep", "\n").text(path).agg(F.bool_and(plain)).first()[0])


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Payments delivered as CSV files with a header, in the types of the payments table.

    Columns are matched by their header names.  Empty text and NaN become null;
    all other text stays as it is, white space and line breaks included.  Only
    where a field has a line break does one task have to read a whole file.
    """
    use_utc(spark)
    lines = one_record_a_line(spark, path)
    reader = spark.read.option("lineSep", "\n") if lines else spark.read.option("multiLine", True)
    text = (reader.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    require_columns(text, TRANSACTIONS_SCHEMA.names)
    typed = {f.name: F.nullif(F.col(f.name), F.lit("")).cast(f.dataType) for f in TRANSACTIONS_SCHEMA}
    return text.select(*[c.alias(name) for name, c in typed.items()]).withColumns(
        {name: nan_to_null(name) for name in ("Amount", "Value")})
