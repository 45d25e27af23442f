"""Unpacking and validating logged scoring requests.

A ``predict`` body is one JSON object (record item 0); a ``predict_batch``
body is ``{"customers": [record, ...]}`` whose elements are items 0, 1, ...
Bodies are parsed on the executors with Spark's JSON functions: VARIANT
(``try_parse_json``) tells the JSON type of every member, and a
``map<string,string>`` view keeps each member's text as received, so ``5.0``
stays ``5.0``.  Batches are exploded into one row per record, so a 500-record
request spreads over the same tasks as 500 single ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES

REQUIRED_NUMBERS = ["total_amount", "days_since_last_transaction", "days_since_first_transaction"]
REQUIRED_INTEGERS = ["transaction_count"]
REQUIRED_FIELDS = ["CustomerId", "total_amount", "transaction_count",
                   "days_since_last_transaction", "days_since_first_transaction"]
OPTIONAL_INTEGERS = ["active_recently", "amount_category_code", "tx_count_category_code"]
OPTIONAL_FEATURES = [f for f in MODEL_FEATURES
                     if f not in ("total_amount", "transaction_count",
                                  "days_since_last_transaction", "days_since_first_transaction")]
OPTIONAL_NUMBERS = [f for f in OPTIONAL_FEATURES if f not in OPTIONAL_INTEGERS]

# Text that holds a decimal number: sign, digits, optional fraction and exponent, no spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text that holds an integer: sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A number outside of strings, after whatever lies between it and the number before.
NUMBER_IN_JSON = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    """JSON type of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _numbers_as_text(body: Column) -> Column:
    """The body with every number quoted, so that JSON functions keep its digits as written."""
    return F.regexp_replace(body, NUMBER_IN_JSON, '$1"$2"')


def unpack_requests(applications: DataFrame) -> DataFrame:
    """One row per request with its parsed body and shape check.

    Columns: request_id, endpoint, body_ok, body_error, records (array of
    records in list order, each as received and with its numbers as text; one
    element for ``predict``).
    """
    # Alone in a list, the body must be its only element: nothing may follow a valid value.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    v = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    kind = _kind(v)
    is_object = kind.startswith("OBJECT")
    customers_kind = _kind(F.try_variant_get(v, "$.customers", "variant"))
    is_batch = F.col("endpoint") == "predict_batch"
    shape_ok = F.when(is_batch, is_object & customers_kind.startswith("ARRAY")).otherwise(is_object)
    body_error = (F.when(v.isNull(), F.lit("body:invalid_json"))
                  .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("body:shape")))
    as_text = _numbers_as_text(F.col("payload"))
    items = lambda body: F.when(is_batch, F.from_json(body, "struct<customers: array<string>>")["customers"]).otherwise(
        F.array(body))
    records = F.when(body_error.isNull(), F.arrays_zip(items(F.col("payload")).alias("record"),
                                                       items(as_text).alias("texts")))
    return applications.select(
        "request_id", "endpoint",
        body_error.isNull().alias("body_ok"),
        body_error.alias("body_error"),
        records.alias("records"),
    )


def application_records(applications: DataFrame, all_requests: bool = False) -> DataFrame:
    """One row per record of a well-formed body: request_id, item, endpoint, record, texts.

    With ``all_requests``, a request without records has one row with a null item.
    """
    req = unpack_requests(applications)
    each = F.posexplode_outer if all_requests else F.posexplode
    return (req if all_requests else req.where("body_ok")).select(
        "request_id", "endpoint", "body_ok", "body_error", each("records").alias("item", "r")).select(
        "request_id", "endpoint", "body_ok", "body_error", F.col("item").cast("int").alias("item"),
        F.col("r.record").alias("record"), F.from_json(F.col("r.texts"), "map<string,string>").alias("texts"))


def _field_checks(record: Column, texts: Column):
    """Per field: (text as received, error or NULL) for every known field."""
    v = F.try_parse_json(record)
    out = {}

    def member(name):
        return F.try_variant_get(v, f"$.{name}", "variant")

    def missing(name):
        m = member(name)
        return m.isNull() | F.is_variant_null(m)

    def number_error(name):
        k = _kind(member(name))
        text = texts[name]
        ok = _is_number(k) | ((k == "STRING") & text.rlike(DECIMAL_TEXT))
        return F.when(missing(name), F.lit(f"{name}:missing")).when(~ok, F.lit(f"{name}:type"))

    def integer_error(name):
        k = _kind(member(name))
        text = texts[name]
        as_double = F.try_variant_get(v, f"$.{name}", "double")
        whole_number = _is_number(k) & (as_double == F.floor(as_double))
        ok = whole_number | ((k == "STRING") & text.rlike(INTEGER_TEXT))
        return F.when(missing(name), F.lit(f"{name}:missing")).when(~ok, F.lit(f"{name}:type"))

    cid_kind = _kind(member("CustomerId"))
    out["CustomerId"] = (texts["CustomerId"],
                         F.when(missing("CustomerId"), F.lit("CustomerId:missing"))
                          .when(cid_kind != "STRING", F.lit("CustomerId:type")))
    for name in REQUIRED_NUMBERS:
        out[name] = (texts[name], number_error(name))
    for name in REQUIRED_INTEGERS:
        out[name] = (texts[name], integer_error(name))
    for name in OPTIONAL_NUMBERS:
        out[name] = (texts[name], F.when(~missing(name), number_error(name)))
    for name in OPTIONAL_INTEGERS:
        out[name] = (texts[name], F.when(~missing(name), integer_error(name)))
    return out, cid_kind


def checked_records(applications: DataFrame, all_requests: bool = False) -> DataFrame:
    """Every record with field texts, the CustomerId (when a string), errors and acceptance."""
    recs = application_records(applications, all_requests)
    checks, cid_kind = _field_checks(F.col("record"), F.col("texts"))
    errors = F.array_sort(F.array_compact(F.array(*[err for _, err in checks.values()])))
    return recs.select(
        "request_id", "item", "endpoint", "body_ok", "body_error",
        F.when(cid_kind == "STRING", checks["CustomerId"][0]).alias("customer_id"),
        *[checks[name][0].alias(name) for name in checks],
        F.coalesce(F.size("texts"), F.lit(0)).cast("int").alias("n_fields"),
        errors.alias("errors"),
    ).withColumn("accepted", F.size("errors") == 0)


def parsed_application_requests(applications: DataFrame) -> DataFrame:
    """One row per record with the required fields as received."""
    recs = application_records(applications)
    texts = F.col("texts")
    return recs.select(
        "request_id", "item", "endpoint",
        *[texts[name].alias(name) for name in REQUIRED_FIELDS],
        F.coalesce(F.size(texts), F.lit(0)).cast("int").alias("n_fields"),
    )


def validated_applications(applications: DataFrame) -> DataFrame:
    """Validation result per record, plus one row (item -1) per malformed body."""
    good = checked_records(applications).select(
        "request_id", "item", "customer_id", "accepted", "errors")
    bad = (unpack_requests(applications).where(~F.col("body_ok"))
           .select("request_id", F.lit(-1).alias("item"),
                   F.lit(None).cast("string").alias("customer_id"),
                   F.lit(False).alias("accepted"),
                   F.array(F.col("body_error")).alias("errors")))
    return good.unionByName(bad)
