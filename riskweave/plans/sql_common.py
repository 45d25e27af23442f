"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

Each job module keeps plain SQL constants stating what its query returns over
the raw tables (registered as views under their table names).  They are
independent statements of the same rules, written in DuckDB's dialect.
"""

# Event time of a payment row as a naive UTC timestamp, NULL when unreadable.
EVENT_TIME = r"""(CASE WHEN regexp_full_match(TransactionStartTime,
        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    THEN timezone('UTC', try_cast(
        CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$')
             THEN TransactionStartTime ELSE TransactionStartTime || '+00:00' END
        AS TIMESTAMPTZ)) END)"""

# Amount with NaN read as NULL.
AMOUNT = "(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END)"
VALUE = "(CASE WHEN isnan(Value) THEN NULL ELSE Value END)"

# Valid payment rows: customer, amount (NaN as NULL), event time t.
VALID_PAYMENTS = f"""valid AS (
    SELECT CustomerId, {AMOUNT} AS Amount, t FROM (
        SELECT *, {EVENT_TIME} AS t FROM transactions) WHERE t IS NOT NULL)"""

# One row per customer: totals, counts and time range of valid payments, with the snapshot.
CUSTOMER_ACTIVITY = f"""{VALID_PAYMENTS},
act AS (
    SELECT CustomerId,
           count(*) AS n_rows,
           count(Amount) AS n_amounts,
           coalesce(sum(Amount), 0)::DOUBLE AS total,
           avg(Amount) AS mean_amount,
           stddev_samp(Amount) AS std_amount,
           avg(abs(Amount)) AS mean_abs_amount,
           min(t) AS first_t,
           max(t) AS last_t,
           sum(CASE WHEN isodow(t) IN (6, 7) THEN 1 ELSE 0 END) AS weekend_rows
    FROM valid GROUP BY CustomerId),
snap AS (SELECT max(t) AS s FROM valid)"""

# The 15 model features from T, N, L (days since last) and F (days since first) in a relation `base`.
FEATURES_FROM_BASE = """
    T::DOUBLE AS total_amount,
    T / greatest(N, 1) AS avg_amount,
    ln(1 + greatest(T, 0)) AS log_total_amount,
    N::DOUBLE AS transaction_count,
    ln(1 + greatest(N, 0)) AS log_transaction_count,
    T / greatest(N, 1) AS avg_txn_size,
    L::DOUBLE AS days_since_last_transaction,
    F::DOUBLE AS days_since_first_transaction,
    N / greatest(F - L, 1) AS transaction_frequency,
    greatest(F - L, 1) / greatest(N, 1) AS avg_days_between_transactions,
    CASE WHEN L <= 30 THEN 1.0 ELSE 0.0 END AS active_recently,
    F / 7.0 AS customer_tenure_weeks,
    T / greatest(F - L, 1) AS monetary_per_day,
    (CASE WHEN T <= 100 THEN 0 WHEN T <= 500 THEN 1 WHEN T <= 2000 THEN 2 ELSE 3 END)::DOUBLE
        AS amount_category_code,
    (CASE WHEN N <= 5 THEN 0 WHEN N <= 20 THEN 1 WHEN N <= 50 THEN 2 ELSE 3 END)::DOUBLE
        AS tx_count_category_code"""

# Training features per customer (days as ages at the snapshot day), as relation `tf`.
TRAINING_FEATURES = f"""{CUSTOMER_ACTIVITY},
base AS (
    SELECT CustomerId, total AS T, n_amounts AS N,
           date_diff('day', last_t::DATE, (SELECT s FROM snap)::DATE) AS L,
           date_diff('day', first_t::DATE, (SELECT s FROM snap)::DATE) AS F
    FROM act),
tf AS (SELECT CustomerId, {FEATURES_FROM_BASE} FROM base)"""
