"""Training jobs: splits, weights, the modelling matrix, model fits and model selection.

``train_and_select_model`` trains logistic regression, a random forest and
gradient-boosted trees on the proxy label, compares them on a stratified
held-out split and saves the best pipeline (scaler, feature order and
classifier together).  The other jobs expose its pieces, and each does only the
steps that it needs.  A step's result is kept for the session as long as the
payments stay the same, so jobs that share a step do not repeat it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.operators import features as ft
from riskweave.operators import metrics as mt
from riskweave.operators import sampling as sm
from riskweave.operators import training as tr
from riskweave.operators import woe as wo
from riskweave.operators.served import ServedModel
from riskweave.operators.stages import PaymentWoe
from riskweave.plans import segmentation as seg
from riskweave.session import job_dir, shared_dir
from riskweave.sources.tables import read_stage_table, read_transactions, table_path, write_feature_list

#: Features with few values, each of which is a bin of its own in the scorecard.
SINGLE_VALUES = ["active_recently", "amount_category_code", "tx_count_category_code"]
_STEPS: dict = {}


def _once(spark, data_dir, step: str, make):
    """The result of a training step, made anew when the payments' files under ``data_dir`` have changed."""
    # This lists the files and opens none of them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, "transactions"))
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    content = tuple(files.agg(F.count(F.lit(1)), F.sum(file)).first())
    key = (spark.sparkContext.applicationId, data_dir, step)
    if key not in _STEPS or _STEPS[key][0] != content:
        _STEPS[key] = (content, make())
    return _STEPS[key][1]


def _fraud_customers(spark, data_dir) -> DataFrame:
    """training_features customers with their fraud label (one aggregation)."""
    txn = read_transactions(spark, data_dir)
    return ft.training_features(txn).join(ft.customer_fraud_label(txn), "CustomerId")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of customers keeping each fraud-label class's share."""
    cust = ft.customer_fraud_label(read_transactions(spark, data_dir))
    return sm.stratified_split(cust, "CustomerId", "label", 0.2, 42).select("CustomerId", "label", "split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights that balance the fraud-label classes."""
    cust = ft.customer_fraud_label(read_transactions(spark, data_dir))
    return sm.balanced_weights(cust, "label")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 200 customers with their 15 features (the explanation workload)."""
    tf = ft.training_features(read_transactions(spark, data_dir))
    return sm.seeded_sample(tf, "CustomerId", 200, 42)


def _modelling_rows(spark, data_dir) -> DataFrame:
    """Customers with raw features, proxy label, stratified split and training weights (checkpointed)."""
    txn = read_transactions(spark, data_dir)
    activity = ft.stored_activity(txn)
    tf = ft.training_features(txn, stored=activity)
    target = seg.proxy_target(spark, data_dir, activity)
    rows = (tf.join(target, "CustomerId", "left")
              .withColumn("label", F.coalesce(F.col("is_high_risk"), F.lit(0)).cast("int"))
              .drop("is_high_risk"))
    return _weighted(sm.stratified_split(rows, "CustomerId", "label", 0.2, 42).checkpoint())


def _weighted(rows: DataFrame) -> DataFrame:
    """Split rows with the weights that balance the classes among the training rows (checkpointed)."""
    train = rows.where(F.col("split") == "train")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    return rows.withColumn("weight", _class_weight(counts)).checkpoint()


def _class_weight(counts: dict[int, int]) -> Column:
    """The weight of a row's label that balances classes of these sizes."""
    n, k = sum(counts.values()), len(counts)
    w = F.create_map(*[x for c, m in counts.items() for x in (F.lit(c), F.lit(n / (k * m)))])
    return F.coalesce(w[F.col("label")], F.lit(1.0))


def _prepared(spark, data_dir) -> tuple[DataFrame, tr.Scaler]:
    """The modelling rows, and the scaler fitted on those for training."""
    def make():
        rows = _modelling_rows(spark, data_dir)
        return rows, tr.Scaler.fit(rows.where(F.col("split") == "train"))
    return _once(spark, data_dir, "rows", make)


def _model(spark, data_dir, name: str) -> PipelineModel:
    def make():
        rows, scaler = _prepared(spark, data_dir)
        train = rows.where(F.col("split") == "train")
        if name == "random_forest":
            train = tr.forest_rows(train, train.count(), "CustomerId")
        return tr.fit_model(name, train, scaler)
    return _once(spark, data_dir, name, make)


def _training(spark, data_dir) -> dict:
    """All three models with their test metrics, the best one, and why any failed."""
    def make():
        rows, scaler = _prepared(spark, data_dir)
        return {"rows": rows, "scaler": scaler} | _compete(
            rows.where(F.col("split") == "test"), lambda name: _model(spark, data_dir, name))
    return _once(spark, data_dir, "run", make)


def _side_by_side(spark: SparkSession, work: Callable, names: list[str]) -> list:
    """The results of ``work`` for each name, at the same time.

    A fit is a long row of short jobs, which alone leave most of a cluster idle.
    """
    # Each thread needs its own copy of the job properties.
    tasks = [inheritable_thread_target(spark)(partial(work, name)) for name in names]
    with ThreadPool(len(tasks)) as pool:
        return pool.map(lambda task: task(), tasks, chunksize=1)


def _compete(test: DataFrame, fit: Callable[[str], PipelineModel]) -> dict:
    """Fit each kind of model and measure it on the test rows; the best has the highest ROC-AUC."""
    def measured(name: str) -> tuple:
        try:
            model = fit(name)
        except Exception as exc:  # the others still compete; the run log says why
            return None, None, repr(exc)
        return model, tr.evaluate(tr.class1_probability(model, test, [
            c for c in ("label", "copies") if c in test.columns])), None

    models, results, failures = {}, {}, {}
    for name, (model, result, failure) in zip(tr.MODEL_ORDER, _side_by_side(test.sparkSession, measured, tr.MODEL_ORDER)):
        if failure is None:
            models[name], results[name] = model, result
        else:
            failures[name] = failure
    best = max(results, key=lambda name: results[name]["roc_auc"] or 0, default=None)
    return {"models": models, "results": results, "best": best, "failures": failures}


def _leaderboard(spark, run: dict, n_features: int) -> DataFrame:
    measures = ("accuracy", "precision", "recall", "f1", "roc_auc")
    rows = [(name, *(None if m[k] is None else float(m[k]) for k in measures), n_features, name == run["best"])
            for name, m in run["results"].items()]
    return spark.createDataFrame(
        rows, "model string, accuracy double, precision double, recall double, f1 double, "
              "roc_auc double, n_features int, is_best boolean")


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 standardised features per customer (scaler fitted on training rows), split and proxy label."""
    rows, scaler = _prepared(spark, data_dir)
    return scaler.stages()[0].transform(rows).select(
        "CustomerId", "split", "label", F.array(*[F.col(c) for c in tr.Z_COLUMNS]).alias("features"))


def _test_probabilities(spark, data_dir, name) -> DataFrame:
    test = _prepared(spark, data_dir)[0].where(F.col("split") == "test")
    return tr.class1_probability(_model(spark, data_dir, name), test, ["CustomerId", "label"])


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of the class-weighted random forest for every test customer."""
    return _test_probabilities(spark, data_dir, "random_forest")


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of the gradient-boosted trees for every test customer."""
    return _test_probabilities(spark, data_dir, "gradient_boosting")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the 15 features for each tree model, ranked."""
    _prepared(spark, data_dir)  # both fits share these rows
    names, rows = ["random_forest", "gradient_boosting"], []
    for name, model in zip(names, _side_by_side(spark, partial(_model, spark, data_dir), names)):
        imp = tr.importances(model, name)
        ranked = sorted(imp, key=lambda r: (-r[2], r[1]))
        rows += [(m, f, v, i + 1) for i, (m, f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def _balanced_logistic(rows: DataFrame, features: list[str]) -> tuple[tr.Scaler, LogisticRegressionModel]:
    """Class-weighted, L2-penalised logistic regression of ``label`` on standardised features, all rows."""
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    w = F.create_map(*[x for c, m in counts.items() for x in (F.lit(c), F.lit(n / (k * m)))])
    rows = rows.withColumn("weight", w[F.col("label")]).checkpoint()
    scaler = tr.Scaler.fit(rows, features)
    for stage in scaler.stages():
        rows = stage.transform(rows)
    return scaler, LogisticRegression(featuresCol="features_vec", labelCol="label", weightCol="weight",
                                      regParam=1.0 / float(n), elasticNetParam=0.0, standardization=False,
                                      maxIter=1000, tol=1e-12).fit(rows)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic regression of the fraud label, all customers."""
    shared_dir(spark)
    _, lr = _balanced_logistic(_fraud_customers(spark, data_dir), MODEL_FEATURES)
    terms = [("intercept", float(lr.intercept))] + [
        (f, float(b)) for f, b in zip(MODEL_FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def build_woe_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A scorecard that a reader can follow: points for each bin of each customer feature.

    Bins get their weight of evidence against the proxy label, and a logistic
    regression weighs the features that carry enough information.  Points add
    up to the log-odds of high risk.  Written for use on new customers; empty
    if all customers have one label.
    """
    out = out_dir or job_dir(spark, "build_woe_scorecard", key=data_dir)
    txn = read_transactions(spark, data_dir)
    activity = ft.stored_activity(txn)
    target = seg.proxy_target(spark, data_dir, activity).withColumnRenamed("is_high_risk", "y")
    rows = ft.training_features(txn, stored=activity).join(target, "CustomerId").checkpoint()
    woe = wo.fit_woe(rows, [f for f in MODEL_FEATURES if f not in SINGLE_VALUES], SINGLE_VALUES)
    ivs = {r["feature"]: r["iv"] for r in wo.information_value(woe.table, SINGLE_VALUES).collect()}
    chosen = [f"{f}_WOE" for f in MODEL_FEATURES if ivs.get(f, 0.0) >= wo.MIN_IV]
    lines = []
    if chosen:  # with one class, no feature has any evidence
        scaler, lr = _balanced_logistic(
            woe.transform(rows, ["CustomerId", "y"]).withColumnRenamed("y", "label"), chosen)
        weights = dict(zip(chosen, map(float, lr.coefficients)))
        # A few bins for each feature, also those that no customer falls into.
        fitted = {(r["feature"], r["bin"]): r for r in woe.table.collect()}
        for f in MODEL_FEATURES:
            name, found = f"{f}_WOE", {b for feature, b in fitted if feature == f}
            if f in SINGLE_VALUES:
                values = sorted(found - {wo.MISSING}, key=float)
                bins = [(v, float(v), float(v)) for v in values]
            else:
                e = woe.edges[f]
                bins = [(str(i), e[i], e[min(i + 1, len(e) - 1)]) for i in range(max(1, len(e) - 1)) if e]
            bins += [(wo.MISSING, None, None)] if wo.MISSING in found else []
            for i, (label, lower, upper) in enumerate(bins):
                r = fitted.get((f, label))
                value = r["woe"] if r else 0.0
                spread = scaler.sigmas.get(name)
                points = weights[name] * (value - scaler.mus[name]) / spread if spread else 0.0
                lines.append((f, i, lower, upper, r["total"] if r else 0, r["bad"] if r else 0, value, points))
        lines.append(("intercept", 0, None, None, None, None, None, float(lr.intercept)))
    spark.createDataFrame(lines, "feature string, bin int, lower double, upper double, customers bigint, "
                          "high_risk bigint, woe double, points double").write.mode("overwrite").parquet(f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")


def train_and_select_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard of the three models on the test split; writes the best model and run records."""
    out = out_dir or job_dir(spark, "train_and_select_model", key=data_dir)
    run = _training(spark, data_dir)
    board = _leaderboard(spark, run, len(MODEL_FEATURES))
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    if run["best"]:
        ServedModel.save(run["models"][run["best"]], out)
    imps = [r for name in run["models"] for r in tr.importances(run["models"][name], name)]
    if imps:
        spark.createDataFrame(imps, "model string, feature string, importance double") \
             .write.mode("overwrite").parquet(f"{out}/importances")
    test = run["rows"].where(F.col("split") == "test")
    for name, model in run["models"].items():
        scored = tr.class1_probability(model, test, ["CustomerId", "label"]) \
                   .withColumn("pred", (F.col("p") > F.lit(tr.PREDICTION_THRESHOLD)).cast("int"))
        mt.confusion_matrix(scored, "label", "pred").write.mode("overwrite").parquet(f"{out}/confusion/{name}")
    _append_run_log(spark, run, _run_log(spark, data_dir))
    return spark.read.parquet(f"{out}/leaderboard")


def woe_model_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard of the three models on the fraud flag of payments, from weight-of-evidence inputs.

    Bins, evidence and the choice of features come from the training rows
    alone.  Bins leave few different inputs, so models learn from each of them
    once, with its number of payments as a weight.  Writes the best model as one pipeline from raw payments on, the
    selected features and the leaderboard, which is empty if there is nothing
    to learn from.
    """
    out = out_dir or job_dir(spark, "woe_model_selection", key=data_dir)
    shared_dir(spark)
    payments = wo.woe_inputs(read_transactions(spark, data_dir).dropDuplicates(["TransactionId"]))
    payments = sm.stratified_split(payments, "TransactionId", "y", 0.2, 42).checkpoint()
    woe = wo.fit_woe(payments.where(F.col("split") == "train"))
    chosen = wo.selected_features(wo.information_value(woe.table, wo.CATEGORICAL_FEATURES))
    names = [r["name"] for r in chosen.orderBy("position").collect()]
    run = {"models": {}, "results": {}, "best": None}
    if names:  # with one class, no feature has any evidence
        rows = woe.transform(payments, ["TransactionId", "split", "y"]).select(
            "TransactionId", "split", F.col("y").alias("label"), *names)
        inputs = rows.groupBy("split", "label", *names).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
        train = inputs.where(F.col("split") == "train")
        counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.sum("copies").alias("n")).collect()}
        scaler, weight = tr.Scaler.fit_counted(train, names), _class_weight(counts)

        def fit(name: str) -> PipelineModel:
            if name == "random_forest":  # its trees draw single payments
                drawn = tr.forest_rows(rows.where(F.col("split") == "train"), sum(counts.values()), "TransactionId")
                return tr.fit_model(name, drawn.withColumn("weight", weight).checkpoint(), scaler)
            return tr.fit_model(name, train.withColumn("weight", weight * F.col("copies")), scaler)

        run = _compete(inputs.where(F.col("split") == "test"), fit)
    if run["best"]:
        whole = PipelineModel([PaymentWoe(woe), *run["models"][run["best"]].stages])
        whole.write().overwrite().save(f"{out}/best_model")
    write_feature_list(spark, names, f"{out}/feature_list")
    _leaderboard(spark, run, len(names)).write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def model_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inputs of the selected model in their order, read back from beside the saved model."""
    out = job_dir(spark, "model_feature_list", key=data_dir)
    train_and_select_model(spark, data_dir, out)
    return read_stage_table(spark, f"{out}/feature_list")


def _run_log(spark, data_dir) -> str:
    """The one log of all training runs on these payments, also in later sessions."""
    return job_dir(spark, "training_runs", key=data_dir) + "/run_log"


def _append_run_log(spark, run, path) -> str:
    run_id = uuid.uuid4().hex
    rows = []
    for name in tr.MODEL_ORDER:
        if name not in run["results"]:
            continue
        for k, v in tr.MODEL_SETTINGS[name].items():
            rows.append((run_id, name, k, str(v)))
        m = run["results"][name]
        for k in ("accuracy", "precision", "recall", "f1", "roc_auc"):
            rows.append((run_id, name, k, str(m[k])))
        rows.append((run_id, name, "n_features", str(len(MODEL_FEATURES))))
    rows += [(run_id, name, "failure", reason) for name, reason in run["failures"].items()]
    rows.append((run_id, "all", "best_model", str(run["best"])))
    spark.createDataFrame(rows, "run_id string, model string, key string, value string") \
         .write.mode("append").parquet(path)
    return run_id


def log_training_runs(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append this training run's parameters and metrics to the run log and return the log."""
    path = log_dir or _run_log(spark, data_dir)
    _append_run_log(spark, _training(spark, data_dir), path)
    return spark.read.parquet(path)


def save_load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the best pipeline, reload it and score every customer with both."""
    out = out_dir or job_dir(spark, "save_load_model")
    run = _training(spark, data_dir)
    model = run["models"][run["best"]]
    model.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    rows = run["rows"]
    before = tr.class1_probability(model, rows, ["CustomerId"]).withColumnRenamed("p", "p_before")
    after = tr.class1_probability(reloaded, rows, ["CustomerId"]).withColumnRenamed("p", "p_after")
    return (before.join(after, "CustomerId")
                  .select("CustomerId", "p_before", "p_after",
                          F.lit(tr.model_type(reloaded)).alias("model_type"),
                          F.lit(len(tr.feature_order(reloaded))).alias("n_features")))
