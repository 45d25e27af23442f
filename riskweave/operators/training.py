"""Model training, evaluation and persistence with MLlib pipelines.

The fitted scaler (training-row medians, means and population deviations) is
an ``SQLTransformer`` stage whose statement carries the fitted numbers, and
the feature order is the ``VectorAssembler``'s input list; both are saved in
one ``PipelineModel`` with the classifier, so a reloaded model scores exactly
as the one in memory.  The training table is checkpointed before the fits,
which scan it many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.bands import MODEL_FEATURES
from riskweave.operators import metrics as mt
from riskweave.operators.profile import exact_quantiles, long_values
from riskweave.session import shared_dir

MODEL_ORDER = ["logistic_regression", "random_forest", "gradient_boosting"]
Z_COLUMNS = [f"z_{f}" for f in MODEL_FEATURES]
PREDICTION_THRESHOLD = 0.5
#: Training rows that a forest is fitted on, about; of more rows, a seeded share is taken.
#: This bounds the forest, whose deep trees would otherwise grow with the table.
FOREST_ROWS = 200_000

MODEL_SETTINGS = {
    "logistic_regression": {"penalty": "l2", "C": 1.0, "max_iter": 1000, "class_weight": "balanced"},
    "random_forest": {"n_estimators": 100, "max_depth": 30, "max_features": "sqrt",
                      "criterion": "gini", "class_weight": "balanced", "seed": 42},
    "gradient_boosting": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "seed": 42},
}


@dataclass
class Scaler:
    """Training-row medians (fills), means and population deviations per feature."""
    features: list[str]
    medians: dict
    mus: dict
    sigmas: dict

    @classmethod
    def fit(cls, train: DataFrame, features=MODEL_FEATURES) -> "Scaler":
        med = {r["column"]: r["q"][0]
               for r in exact_quantiles(long_values(train, features), [0.5]).collect()}
        filled = train.select(*[F.coalesce(F.col(f), F.lit(med.get(f))).alias(f) for f in features])
        row = filled.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                         *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
        return cls(list(features), med, {f: row[f"m_{f}"] for f in features}, {f: row[f"s_{f}"] for f in features})

    @classmethod
    def fit_counted(cls, train: DataFrame, features: list[str]) -> "Scaler":
        """The same for rows without gaps that each stand for ``copies`` equal ones."""
        n = F.sum("copies")
        mus = train.agg(*[(F.sum(F.col(f) * F.col("copies")) / n).alias(f) for f in features]).first().asDict()
        # A constant feature has no spread, whatever the rounding of its mean.
        sigmas = train.agg(*[F.when(F.min(f) < F.max(f), F.sqrt(F.sum(
            F.pow(F.col(f) - F.lit(mus[f]), 2) * F.col("copies")) / n)).otherwise(0.0).alias(f) for f in features])
        return cls(list(features), {}, mus, sigmas.first().asDict())

    def statement(self) -> str:
        parts = []
        for f in self.features:
            med, mu, sigma = self.medians.get(f), self.mus[f], self.sigmas[f]
            x = f"coalesce(CAST({f} AS DOUBLE), CAST({med!r} AS DOUBLE))" if med is not None else f"CAST({f} AS DOUBLE)"
            if not sigma:
                z = "CAST(0.0 AS DOUBLE)"
            else:
                z = f"({x} - CAST({mu!r} AS DOUBLE)) / CAST({sigma!r} AS DOUBLE)"
            parts.append(f"{z} AS z_{f}")
        return f"SELECT *, {', '.join(parts)} FROM __THIS__"

    def stages(self):
        return [SQLTransformer(statement=self.statement()),
                VectorAssembler(inputCols=[f"z_{f}" for f in self.features], outputCol="features_vec",
                                handleInvalid="keep")]


def classifier(name: str, n_weighted: float):
    if name == "logistic_regression":
        # sum_i w_i loss_i + 1/2 |beta|^2 equals MLlib's mean weighted loss with regParam = 1/sum(w).
        return LogisticRegression(featuresCol="features_vec", labelCol="label", weightCol="weight",
                                  regParam=1.0 / n_weighted, elasticNetParam=0.0,
                                  standardization=False, maxIter=1000, tol=1e-12)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features_vec", labelCol="label", weightCol="weight",
                                      numTrees=100, maxDepth=30, featureSubsetStrategy="sqrt",
                                      impurity="gini", seed=42, maxBins=64, maxMemoryInMB=1024,
                                      cacheNodeIds=True)
    if name == "gradient_boosting":
        return GBTClassifier(featuresCol="features_vec", labelCol="label", maxIter=100,
                             stepSize=0.1, maxDepth=3, seed=42, maxBins=64)
    raise ValueError(name)


def forest_rows(train: DataFrame, n: int, key: str) -> DataFrame:
    """The rows that a forest is fitted on, of ``n`` training rows."""
    share = FOREST_ROWS / max(n, 1)
    return train.where(F.pmod(F.xxhash64(F.lit("forest"), key), F.lit(1_000_000)) < share * 1_000_000)


def fit_model(name: str, train: DataFrame, scaler: Scaler) -> PipelineModel:
    """Fit scaler stages plus one classifier on the (weighted) training rows.

    With a column ``copies``, a row stands for so many equal ones, whose weights
    are summed up in ``weight``.
    """
    n_weighted = train.agg(F.sum("weight")).first()[0] if "weight" in train.columns else 1.0
    model = classifier(name, float(n_weighted))
    if name == "gradient_boosting" and "copies" in train.columns:
        model.setWeightCol("copies")
    return Pipeline(stages=scaler.stages() + [model]).fit(train)


def class1_probability(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability of each row, or the hard prediction for models without probabilities."""
    out = model.transform(df)
    if "probability" in out.columns:
        p = vector_to_array(F.col("probability"))[1]
    else:
        p = F.col("prediction").cast("double")
    return out.select(*keep, p.alias("p"))


def evaluate(scored: DataFrame) -> dict:
    """Test metrics of scored rows (label, p, and perhaps copies): prediction 1 when p > 0.5."""
    # Stored, so that each row is scored once for all metrics.
    shared_dir(scored.sparkSession)
    rows = scored.withColumn("pred", (F.col("p") > F.lit(PREDICTION_THRESHOLD)).cast("int")).checkpoint()
    copies = "copies" if "copies" in rows.columns else None
    m = mt.classification_metrics(rows, "label", "pred", copies).first().asDict()
    m["roc_auc"] = mt.roc_auc(rows, "label", "p", copies).first()["auc"]
    return m


def importances(model: PipelineModel, name: str) -> list[tuple[str, str, float]]:
    clf = model.stages[-1]
    if not hasattr(clf, "featureImportances"):
        return []
    imp = clf.featureImportances.toArray()
    return [(name, f, float(imp[i])) for i, f in enumerate(MODEL_FEATURES)]


def model_type(model: PipelineModel) -> str:
    return type(model.stages[-1]).__name__


def feature_order(model: PipelineModel) -> list[str]:
    cols = [s for s in model.stages if isinstance(s, VectorAssembler)][0].getInputCols()
    return [c[2:] if c.startswith("z_") else c for c in cols]
