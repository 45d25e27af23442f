"""Scoring with a trained model as it was saved.

A model folder holds the fitted pipeline (scaler, feature order and classifier)
and beside it the ordered list of its inputs.  Whatever is scored is matched to
that list by name, so a new model with other inputs needs no change here.  The
same projections serve tables and streams, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.bands import risk_category
from riskweave.operators.columns import align_features
from riskweave.operators.scoring import (
    HIGH_RISK_THRESHOLD, accepted_profiles, completed_application_features, price, profile_features)
from riskweave.operators.training import class1_probability, feature_order
from riskweave.sources.tables import read_feature_list, write_feature_list


@dataclass
class ServedModel:
    """A fitted pipeline and the names of its inputs."""
    pipeline: PipelineModel
    inputs: list[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ServedModel":
        """The model saved in ``folder``; raises ``FileNotFoundError`` if there is none."""
        inputs = read_feature_list(spark, f"{folder}/feature_list")
        return cls(PipelineModel.load(f"{folder}/best_model"), inputs)

    @staticmethod
    def save(pipeline: PipelineModel, folder: str) -> None:
        """Save a pipeline and its inputs; their list comes last and tells that the model is whole."""
        pipeline.write().overwrite().save(f"{folder}/best_model")
        write_feature_list(SparkSession.active(), feature_order(pipeline), f"{folder}/feature_list")

    def probability(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and the class-1 probability ``p``; inputs that are absent or null count as 0."""
        return class1_probability(self.pipeline, align_features(rows, self.inputs, keep).fillna(0.0, self.inputs), keep)

    def score_applications(self, applications: DataFrame) -> DataFrame:
        """Flag, probability and risk category of every accepted record of logged requests."""
        key = ["request_id", "item", "customer_id"]
        scored = self.probability(completed_application_features(applications), key)
        return scored.select(*key, (F.col("p") >= F.lit(HIGH_RISK_THRESHOLD)).alias("is_high_risk"),
                             F.col("p").alias("risk_probability"), risk_category("p").alias("risk_category"))

    def assess_profiles(self, assessments: DataFrame) -> DataFrame:
        """Credit offers for the valid behaviour profiles."""
        key = ["request_id", "customer_id"]
        features = accepted_profiles(assessments).select(
            *key, F.col("avg_amount").alias("__amount"), *[c.alias(f) for f, c in profile_features().items()])
        scored = self.probability(features, [*key, "__amount"])
        return price(scored.withColumnRenamed("__amount", "avg_amount"), key)
