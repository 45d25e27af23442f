"""Pipeline stages of this library, which MLlib saves and loads with its own."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.woe import WoeModel, woe_inputs


class PaymentWoe(Transformer, MLWritable, MLReadable):
    """Raw payments to the weight of evidence of their features, by fitted bins.

    The result has ``TransactionId`` and a column for each feature.  At the head
    of a pipeline, this lets one saved model take payments as they arrive.
    """

    def __init__(self, woe: WoeModel):
        super().__init__()
        self.woe = woe

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.woe.transform(woe_inputs(dataset, F.lit(None)), ["TransactionId"])

    def write(self) -> MLWriter:
        return PaymentWoeWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return PaymentWoeReader()


class PaymentWoeWriter(MLWriter):
    def __init__(self, stage: PaymentWoe):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.woe.save(f"{path}/woe")


class PaymentWoeReader(MLReader):
    def load(self, path: str) -> PaymentWoe:
        return PaymentWoe(WoeModel.load(self.sparkSession, f"{path}/woe"))
