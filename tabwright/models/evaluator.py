"""P4 score evaluator for MLlib's model tuning tools."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabwright.functions.metrics import p4_score


class P4Evaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluator for selecting binary classifiers by P4 in ``CrossValidator``. Predictions may be labels or log-odds.

    An undefined P4 is treated as 0, so a model with an undefined score is never preferred.
    """

    def __init__(self, label: str = "label", prediction: str = "prediction"):
        super().__init__()
        self._set(labelCol=label, predictionCol=prediction)

    def _evaluate(self, dataset: DataFrame) -> float:
        return (
            dataset.agg(p4_score(self.getLabelCol(), self.getPredictionCol())).first()[
                0
            ]
            or 0.0
        )
