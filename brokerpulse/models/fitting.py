"""Helpers for fitting, saving and applying the linear models."""

from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

LABEL = "label"
WEIGHT = "weight"

_ANCHOR_WEIGHT = 1e-3
_PROBABILITY_DECIMALS = 7


def fit(
    examples: DataFrame, encoder: Transformer, estimator: Estimator
) -> PipelineModel:
    """Fit a pipeline on ``examples``, which must hold only a label, a weight and the encoder inputs.

    Two anchor rows of negligible weight are added, one all zeros and one all ones. They keep the
    fit well defined when a new broker network has no history yet, or only one label class.
    """
    anchor_exprs = [
        f"cast({_ANCHOR_WEIGHT if name == WEIGHT else 'id'} AS {dtype}) AS {name}"
        for name, dtype in examples.dtypes
    ]
    anchors = examples.sparkSession.range(2, numPartitions=1).selectExpr(*anchor_exprs)
    return Pipeline(stages=[encoder, estimator]).fit(examples.unionByName(anchors))


def fit_classifier(
    examples: DataFrame, label_col: str, encoder: Transformer
) -> PipelineModel:
    """Fit a logistic regression of the 0/1 ``label_col`` on the encoder's input columns."""
    training_data = examples.selectExpr(
        *encoder.getInputCols(), f"double({label_col}) AS {LABEL}", f"1D AS {WEIGHT}"
    )
    return fit(
        training_data,
        encoder,
        LogisticRegression(weightCol=WEIGHT, regParam=1e-3, tol=1e-4),
    )


def chance() -> Column:
    """Return the positive-class probability from a fitted classifier's output.

    The value is rounded because its last digits depend on the order in which tasks finish.
    """
    return F.round(vector_to_array("probability")[1], _PROBABILITY_DECIMALS)


def build_probability_column(model: PipelineModel) -> Column:
    """Compute ``chance`` directly from the input columns, for an encoder that only assembles them.

    Applying a freshly fitted model sends it to the tasks with its training summary, which holds
    the session. The session cannot be serialized once it has observed a metric, as audits do.
    """
    assembler, classifier = model.stages
    weights = zip(
        assembler.getInputCols(),
        classifier.coefficients.toArray().tolist(),
        strict=True,
    )
    margin = sum(col(name) * weight for name, weight in weights) + classifier.intercept
    return F.round(1 / (1 + exp(-margin)), _PROBABILITY_DECIMALS)


def store(model: PipelineModel, folder: str, name: str) -> str:
    """Save the model as a new version in ``folder`` and return its path. Old versions are kept."""
    path = f"{folder}/{name}/{uuid4().hex}"
    model.save(path)
    return path
