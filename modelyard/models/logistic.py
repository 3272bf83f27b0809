"""Logistic regression fitted with Spark ML and scored as a native column expression."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.sources import files

# A small L2 penalty keeps the weights finite when the classes are perfectly separable.
RIDGE_PENALTY = 1e-4
TOLERANCE = 1e-4
# Magnitude of the log-odds that replaces the infinite intercept when the training data has only one class.
SATURATED_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        label_col: str,
        features: Sequence[str],
        row_weight: Column | float = 1.0,
    ) -> Self:
        """Minimise the weighted log loss; Spark scales features internally. With no rows, the model predicts 0.5."""
        if train.isEmpty():
            return cls(0.0, {})
        weighted = train.withColumn("_weight", F.lit(row_weight))
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="_features"
        ).transform(weighted)
        model = LogisticRegression(
            featuresCol="_features",
            labelCol=label_col,
            weightCol="_weight",
            regParam=RIDGE_PENALTY,
            tol=TOLERANCE,
        ).fit(assembled)
        intercept = (
            model.intercept
            if math.isfinite(model.intercept)
            else math.copysign(SATURATED_LOG_ODDS, model.intercept)
        )
        return cls(
            intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.write_json(spark, path, asdict(self))

    def probability(self) -> Column:
        """Return a column expression for the predicted probability of label 1."""
        terms = [
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
