"""Shapley values: each feature's contribution to a prediction, relative to a baseline of mean feature values."""

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.matrices import as_lists, as_matrix
from modelyard.models.network import Network
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.operators.reshape import melt, stack_rows
from modelyard.operators.scaling import Scaler

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exact Shapley values for n features require 2**n model evaluations per row.
MAX_EXACT_FEATURES = 12
MODEL_ROWS_PER_CALL = 8_192
EXPLAINED_SHARE_THRESHOLD = 0.70


def least_squares_attributions(
    df: DataFrame, key_col: str, target_col: str, features: Sequence[str]
) -> DataFrame:
    """Fit a linear model and return each row's ``attribution`` per ``feature``, ``prediction`` and ``base_value``.

    Spark computes the correlation matrix. Solving the normal equations by least squares stays exact when features
    are constant or collinear, where Spark ML would fall back to an iterative solver.
    """
    scaler = Scaler.fit(df, [*features, target_col])
    num_features = len(features)
    pairs = [
        (row, column)
        for row in range(num_features)
        for column in range(row, num_features + 1)
    ]
    standardised = df.select(
        *[
            scaler.standardised(name).alias(f"z{i}")
            for i, name in enumerate(scaler.spreads)
        ]
    )
    means = standardised.selectExpr(
        *[f"coalesce(avg(z{row} * z{column}), 0)" for row, column in pairs]
    ).first()
    correlations = np.zeros((num_features + 1, num_features + 1))
    for (row, column), mean in zip(pairs, means):
        correlations[row, column] = correlations[column, row] = mean
    coefficients = np.linalg.lstsq(
        correlations[:num_features, :num_features],
        correlations[:num_features, num_features],
        rcond=1e-12,
    )[0]

    target_stats = scaler.spreads[target_col]
    weights = (coefficients * (target_stats.deviation or 0.0)).tolist()
    attributions = {
        name: scaler.standardised(name) * weight
        for name, weight in zip(features, weights)
    }
    base_value = F.lit(target_stats.mean).cast("double")
    prediction_cols = alias_columns(
        prediction=sum(attributions.values(), base_value), base_value=base_value
    )
    explained = melt(
        df.select("*", *prediction_cols),
        attributions,
        [key_col, "prediction", "base_value"],
    )
    return explained.selectExpr(
        key_col, "feature", "value as attribution", "prediction", "base_value"
    )


def network_attributions(df: DataFrame, key_col: str, network: Network) -> DataFrame:
    """Return each row's exact ``attribution`` per ``feature``, with its ``prediction`` and the ``base_value``.

    Features outside a coalition are set to the mean learned by the network's scaler.
    """
    features = list(network.scaler.spreads)
    layers = network.layers
    if len(features) > MAX_EXACT_FEATURES:
        raise ValueError(
            f"exact Shapley values take at most {MAX_EXACT_FEATURES} features, not {len(features)}"
        )

    @F.arrow_udf("array<double>")
    def explain_batch(inputs: pa.Array) -> pa.Array:
        return as_lists(shapley_values(layers.probabilities, as_matrix(inputs)))

    explained = df.withColumn(
        "_explanation", explain_batch(network.scaler.standardised_array())
    )
    explanation = F.col("_explanation")
    feature_rows = [
        (F.lit(name), F.col(name).cast("double"), explanation[index])
        for index, name in enumerate(features)
    ]
    base_value = layers.probabilities(np.zeros((1, len(features)))).item()
    prediction_cols = alias_columns(
        prediction=explanation[len(features)], base_value=F.lit(base_value)
    )
    return explained.select(
        key_col,
        stack_rows(feature_rows, "feature", "feature_value", "attribution"),
        *prediction_cols,
    )


def shapley_values(
    predict: Callable[[np.ndarray], np.ndarray], inputs: np.ndarray
) -> np.ndarray:
    """Return each row's Shapley values against an all-zero baseline, with the prediction as the last column."""
    num_features = inputs.shape[1]
    coalitions = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
    num_other_members = coalitions.sum(axis=1, keepdims=True) - coalitions
    # A coalition's output is weighted positively for its members and negatively for all other features.
    weights = (2 * coalitions - 1) / (
        num_features * np.vectorize(math.comb)(num_features - 1, num_other_members)
    )
    results = []
    for batch in np.array_split(
        inputs, math.ceil(len(inputs) * len(coalitions) / MODEL_ROWS_PER_CALL)
    ):
        outputs = predict(
            (batch[:, None, :] * coalitions).reshape(-1, num_features)
        ).reshape(len(batch), len(coalitions))
        results.append(
            np.column_stack(
                [(outputs[:, :, None] * weights).sum(axis=1), outputs[:, -1]]
            )
        )
    return np.concatenate(results)


def rank_features(attributions: DataFrame, min_share: float) -> DataFrame:
    """Rank features by mean absolute attribution, one row each, flagging those below ``min_share`` as ``dropped``."""
    feature_stats = aggregate_with_percentiles(
        attributions,
        ["feature"],
        {"attribution": {"median_attribution": 0.5}},
        *alias_columns(mean_abs="avg(abs(attribution))"),
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank_window = Window.orderBy(F.desc("mean_abs"), "feature")
    total = F.sum("mean_abs").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_sum = F.coalesce(
        F.sum("mean_abs").over(rank_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    importance_cols = alias_columns(
        importance_rank=F.row_number().over(rank_window),
        share=F.try_divide("mean_abs", total),
        cumulative_share=F.try_divide(preceding_sum + F.col("mean_abs"), total),
        in_top_70=F.try_divide(preceding_sum, total) < EXPLAINED_SHARE_THRESHOLD,
    )
    return feature_stats.select("*", *importance_cols).withColumn(
        "dropped", F.col("share") < min_share
    )
