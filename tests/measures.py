"""Naive reference implementations of model evaluation metrics."""

import numpy as np
import pandas as pd


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    return float(np.sqrt(np.mean(np.square(actual - predicted))))


def auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = scores[labels == 1].values[:, None] - scores[labels == 0].values
    return float(np.mean((np.sign(differences) + 1) / 2))


def log_loss(labels: pd.Series, scores: pd.Series | float) -> float:
    return float(-np.mean(np.log(np.where(labels == 1, scores, 1 - scores))))
