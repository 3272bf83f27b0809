"""Check feature attributions and baselines against NumPy reference implementations."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from modelyard.datasets.housing import HOUSE_VALUE, HOUSING_NUMERIC_COLUMNS, PREDICTORS
from modelyard.models.attribution import (
    least_squares_attributions,
    rank_features,
    shapley_values,
)
from tests.comparing import assert_same_rows
from tests.measures import auc
from tests.tables import frame


@pytest.fixture(scope="module")
def attributions(rough_dir) -> pd.DataFrame:
    deduplicated = (
        frame(rough_dir, "housing_blocks")
        .drop_duplicates("write_id")
        .set_index("write_id")
    )
    complete_cases = deduplicated[list(HOUSING_NUMERIC_COLUMNS)].dropna().sort_index()
    centred = complete_cases - complete_cases.mean()
    return (
        centred[list(PREDICTORS)]
        * np.linalg.lstsq(centred[list(PREDICTORS)], centred[HOUSE_VALUE])[0]
    )


def test_collinear_and_constant_features_still_fit_exactly(table):
    rows = [(a, a, 2 * a, 0.1, 3 * a + 1) for a in range(5)]
    df = table("id int, a double, twice double, same double, y double", *rows)
    attribution_rows = least_squares_attributions(
        df, "id", "y", ["a", "twice", "same"]
    ).collect()
    assert all(
        row.prediction == pytest.approx(3 * row.id + 1) for row in attribution_rows
    )
    assert {row.attribution for row in attribution_rows if row.feature == "same"} == {
        0.0
    }


def test_importance_shares_are_null_when_all_attributions_are_zero(table):
    ranked = rank_features(
        table("feature string, attribution double", ("b", 0), ("a", 0)), 0.02
    ).collect()
    assert_same_rows(
        ranked, [("a", 0.0, 0.0, 1, *[None] * 4), ("b", 0.0, 0.0, 2, *[None] * 4)]
    )


def test_shapley_values_equal_mean_contribution_over_all_permutations():
    def predict(x):
        return x[:, 0] * x[:, 1] + np.maximum(x[:, 2], x[:, 0]) + 1

    inputs = np.random.default_rng(0).normal(size=(3000, 3))
    expected = np.zeros((3000, 3))
    for permutation in permutations(range(3)):
        masked_inputs = np.zeros_like(inputs)
        for feature in permutation:
            previous_prediction = predict(masked_inputs)
            masked_inputs[:, feature] = inputs[:, feature]
            expected[:, feature] += (predict(masked_inputs) - previous_prediction) / 6
    assert np.allclose(
        shapley_values(predict, inputs), np.column_stack([expected, predict(inputs)])
    )
