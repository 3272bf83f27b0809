"""A persisted profile of the training data, used as the baseline for monitoring live traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions import statistics
from modelyard.functions.columns import alias_columns
from modelyard.operators.drift import value_counts
from modelyard.operators.profiling import (
    build_feature_names_df,
    compute_histograms,
    summarise_numeric_columns,
)
from modelyard.operators.reshape import melt, melt_numbers, union_labelled
from modelyard.sources import files
from modelyard.sources.formats import read_folder, write_folder

_CONSTRAINTS_SCHEMA = """feature string, kind string, present bigint, completeness double, mean double, std_dev double,
                  min_value double, max_value double"""
_STATISTICS_SCHEMA = """feature string, row_count bigint, present bigint, mean double, std_dev double, min_value double,
                 q1 double, q2 double, q3 double, max_value double,
                 histogram array<struct<bin_no: int, bin_start: double, bin_end: double, n: bigint>>"""


class Baseline:
    """Training data baseline, with ``constraints`` and ``statistics`` stored as one JSON line per feature.

    The ``domains`` (categorical) and ``distribution`` (numeric) tables have one row per feature value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save_constraints(
        self,
        training_df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str] = (),
    ) -> None:
        """Save each feature's completeness, plus numeric ranges, means and standard deviations and categorical domains."""
        constraints_by_kind = {
            "numeric": _infer_numeric_constraints(training_df, numeric_columns)
        }
        if categorical_columns:
            if not self._has("domains"):
                write_folder(
                    value_counts(melt(training_df, categorical_columns)),
                    f"{self.folder}/domains",
                )
            constraints_by_kind["categorical"] = _infer_categorical_constraints(
                training_df, categorical_columns
            )
        self._write(
            union_labelled(constraints_by_kind, "kind").fillna({"present": 0}),
            "constraints",
        )

    def save_statistics(
        self, training_df: DataFrame, numeric_columns: Sequence[str]
    ) -> None:
        """Save each numeric feature's moments, exact quartiles and histogram."""
        histogram_aggs = alias_columns(
            histogram="sort_array(collect_list(struct(bin_no, bin_start, bin_end, n)))"
        )
        histograms_df = (
            compute_histograms(training_df, numeric_columns)
            .groupBy("feature")
            .agg(*histogram_aggs)
        )
        self._write(
            summarise_numeric_columns(training_df, numeric_columns, sample=False).join(
                histograms_df, "feature", "left"
            ),
            "statistics",
        )

    def save_distribution(
        self, training_df: DataFrame, numeric_columns: Sequence[str]
    ) -> None:
        """Save the value counts of each numeric feature."""
        write_folder(
            value_counts(melt_numbers(training_df, numeric_columns)),
            f"{self.folder}/distribution",
        )

    def has_constraints(self) -> bool:
        """Return whether the constraints have been saved."""
        return self._has("constraints")

    def has_distribution(self) -> bool:
        """Return whether the distribution has been saved."""
        return self._has("distribution")

    def domains(self) -> DataFrame:
        """Read every observed ``value`` of each categorical ``feature``."""
        return read_folder(
            self.spark, f"{self.folder}/domains", "feature string, value string"
        )

    def distribution(self) -> DataFrame:
        """Read the value counts written by ``save_distribution``."""
        return read_folder(
            self.spark,
            f"{self.folder}/distribution",
            "feature string, value double, count bigint",
        )

    def constraints(self) -> DataFrame:
        """Read the per-feature constraints written by ``save_constraints``."""
        return read_folder(
            self.spark, f"{self.folder}/constraints", _CONSTRAINTS_SCHEMA, "json"
        )

    def statistics(self) -> DataFrame:
        """Read the per-feature statistics written by ``save_statistics``."""
        return read_folder(
            self.spark, f"{self.folder}/statistics", _STATISTICS_SCHEMA, "json"
        )

    def _has(self, subfolder: str) -> bool:
        return any(
            name.startswith("part-")
            for name in files.list_folder(self.spark, f"{self.folder}/{subfolder}")
        )

    def _write(self, df: DataFrame, subfolder: str) -> None:
        write_folder(df.repartition(1), f"{self.folder}/{subfolder}", "json")


def _infer_numeric_constraints(
    training_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    aggs = alias_columns(
        present="count(value)",
        completeness="count(value) / count(*)",
        mean=statistics.mean("value"),
        std_dev=statistics.deviation("value"),
        min_value="min(value)",
        max_value="max(value)",
    )
    stats_df = melt_numbers(training_df, columns).groupBy("feature").agg(*aggs)
    return build_feature_names_df(training_df, columns).join(
        stats_df, "feature", "left"
    )


def _infer_categorical_constraints(
    training_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    aggs = alias_columns(present="count(value)", completeness="count(value) / count(*)")
    stats_df = melt(training_df, columns).groupBy("feature").agg(*aggs)
    return build_feature_names_df(training_df, columns).join(
        stats_df, "feature", "left"
    )
