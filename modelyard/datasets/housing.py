"""Versioned feature records of housing blocks."""

from pyspark.sql import Column, DataFrame, SparkSession

from modelyard.functions.numeric import ratio_or_zero
from modelyard.operators.cleaning import once_each
from modelyard.sources.tables import read_table
from modelyard.stores.feature_group import RecordKeys

HOUSING_KEYS = RecordKeys(
    record_id="block_id", event_time="event_time", write_id="write_id"
)

HOUSE_VALUE = "median_house_value"
PREDICTORS = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
)
HOUSING_NUMERIC_COLUMNS = (*PREDICTORS, HOUSE_VALUE)
HOUSING_FEATURES = (*HOUSING_NUMERIC_COLUMNS, "ocean_proximity")


def load_housing_writes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given housing columns, deduplicated by ``write_id``."""
    return once_each(
        read_table(spark, data_dir, "housing_blocks"), ["write_id"], *columns
    )


def household_ratios() -> dict[str, Column]:
    """Return ratio features that make blocks of different sizes comparable."""
    return {
        "rooms_per_household": ratio_or_zero("total_rooms", "households"),
        "bedrooms_per_room": ratio_or_zero("total_bedrooms", "total_rooms"),
        "people_per_household": ratio_or_zero("population", "households"),
    }
