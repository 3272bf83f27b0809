"""Feature preprocessing for the house value model, fitted before the trees are trained."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import HOUSE_VALUE, PREDICTORS, household_ratios
from modelyard.functions.text import normalise_whitespace
from modelyard.operators import imputation
from modelyard.operators.joins import lookup_join
from modelyard.sources import files
from modelyard.sources.formats import read_folder, write_folder

# Target encoding smoothing: each location's mean includes this many pseudo-observations at the global mean.
LOCATION_PRIOR_BLOCKS = 5


class BlockFeatures:
    """Persisted imputation values and a target encoding table with the mean house value per training location."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.names = [*PREDICTORS, *household_ratios(), "location_value"]

    def learn(self, train: DataFrame) -> None:
        """Fit on blocks with a house value. Nulls are imputed with the median, unseen locations with the global mean."""
        global_mean = train.agg(F.avg(HOUSE_VALUE)).first()[0] or 0.0
        smoothed_mean = (F.sum(HOUSE_VALUE) + LOCATION_PRIOR_BLOCKS * global_mean) / (
            F.count("*") + LOCATION_PRIOR_BLOCKS
        )
        write_folder(
            train.groupBy(_normalised_location()).agg(
                smoothed_mean.alias("location_value")
            ),
            f"{self.folder}/locations",
        )
        medians = {
            name: median or 0.0
            for name, median in imputation.compute_medians(train, PREDICTORS).items()
        }
        files.write_json(
            self.spark,
            f"{self.folder}/fill_values.json",
            medians | {"location_value": global_mean},
        )

    def apply(self, blocks: DataFrame) -> DataFrame:
        """Transform ``blocks`` so that every feature column in ``names`` is present and non-null."""
        locations = read_folder(
            self.spark,
            f"{self.folder}/locations",
            "location string, location_value double",
        )
        encoded = lookup_join(
            blocks.select("*", _normalised_location()), locations, ["location"]
        ).drop("location")
        imputed = imputation.fill_nulls(
            encoded, files.read_json(self.spark, f"{self.folder}/fill_values.json")
        )
        return imputed.withColumns(household_ratios())


def _normalised_location() -> Column:
    """Normalise the location's case and whitespace. Nulls become an empty string and form their own category."""
    return F.coalesce(
        F.upper(normalise_whitespace("ocean_proximity")), F.lit("")
    ).alias("location")
