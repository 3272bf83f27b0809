"""Batch scoring of files, captured requests and tables."""

import re
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_FEATURES, predicted_churn_label
from modelyard.datasets.sales import PRICE_FEATURES, usable_sales
from modelyard.datasets.traffic import IS_JSON, feature_columns, request_features
from modelyard.functions.columns import alias_columns
from modelyard.functions.parsing import DECIMAL_PATTERN, parse_csv_numbers
from modelyard.functions.text import unescape_path
from modelyard.models.boosting import BoostedTrees, TreeSettings, TreeTrainer
from modelyard.models.scorer import Scorer, run_scorer
from modelyard.operators.cleaning import once_each
from modelyard.operators.ordering import row_number, with_window_measures
from modelyard.plans.ingestion.landing import land_batch_lines
from modelyard.plans.training.churn import churn_model
from modelyard.session import (
    run_concurrently,
    materialise,
    ensure_min_partitions,
    resolve_work_folder,
)
from modelyard.sources import files
from modelyard.sources.lines import read_lines, write_lines
from modelyard.sources.tables import read_table

__all__ = [
    "score_price_files",
    "house_price_batch_scoring",
    "churn_request_scoring",
    "custom_scorer",
]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Heuristic price model: an intercept, and weights for square feet, bedrooms, bathrooms, year built and garage spaces.
BASE_PRICE = 300_000.0
PRICE_WEIGHTS = (50.0, 25_000.0, 30_000.0, 0.0, 0.0)

_PRICE_PAYLOAD_PATTERN = re.compile(",".join([DECIMAL_PATTERN] * len(PRICE_WEIGHTS)))


def score_price_files(
    spark: SparkSession,
    model_folder: str,
    input_folder: str,
    output_folder: str,
    join_source: bool = False,
) -> DataFrame:
    """Score each file under ``input_folder`` line by line into ``<name>.out``, and return the scored lines.

    An invalid line gets an empty prediction and is counted in ``_report.json``. With ``join_source``, each
    prediction is appended to its input line, separated by a comma.
    """
    if files.exists(spark, report_path := f"{output_folder}/_report.json"):
        raise FileExistsError(f"{output_folder} already holds predictions")
    lines = read_lines(spark, input_folder).withColumn(
        "numbers", parse_csv_numbers("line", len(PRICE_FEATURES))
    )
    features = [
        F.col("numbers")[index].alias(name) for index, name in enumerate(PRICE_FEATURES)
    ]
    parsed = lines.select(
        "src_file",
        "line_no",
        "line",
        F.isnotnull("numbers").alias("is_valid"),
        *features,
    )
    scored = materialise(
        BoostedTrees.load(model_folder).predict(parsed, "predicted_price")
    )

    prediction = F.coalesce(F.col("predicted_price").cast("string"), F.lit(""))
    output_line = F.concat_ws(",", "line", prediction) if join_source else prediction
    write_lines(
        scored.withColumn("src_file", F.expr("concat(src_file, '.out')")),
        output_line,
        output_folder,
        ["line_no"],
    )
    counts = scored.agg(
        *alias_columns(lines="count(*)", invalid_lines="count_if(not is_valid)")
    ).first()
    files.write_report(spark, report_path, **counts.asDict())
    return scored


def house_price_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_folder: str | None = None,
    join_source: bool = False,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Write ``batch_lines`` to files and score them with a saved price model, training one first if none is given.

    Batch scoring needs no running endpoint. Every line is returned; a line that does not parse as five numbers has
    ``is_valid`` set to false and does not fail the job.
    """
    folder = resolve_work_folder(spark, "price-scoring", output)
    lines = read_table(spark, data_dir, "batch_lines")

    def ensure_model() -> str:
        if model_folder:
            return model_folder
        trainer = TreeTrainer(
            materialise(usable_sales(spark, data_dir)), "price", PRICE_FEATURES
        )
        trainer.fit(settings).save(f"{folder}/model")
        return f"{folder}/model"

    model_path, _ = run_concurrently(
        spark, [ensure_model, lambda: land_batch_lines(lines, f"{folder}/input")]
    )
    scored = score_price_files(
        spark, model_path, f"{folder}/input", f"{folder}/predictions", join_source
    )

    # The files contain no IDs, so the join key is the source file and line number.
    numbered_lines = with_window_measures(
        lines.drop("payload"), ["src_file"], ["line_id"], line_no=row_number()
    )
    predictions = numbered_lines.join(
        scored.withColumn("src_file", unescape_path("src_file")),
        ["src_file", "line_no"],
    )
    columns = ["line_id", "src_file", "is_valid", *PRICE_FEATURES, "predicted_price"]
    return predictions.select(*columns).withColumnsRenamed(
        {"sqft_living": "square_feet", "yr_built": "year_built"}
    )


def churn_request_scoring(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score captured JSON requests with the saved churn model. Invalid requests get an error code in ``problem``.

    Replaying real traffic shows how a model would respond before it is deployed. The error code is
    ``unsupported_type`` for non-JSON requests, and ``bad_body`` unless all five features are numeric.
    """
    network = churn_model(spark, data_dir, model_folder)
    requests = read_table(spark, data_dir, "endpoint_requests").select(
        "request_id",
        *alias_columns(
            is_json=IS_JSON, request_body=f"if({IS_JSON}, request_body, null)"
        ),
    )
    parsed = once_each(
        ensure_min_partitions(requests),
        ["request_id"],
        "is_json",
        request_features().alias("features"),
    )
    is_complete = F.expr(
        f"size(features) = {len(CHURN_FEATURES)} and forall(features, value -> value is not null)"
    )
    validated_columns = alias_columns(
        problem=F.when(~F.col("is_json"), "unsupported_type").when(
            ~is_complete.eqNullSafe(True), "bad_body"
        ),
        features=F.when(is_complete, F.col("features")),
    )
    return (
        parsed.select("request_id", *validated_columns)
        .select("request_id", "problem", *feature_columns("features"))
        .select(
            "request_id", "problem", network.probability().alias("churn_probability")
        )
        .withColumn("predicted_churn", predicted_churn_label())
        .withColumn(
            "response_json",
            F.expr(
                "nvl2(problem, null, to_json(struct(churn_probability, predicted_churn)))"
            ),
        )
    )


def _parse_price_payload(payload: str | None) -> list[float]:
    if not _PRICE_PAYLOAD_PATTERN.fullmatch(payload or ""):
        raise ValueError(f"expected {len(PRICE_WEIGHTS)} comma-separated numbers")
    return [float(field) for field in payload.split(",")]


HEURISTIC_SCORER = Scorer(
    load=lambda: {"intercept": BASE_PRICE, "weights": np.array(PRICE_WEIGHTS)},
    parse=_parse_price_payload,
    predict=lambda model, features: (
        model["intercept"] + (np.array(features) * model["weights"]).sum(axis=1)
    ).tolist(),
    format=repr,
)


def custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer = HEURISTIC_SCORER
) -> DataFrame:
    """Score ``batch_lines`` with a user-defined scorer. Records that raise an exception are marked ``failed``.

    Use this for models that Spark ML cannot load. The default ``Scorer`` is a linear heuristic and doubles as an
    example implementation.
    """
    scored = run_scorer(read_table(spark, data_dir, "batch_lines"), "payload", scorer)
    result_columns = alias_columns(
        failed="error is not null", prediction="try_cast(response as double)"
    )
    return scored.select("line_id", "payload", *result_columns)
