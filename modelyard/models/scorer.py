"""Batch inference over a DataFrame with user-supplied scoring code."""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BATCH_BYTES = 6_000_000

_RESULT_TYPE = pa.struct([("response", pa.string()), ("error", pa.string())])


@dataclass(frozen=True)
class Scorer:
    """Model inference callbacks. An exception in any callback except ``load`` fails only the offending record."""

    # Loads and returns the model.
    load: Callable[[], Any]
    # Parses one payload, which may be None, into a model input.
    parse: Callable[[str | None], Any]
    # Takes the model and a list of inputs, and returns one prediction per input.
    predict: Callable[[Any, list], Sequence]
    # Formats one prediction as a response string.
    format: Callable[[Any], str] = str


def run_scorer(
    df: DataFrame,
    payload_col: str,
    scorer: Scorer,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Score each record, adding a ``response`` on success or an ``error`` on failure.

    Each ``predict`` batch holds up to ``max_batch_bytes`` of payloads. An oversized payload gets its own batch.
    """
    # Python workers reuse broadcast values across tasks, so caching the model here loads it once per worker.
    model_cache = df.sparkSession.sparkContext.broadcast({})

    @F.arrow_udf("response string, error string")
    def score_udf(payloads: pa.Array) -> pa.Array:
        if "model" not in model_cache.value:
            model_cache.value["model"] = scorer.load()
        batches = _batch_by_size(payloads, max_batch_bytes)
        return pa.array(
            [
                result
                for batch in batches
                for result in _score_batch(scorer, model_cache.value["model"], batch)
            ],
            _RESULT_TYPE,
        )

    return df.withColumn("_outcome", score_udf(payload_col)).select(
        *df.columns, "_outcome.*"
    )


def _batch_by_size(payloads: pa.Array, max_bytes: int) -> Iterator[list[str | None]]:
    batch, batch_bytes = [], 0
    for payload, size in zip(
        payloads.to_pylist(), pc.binary_length(payloads).fill_null(0).to_pylist()
    ):
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(payload)
        batch_bytes += size
    if batch:
        yield batch


def _score_batch(scorer: Scorer, model: Any, payloads: list[str | None]) -> list[dict]:
    results, inputs = {}, {}
    for index, payload in enumerate(payloads):
        try:
            inputs[index] = scorer.parse(payload)
        except Exception as error:
            results[index] = {"error": repr(error)}
    if inputs:
        results.update(
            zip(inputs, _predict_isolating_errors(scorer, model, list(inputs.values())))
        )
    return [results[index] for index in range(len(payloads))]


def _predict_isolating_errors(scorer: Scorer, model: Any, inputs: list) -> list[dict]:
    """Predict a batch, recursively bisecting it on failure to isolate the bad records."""
    try:
        pairs = zip(inputs, scorer.predict(model, inputs), strict=True)
        return [{"response": scorer.format(prediction)} for _, prediction in pairs]
    except Exception as error:
        if len(inputs) == 1:
            return [{"error": repr(error)}]
    mid = len(inputs) // 2
    return _predict_isolating_errors(
        scorer, model, inputs[:mid]
    ) + _predict_isolating_errors(scorer, model, inputs[mid:])
