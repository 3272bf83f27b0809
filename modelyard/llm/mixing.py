"""Resample a corpus to target token shares across several dimensions using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of dimension values such as source, language and topic. Raking
rescales the cell weights to match each dimension's target marginals in turn until convergence. A cell's capped weight
is the sampling rate for its documents.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.llm.rows import PassthroughColumns
from modelyard.llm.texts import ALPHANUMERIC, Words, annotate
from modelyard.operators.joins import lookup_join
from modelyard.session import materialise, get_rows_per_task
from modelyard.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# Maps each dimension to a weight per value, or to None to use the flattened corpus distribution.
Targets = Mapping[str, Mapping[str | None, float] | None]

TOPIC_WORD_BYTES = 6

# Keeps weights finite for cells whose target is unreachable.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. The token budget is ``token_share`` of the corpus; ``max_rate`` caps expected copies per document.

    A dimension without explicit weights targets its corpus shares raised to the power ``flattening``: 1 preserves them
    and 0 makes them uniform. Raking stops when every dimension's total absolute share error is within ``tolerance``.
    """

    token_share: float = 0.5
    max_rate: float = 1.0
    flattening: float = 0.5
    tolerance: float = 1e-6
    max_sweeps: int = 200
    seed: int = DEFAULT_SEED


def mix_documents(
    docs: DataFrame,
    targets: Targets,
    settings: MixSettings = MixSettings(),
    key_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add each document's calibrated sampling ``rate`` and the number of ``copies`` sampled for the mix.

    The random draw depends only on the seed and ``key_col``, so it is stable across retries and shared by rows with
    equal or null keys. Null is a separate value in every dimension. Null or negative token counts are treated as 0;
    those documents are still sampled at their cell's rate. Empty input gives empty output, and existing ``rate`` and
    ``copies`` columns are overwritten.
    """
    rates = rake(docs, targets, settings, tokens_col).select(
        *alias_columns(copies="cell", rate="rate")
    )
    passthrough = PassthroughColumns(docs.drop("rate", "copies"), key_col, *targets)
    # Temporarily store the join key in the "copies" output column so its name cannot collide with a dimension.
    with_rates = lookup_join(
        passthrough.rows.withColumn("copies", _cell_key(targets)), rates, ["copies"]
    )
    sampled = with_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform(settings.seed, "mix", key_col))
    )
    return passthrough.restore(sampled, "rate", "copies")


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_documents`` into one row per sampled copy."""
    return mixed.withColumn(
        "copies", F.explode(F.array_repeat("copies", F.col("copies").cast("int")))
    )


def rake(
    docs: DataFrame,
    targets: Targets,
    settings: MixSettings = MixSettings(),
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Return the total ``tokens`` and sampling ``rate`` per ``cell``, a string array with one value per dimension.

    Values missing from explicit weights get a target of 0, and the weights of values with no tokens are redistributed.
    If the targets are infeasible, raking stops after ``max_sweeps`` iterations and logs a warning with the remaining
    error. Raking runs on the driver if the cells fit in one task; otherwise the same algorithm runs in Spark.
    """
    token_sum = F.sum(F.greatest(F.col(tokens_col).cast("bigint"), F.lit(0)))
    cells = materialise(
        docs.groupBy(_cell_key(targets).alias("cell")).agg(token_sum.alias("tokens"))
    )
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not total_tokens:
        return cells.withColumn(
            "rate", F.lit(min(settings.token_share, settings.max_rate))
        )

    budget = settings.token_share * total_tokens
    goals = [
        _marginal_targets(cells, dim_idx, weights, budget, settings)
        for dim_idx, weights in enumerate(targets.values())
    ]
    rake_fn = (
        _rake_in_memory
        if n_cells <= get_rows_per_task(docs.sparkSession)
        else _rake_in_spark
    )
    raked, max_error = rake_fn(cells, goals, settings.tolerance * budget, settings)
    if max_error > settings.tolerance * budget:
        log.warning(
            "the targets cannot all be met: a dimension is off by %.3g%% of the mix",
            100 * max_error / budget,
        )
    return raked.select(
        "cell", "tokens", F.least("weight", F.lit(settings.max_rate)).alias("rate")
    )


def add_token_counts_and_topics(
    docs: DataFrame, topic_bits: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the alphanumeric word count, and a ``topic`` column if the input does not have one.

    The topic is one of ``2 ** topic_bits`` buckets from a SimHash (random hyperplane hash) of the longer words, so
    texts with similar vocabulary tend to share a bucket. It needs no training, but is no substitute for curated topics.
    Null or empty texts get 0 tokens and topic 0.
    """
    schema = (
        "n_tokens bigint"
        if "topic" in docs.columns
        else "n_tokens bigint, topic bigint"
    )
    return annotate(
        docs, text_col, schema, partial(_compute_token_counts_and_topics, topic_bits)
    )


def _compute_token_counts_and_topics(topic_bits: int, texts: list[bytes]) -> dict:
    words = Words([text.lower() for text in texts], ALPHANUMERIC)
    long_word_idx = np.flatnonzero(words.lengths >= TOPIC_WORD_BYTES)
    hashes = words.hash_pieces(
        words.starts[long_word_idx], words.lengths[long_word_idx]
    )
    text_idx = words.owners()[long_word_idx]
    topics = np.zeros(len(texts), np.int64)
    for bit in range(topic_bits):
        topics += (
            np.bincount(text_idx, (hashes >> bit & 1) - 0.5, len(texts)) > 0
        ) << bit
    return {"n_tokens": words.counts, "topic": topics}


def _cell_key(targets: Targets) -> Column:
    return F.array(*[F.col(dimension).cast("string") for dimension in targets])


def _level(dim_idx: int) -> Column:
    """Return a cell's value for one dimension, wrapped in an array to make it a null-safe join key."""
    return F.slice("cell", dim_idx + 1, 1).alias("level")


def _marginal_targets(
    cells: DataFrame,
    dim_idx: int,
    weights: Mapping | None,
    budget: float,
    settings: MixSettings,
) -> DataFrame:
    """Return the target token count (``goal``) for each ``level`` of one dimension."""
    levels = cells.groupBy(_level(dim_idx)).agg(F.sum("tokens").alias("tokens"))
    if weights is None:
        levels = levels.withColumn("share", F.pow("tokens", settings.flattening))
    else:
        rows = [
            ([None if value is None else str(value)], weight)
            for value, weight in weights.items()
        ]
        weights_df = create_literal_df(
            cells.sparkSession, rows, "level array<string>, share double"
        )
        levels = lookup_join(levels, weights_df, ["level"])
    levels = materialise(
        levels.select(
            "level", *alias_columns(share="if(tokens > 0, coalesce(share, 0), 0)")
        )
    )
    total_share, min_share = levels.agg(F.sum("share"), F.min("share")).first()
    if total_share <= 0 or min_share < 0:
        raise ValueError(
            f"weights must not be negative, and some value with tokens needs one: {weights}"
        )
    return levels.select(
        "level", (F.col("share") * (budget / total_share)).alias("goal")
    )


def _rake_in_memory(
    cells: DataFrame, goals: Sequence[DataFrame], allowed: float, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Rake on the driver. Return the cells with their ``weight`` and the last iteration's max marginal error in tokens."""
    table, marginals = cells.toArrow(), []
    for dim_idx, target_rows in enumerate(target.collect() for target in goals):
        level_to_idx = {level[0]: idx for idx, (level, _) in enumerate(target_rows)}
        level_idx = np.array(
            [level_to_idx[cell[dim_idx]] for cell in table["cell"].to_pylist()]
        )
        marginals.append((level_idx, np.array([target for _, target in target_rows])))

    tokens = table["tokens"].to_numpy()
    weights = np.full(len(table), float(settings.token_share))
    for _ in range(settings.max_sweeps):
        max_error = 0.0
        for level_idx, target in marginals:
            actual = np.bincount(
                level_idx, tokens * np.minimum(weights, settings.max_rate)
            )
            factors = np.divide(
                target, actual, out=np.ones(len(target)), where=actual > 0
            )
            weights = np.minimum(weights * factors[level_idx], _MAX_WEIGHT)
            max_error = max(max_error, np.abs(target - actual).sum())
        if max_error <= allowed:
            break
    return (
        cells.sparkSession.createDataFrame(
            table.append_column("weight", pa.array(weights))
        ),
        max_error,
    )


def _rake_in_spark(
    cells: DataFrame, goals: Sequence[DataFrame], allowed: float, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Distributed version of ``_rake_in_memory`` that scales to any number of cells."""
    cells = cells.withColumn("weight", F.lit(float(settings.token_share)))
    expected_tokens = F.sum(
        F.col("tokens") * F.least("weight", F.lit(settings.max_rate))
    ).alias("reached")
    scaled_weight = F.least(
        F.expr("weight * coalesce(try_divide(goal, reached), 1)"), F.lit(_MAX_WEIGHT)
    ).alias("weight")
    for _ in range(settings.max_sweeps):
        max_error = 0.0
        for dim_idx, target in enumerate(goals):
            marginal = materialise(
                cells.groupBy(_level(dim_idx))
                .agg(expected_tokens)
                .join(target, "level")
            )
            max_error = max(
                max_error, marginal.agg(F.expr("sum(abs(goal - reached))")).first()[0]
            )
            joined = lookup_join(
                cells.select("*", _level(dim_idx)), marginal, ["level"]
            )
            cells = materialise(joined.select("cell", "tokens", scaled_weight))
        if max_error <= allowed:
            break
    return cells, max_error
