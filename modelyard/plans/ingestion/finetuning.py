"""Export conversations as prompt/completion files for language model fine-tuning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED
from modelyard.operators.ordering import previous_row, with_window_measures
from modelyard.operators.splitting import random_split
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import write_folder
from modelyard.sources.tables import read_table

__all__ = ["finetune_dataset_export"]


def build_prompt_completion_pairs(turns: DataFrame) -> DataFrame:
    """Pair each user turn with the assistant turn directly after it, as a ``prompt`` and a ``completion``.

    Turns are deduplicated by keeping the first row ordered by role and then text, nulls last. Completions are
    prefixed with a space, as the fine-tuning format requires.
    """
    numbered_turns = turns.dropna(subset=["turn"])
    dedup_aggs = alias_columns(
        kept="min(struct(role is null, role, text is null, text))"
    )
    deduped = (
        numbered_turns.groupBy("conv_id", "turn")
        .agg(*dedup_aggs)
        .select("conv_id", "turn", "kept.role", "kept.text")
    )
    return (
        with_window_measures(
            deduped,
            ["conv_id"],
            ["turn"],
            numbered_turns,
            asked=previous_row("turn", "role", "text"),
        )
        .filter(
            "asked.role = 'user' and role = 'assistant' and asked.text != '' and text != ''"
        )
        .selectExpr(
            "conv_id",
            "asked.turn",
            "asked.text as prompt",
            "concat(' ', text) as completion",
        )
    )


def validate_examples(spark: SparkSession, folder: str) -> dict:
    """Return the example count and length statistics. Raises unless each line is exactly a prompt and a completion."""
    examples = spark.read.text(folder).select(
        F.from_json("value", "map<string, string>").alias("example")
    )
    aggs = alias_columns(
        examples="count(*)",
        well_formed="count_if(array_sort(map_keys(example)) = array('completion', 'prompt'))",
        mean_prompt_length="avg(length(example.prompt))",
        max_prompt_length="max(length(example.prompt))",
        mean_completion_length="avg(length(example.completion))",
        max_completion_length="max(length(example.completion))",
    )
    stats = examples.agg(*aggs).first().asDict()
    if malformed_count := stats["examples"] - stats.pop("well_formed"):
        raise ValueError(
            f"{malformed_count} lines in {folder} are not a prompt and a completion"
        )
    return stats


def finetune_dataset_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    validation_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export prompt/completion pairs as JSON Lines, split by conversation into training and validation sets.

    Splitting by conversation prevents training context from leaking into the validation set. The files contain
    only ``prompt`` and ``completion``; the returned DataFrame also identifies each pair's source turn.
    """
    if not 0 <= validation_share < 0.5:
        raise ValueError(
            f"the validation share must be below one half, not {validation_share}"
        )
    folder = resolve_work_folder(spark, "finetuning", output)
    split_shares = {"training": 1 - validation_share, "validation": validation_share}
    pairs = build_prompt_completion_pairs(read_table(spark, data_dir, "conversations"))
    pairs = materialise(random_split(pairs, "conv_id", split_shares, seed))

    def export_split(split: str) -> dict:
        write_folder(
            pairs.filter(F.col("split") == split).select("prompt", "completion"),
            f"{folder}/{split}",
            "json",
        )
        return validate_examples(spark, f"{folder}/{split}")

    split_stats = run_concurrently(
        spark, [partial(export_split, split) for split in split_shares]
    )
    files.write_report(
        spark, f"{folder}/report.json", **dict(zip(split_shares, split_stats))
    )
    return pairs
