"""Write a tokenized corpus to compressed shard files and read it back with random access.

A shard file contains token ids in patched frame-of-reference (PFOR) blocks, followed by a block offset index, one
entry per document, and a footer with the block and document counts. The ``manifest`` table in the same folder lists
each shard and its global token offset. It is written last, so a folder without a manifest is incomplete.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.functions.columns import alias_columns
from modelyard.llm import pfor
from modelyard.llm.arrays import list_offsets, run_starts
from modelyard.llm.storage import create_output_folder, open_file, publishing
from modelyard.llm.texts import (
    arrow_schema,
    iter_text_slices,
    limit_arrow_batch_size,
    utf8_bytes,
)
from modelyard.llm.word_encoder import WordEncoder, encode_texts, splits_at_words
from modelyard.operators.ordering import running_sum, with_window_measures
from modelyard.session import materialise, get_rows_per_task
from modelyard.sources import files
from modelyard.sources.formats import read_folder, round_trip_parquet

MAGIC = b"PFORTOK1"

_FOOTER_FORMAT = "<qq8s"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_tokens bigint, size_bytes bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 2**18


@dataclass(frozen=True)
class ShardSettings:
    """Settings for tokenizing a corpus and writing it to shards.

    ``end_id`` is appended to every document, and each block's bit width fits ``percentile`` percent of its ids.
    ``by_word`` encodes each distinct word only once, which is much faster. It requires a tokenizer that discards
    whitespace and splits letters from punctuation; other tokenizers are rejected. ``plain_specials`` treats special
    token strings in the input as ordinary text. ``shards`` defaults to the session's shuffle partition count and
    scales beyond it with the number of documents.
    """

    end_id: int
    percentile: float = 90
    by_word: bool = False
    plain_specials: bool = False
    shards: int | None = None


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    settings: ShardSettings,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, write the ids in ascending order of integer ``key_col``, and return the manifest.

    A null or empty text yields only the end id. Null keys sort first, and rows with duplicate keys are all written
    in a deterministic order. Empty input produces an empty manifest. Other columns are ignored. Task retries are
    idempotent: they rewrite the same file.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if settings.by_word and not splits_at_words(tokenizer):
        raise ValueError(
            f"{tokenizer_path} gives meaning to white space, so it cannot encode word by word"
        )
    # Python workers reuse broadcast values, so the cache of encoded words persists across tasks.
    shared = spark.sparkContext.broadcast((tokenizer, {}))
    write_partition = partial(
        _write_shard,
        create_output_folder(spark, folder),
        shared,
        settings,
        arrow_schema(_MANIFEST_SCHEMA),
    )

    df = limit_arrow_batch_size(docs).select(
        *alias_columns(doc_id=F.col(key_col).cast("bigint"), text=utf8_bytes(text_col))
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    num_shards = settings.shards or _required_shard_count(df)
    partitioned = (
        df.repartitionByRange(num_shards, *sort_keys)
        if num_shards
        else df.repartitionByRange(*sort_keys)
    )
    shards = materialise(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    with_offsets = with_window_measures(
        shards, [], ["shard"], end=running_sum("n_tokens")
    )
    return round_trip_parquet(
        with_offsets.select(*shards.columns, *alias_columns(start="end - n_tokens")),
        f"{folder}/manifest",
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids include the end id and are encoded as little-endian unsigned 32-bit integers.
    """
    manifest = read_folder(
        spark, f"{folder}/manifest", f"{_MANIFEST_SCHEMA}, start bigint"
    )
    partitioned = manifest.repartitionById(max(manifest.count(), 1), "shard")
    read_partition = partial(
        _read_shards, files.to_arrow_uri(spark, folder), arrow_schema(_DOCUMENT_SCHEMA)
    )
    return partitioned.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


class ShardReader:
    """Random-access reader for a shard file. Reads and decodes only the blocks containing the requested ids."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        num_blocks, num_docs, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(file.size() - footer_offset, footer_offset)
        )
        if magic != MAGIC:
            raise ValueError("not a token shard")
        entry_bytes = num_docs * _ENTRY_DTYPE.itemsize
        index_bytes = 8 * (num_blocks + 1)
        self.entries = np.frombuffer(
            file.read_at(entry_bytes, footer_offset - entry_bytes), _ENTRY_DTYPE
        )
        self.block_starts = np.frombuffer(
            file.read_at(index_bytes, footer_offset - entry_bytes - index_bytes), "<i8"
        )
        self.document_starts = list_offsets(self.entries["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, end)``."""
        offsets = self.block_starts[
            start // pfor.BLOCK_SIZE : -(-end // pfor.BLOCK_SIZE) + 1
        ]
        encoded = np.frombuffer(
            self.file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(encoded, offsets[:-1] - offsets[0])[
            start % pfor.BLOCK_SIZE :
        ][: end - start]


def _required_shard_count(df: DataFrame) -> int | None:
    """Return the shard count, or None if the session's shuffle partitions suffice, so Spark can coalesce small ones."""
    spark = df.sparkSession
    num_shards = math.ceil(df.count() / get_rows_per_task(spark))
    return (
        num_shards
        if num_shards > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def _write_shard(
    folder: str,
    shared: Broadcast,
    settings: ShardSettings,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    tokenizer, encoder_cache = shared.value
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = settings.plain_specials
    if not encoder_cache:
        encoder_cache["encode"] = (
            WordEncoder(tokenizer).encode
            if settings.by_word
            else partial(encode_texts, tokenizer)
        )
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06d}.pfor"
    doc_ids = []
    token_counts = []
    block_sizes = []

    with publishing(f"{folder}/{filename}") as stream:

        def write_blocks(ids: np.ndarray) -> None:
            encoded, sizes = pfor.encode(ids, settings.percentile)
            stream.write(encoded)
            block_sizes.append(sizes)

        buffered_ids = np.empty(0, np.uint32)
        for batch in chain([first_batch], batches):
            doc_ids.extend(batch["doc_id"].to_pylist())
            for texts in iter_text_slices(batch["text"]):
                ids, lengths = encoder_cache["encode"](texts)
                ids = np.concatenate(
                    [buffered_ids, np.insert(ids, lengths.cumsum(), settings.end_id)]
                )
                full_blocks, buffered_ids = np.split(
                    ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
                )
                write_blocks(full_blocks)
                token_counts.extend((lengths + 1).tolist())
        write_blocks(buffered_ids)

        block_starts = list_offsets(np.concatenate(block_sizes)).astype("<i8")
        entries = (
            (doc_id or 0, doc_id is not None, count)
            for doc_id, count in zip(doc_ids, token_counts)
        )
        stream.write(
            block_starts.tobytes() + np.fromiter(entries, _ENTRY_DTYPE).tobytes()
        )
        stream.write(
            struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, len(token_counts), MAGIC)
        )
        size_bytes = stream.tell()
    yield pa.record_batch(
        [
            [shard_id],
            [filename],
            [len(token_counts)],
            [sum(token_counts)],
            [size_bytes],
        ],
        schema=schema,
    )


def _read_shards(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        with open_file(f"{folder}/{shard['file']}") as file:
            reader = ShardReader(file)
            batch_starts = np.flatnonzero(
                run_starts(reader.document_starts[:-1] // _IDS_PER_READ)
            ).tolist()
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(reader.entries)]
            ):
                entries, offsets = (
                    reader.entries[start:end],
                    reader.document_starts[start : end + 1],
                )
                ids_per_doc = np.split(
                    reader.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                columns = [
                    doc_ids,
                    offsets[:-1] + shard["start"],
                    np.diff(offsets),
                    [ids.tobytes() for ids in ids_per_doc],
                ]
                yield pa.record_batch(columns, schema=schema)
