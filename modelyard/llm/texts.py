"""Vectorised word tokenization and helpers for processing a text column in slices of bounded size."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    list_parent_indices,
    mix64,
)

SLICE_BYTES = 2**20
PACKED_BYTES = 15
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """A batch of UTF-8 texts split into words (maximal runs of ``word_bytes``), indexed across the whole batch."""

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NOT_WHITE_SPACE):
        # Newlines delimit the texts and pad the buffer so an 8-byte read from inside any word stays in bounds.
        self.data = b"\n".join([b"", *texts, b"\n" * 7])
        self.text_starts = list_offsets([len(text) + 1 for text in texts]) + 1
        self.inside = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return list_parent_indices(self.counts)

    def detach_last_bytes(self, suffix_class: bytes, after: bytes) -> None:
        """Split off a word's last byte as a new word if it is in ``suffix_class`` and follows a byte in ``after``."""
        data = np.frombuffer(self.data, np.uint8)
        ends = self.starts + self.lengths
        to_split = np.flatnonzero(
            np.frombuffer(suffix_class, bool)[data[ends - 1]]
            & np.frombuffer(after, bool)[data[ends - 2]]
        )
        self.lengths[to_split] -= 1
        self.starts, self.lengths = np.insert(
            self.starts, to_split + 1, ends[to_split] - 1
        ), np.insert(self.lengths, to_split + 1, 1)
        self.bounds += np.searchsorted(to_split, self.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        return self.hash_pieces(self.starts, self.lengths)

    def hash_pieces(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash arbitrary byte spans of the words, eight bytes at a time."""
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_RATIO_64
            + self._eight_bytes(starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                + self._eight_bytes(starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        content = np.frombuffer(self.data, np.uint8)[self.inside]
        buffers = [
            None,
            pa.py_buffer(list_offsets(self.lengths)),
            pa.py_buffer(content),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def packed(self) -> np.ndarray:
        """Pack each word's length and up to ``PACKED_BYTES`` leading bytes into two 64-bit integers."""
        packed = np.empty((len(self.starts), 2), np.uint64)
        long_indices = np.flatnonzero(self.lengths > 8)
        packed[:, 0], packed[:, 1] = self._eight_bytes(
            self.starts, self.lengths
        ), np.minimum(self.lengths, 255)
        packed[long_indices, 1] |= (
            self._eight_bytes(
                self.starts[long_indices] + 8, self.lengths[long_indices] - 8
            )
            << 8
        )
        return packed

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the first eight bytes of each span as a zero-padded little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield lists of texts in order, flushing each list once it reaches ``slice_bytes``. Texts are never split."""
    texts, size_bytes = [], 0
    for value in column:
        texts.append(value.as_py())
        size_bytes += len(texts[-1])
        if size_bytes >= slice_bytes:
            yield texts
            texts, size_bytes = [], 0
    if texts:
        yield texts


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Text batches reach Spark's 64 MB default, and each task holds several off-heap copies of a batch. The setting is
    read at execution time, so it is left in place on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def annotate(
    docs: DataFrame,
    text_col: str,
    schema: str,
    annotator: Callable[[list[bytes]], Mapping],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``annotator``, which maps a list of texts to values keyed by column name.

    Existing columns with the same names are replaced. Only the text column is sent to Python and there is no shuffle.
    Memory usage scales with the slice size or the longest text, whichever is larger.
    """
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def annotate_batch(column: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(annotator(texts), output_schema)
            for texts in iter_text_slices(column, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so a filter on the new columns cannot make Spark evaluate it twice.
    return (
        limit_arrow_batch_size(docs)
        .drop(*output_schema.names)
        .select("*", F.inline(F.array(annotate_batch(utf8_bytes(text_col)))))
    )
