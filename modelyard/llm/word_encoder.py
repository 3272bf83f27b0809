"""Text encoding with a per-word cache of token ids, to avoid tokenizing the same word repeatedly.

The ids match the tokenizer's own output provided that it discards whitespace and splits letters from punctuation,
which ``splits_at_words`` checks.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from modelyard.llm.arrays import GOLDEN_RATIO_64, list_offsets, ranges, mix64
from modelyard.llm.texts import PACKED_BYTES, Words, byte_class

SLOT_BITS = 21

# Each cache slot stores up to this many token ids, followed by the token count.
_IDS_PER_SLOT = 7
_WORDS_PER_CALL = 256
_LETTERS = byte_class(rb"[A-Za-z]")
_SENTENCE_MARKS = byte_class(rb"[.,:;!?]")
_PROBE_TEXT = b" It's  one\ttext,\r\n\x0b\x0cwith: 12 gaps . And marks; why? So! Done."


def encode_texts(
    tokenizer: Tokenizer, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text in full and return the concatenated token ids and the token count per text."""
    encodings = (
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
        for text in texts
    )
    encoded = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check whether per-word and full-text encoding agree on a probe text with varied whitespace and punctuation."""
    return np.array_equal(
        encode_texts(tokenizer, [_PROBE_TEXT])[0],
        WordEncoder(tokenizer, 4).encode([_PROBE_TEXT])[0],
    )


class WordEncoder:
    """A fixed-size cache in front of a tokenizer. Slots store the word itself, so collisions cause no false hits."""

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = SLOT_BITS):
        self.tokenizer = tokenizer
        self.words = np.zeros((2**slot_bits, 2), np.uint64)
        self.ids = np.zeros(
            (2**slot_bits, _IDS_PER_SLOT + 1),
            np.min_scalar_type(max(tokenizer.get_vocab().values())),
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts using the cache, returning token ids and counts in the same format as ``encode_texts``."""
        words = Words(texts)
        words.detach_last_bytes(_SENTENCE_MARKS, after=_LETTERS)
        packed = words.packed()
        slots = mix64(packed[:, 0] + packed[:, 1] * GOLDEN_RATIO_64).view(np.int64) & (
            len(self.words) - 1
        )
        cached_words = self.words.take(slots, axis=0)
        cached_ids = self.ids.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_words[:, 0] != packed[:, 0]) | (cached_words[:, 1] != packed[:, 1])
        )

        spans = zip(words.starts[misses].tolist(), words.lengths[misses].tolist())
        new_words = pa.array(
            [words.data[start : start + length] for start, length in spans],
            pa.large_binary(),
        )
        new_words = new_words.dictionary_encode()
        new_ids, new_offsets = self._ask(
            [word.decode(errors="replace") for word in new_words.dictionary.to_pylist()]
        )
        id_buffer = np.concatenate(
            [cached_ids.ravel(), new_ids.astype(cached_ids.dtype)]
        )
        starts = np.arange(0, cached_ids.size, cached_ids.shape[1])
        lengths = cached_ids[:, -1].astype(np.int64)
        starts[misses], lengths[misses] = (
            cached_ids.size + new_offsets[new_words.indices],
            np.diff(new_offsets)[new_words.indices],
        )

        cacheable = misses[
            (words.lengths[misses] <= PACKED_BYTES) & (lengths[misses] <= _IDS_PER_SLOT)
        ]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self.words[slots[to_cache]] = packed[to_cache]
        self.ids[slots[to_cache], :-1] = id_buffer.take(
            starts[to_cache, None] + np.arange(_IDS_PER_SLOT), mode="clip"
        )
        self.ids[slots[to_cache], -1] = lengths[to_cache]
        return id_buffer[ranges(starts, lengths)].astype(np.uint32), np.diff(
            list_offsets(lengths)[words.bounds]
        )

    def _ask(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and per-word offsets. Words are batched to reduce tokenizer call overhead."""
        ids, offsets = [], [[0]]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            offsets.append(
                len(ids)
                + np.searchsorted([start for start, _ in encoding.offsets], word_ends)
            )
            ids += encoding.ids
        return np.array(ids, np.uint32), np.concatenate(offsets)
