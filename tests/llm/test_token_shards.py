"""Round-trip tests for the PFOR block codec and token shard files, using the tokenizer as the reference."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.llm import pfor
from modelyard.llm.token_shards import (
    ShardReader,
    ShardSettings,
    read_token_shards,
    write_token_shards,
)
from modelyard.llm.word_encoder import WordEncoder, encode_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text

BY_WORD_SETTINGS = ShardSettings(end_id=1, by_word=True, shards=3)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(1, 9),
)
@settings(database=None, deadline=None)
def test_pfor_round_trips_uint32_values(values, percentile, repeats):
    encoded, block_sizes = pfor.encode(
        np.array(values * repeats, np.uint32), percentile
    )
    assert (
        pfor.decode(encoded, block_sizes.cumsum() - block_sizes)[
            : len(values) * repeats
        ].tolist()
        == values * repeats
    )


def test_outliers_become_exceptions_instead_of_widening_the_block():
    values = np.arange(128, dtype=np.uint32) % 8 + 40_000
    values[[3, 77]] = 4_000_000
    # Expected size: the header, 3 bits per value, and a position byte plus 3 high bytes for each of the 2 outliers.
    assert pfor.encode(values)[1].tolist() == [7 + 48 + 2 * 4]
    assert pfor.encode(values, percentile=100)[1].tolist() == [7 + 22 * 16]


@pytest.mark.parametrize(
    ("name", "limits"),
    [("word_bpe_49k.json", BY_WORD_SETTINGS), ("byte_bpe_50k.json", ShardSettings(1))],
)
def test_shards_match_tokenizer_output_in_doc_id_order(
    spark, documents, odd, chance, output, name, limits
):
    fragments = [*"aEJs'.,!? \n\x1c\xa0\u030c1İΣ한", "<|endoftext|>", "'re"]
    texts = odd + [
        "".join(chance.choices(fragments, k=chance.randrange(40))) for _ in range(300)
    ]
    doc_ids = chance.sample(range(-500, 500), len(texts))
    write_token_shards(
        documents(texts, doc_ids), output, get_tokenizer_path(name), limits
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    sorted_docs = sorted(zip(doc_ids, texts))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in sorted_docs
    ]
    lengths = [len(token_ids) for token_ids in encoded]
    packed = [np.array(token_ids, "<u4").tobytes() for token_ids in encoded]
    assert_same_rows(
        read_token_shards(spark, output),
        zip(sorted(doc_ids), accumulate([0, *lengths]), lengths, packed),
    )


def test_word_encoder_handles_cache_collisions(odd, chance):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        (text or "").encode()
        for text in [
            *odd[:-1],
            generate_text(chance, 3_000),
            "abcdefghijklmnoX abcdefghijklmnoY",
        ]
    ]
    encoder, (token_ids, counts) = WordEncoder(tokenizer, slot_bits=6), encode_texts(
        tokenizer, texts
    )
    for text, expected in zip(texts * 2, np.split(token_ids, counts.cumsum()[:-1]) * 2):
        assert np.array_equal(encoder.encode([text])[0], expected)


def test_special_tokens_can_be_encoded_as_plain_text(documents, output):
    shard_settings = ShardSettings(end_id=1, by_word=True, plain_specials=True)
    assert (
        write_token_shards(
            documents(["<|endoftext|>"]), output, get_tokenizer_path(), shard_settings
        )
        .first()
        .n_tokens
        > 3
    )


def test_shard_reader_supports_range_reads(documents, chance, output):
    text = generate_text(chance, 2_000)
    shard = write_token_shards(
        documents([text]), output, get_tokenizer_path(), BY_WORD_SETTINGS
    ).first()
    expected = [*Tokenizer.from_file(get_tokenizer_path()).encode(text).ids, 1]
    with pa.OSFile(f"{output}/{shard.file}") as file:
        for start, end in [
            (0, 0),
            (0, 1),
            (127, 129),
            (128, 256),
            (1_000, len(expected)),
        ]:
            assert ShardReader(file).ids(start, end).tolist() == expected[start:end]
    assert (
        shard.size_bytes
        == Path(output, shard.file).stat().st_size
        < 2.2 * len(expected)
    )


def test_shard_count_scales_with_document_count(documents, output, tiny_tasks):
    manifest_df = write_token_shards(
        documents(["a"] * 48), output, get_tokenizer_path(), ShardSettings(end_id=1)
    )
    assert_same_rows(
        manifest_df.select("n_documents", "start"),
        [(4, 8 * shard) for shard in range(12)],
    )


def test_handles_empty_input_duplicates_and_column_collisions(
    spark, documents, tmp_path
):
    write_token_shards(
        documents([]), str(tmp_path / "empty"), get_tokenizer_path(), BY_WORD_SETTINGS
    )
    assert read_token_shards(spark, str(tmp_path / "empty")).count() == 0
    docs_df = documents(["a", "a", None], ids=[5, 5, None]).withColumns(
        {"shard": F.lit(9), "start": F.lit("x")}
    )
    write_token_shards(
        docs_df, str(tmp_path / "a folder"), get_tokenizer_path(), BY_WORD_SETTINGS
    )
    stored_df = read_token_shards(spark, str(tmp_path / "a folder"))
    assert_same_rows(stored_df.drop("ids"), [(None, 0, 1), (5, 1, 2), (5, 3, 2)])
    with pytest.raises(FileExistsError):
        write_token_shards(
            docs_df, str(tmp_path / "a folder"), get_tokenizer_path(), BY_WORD_SETTINGS
        )


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(documents, output):
    with pytest.raises(ValueError, match="word by word"):
        write_token_shards(
            documents(["a"]),
            output,
            get_tokenizer_path("byte_bpe_50k.json"),
            BY_WORD_SETTINGS,
        )
