"""Tests for bit packing, per-word encoding and token store round trips. All texts are synthetic."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opsglass.llm import queries, token_store, tokenizing
from opsglass.llm.token_files import (
    BLOCK_TOKENS,
    TokenReader,
    TokenWriter,
    required_bit_width,
    pack,
    unpack,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

_EDGE_CASE_STRINGS = [*" \t\n\r\x0b\x0c\x1c\x85\u00a0\u0301Σİ'sa7.", "<|endoftext|>"]
TEXT_FRAGMENT_STRATEGY = st.sampled_from(_EDGE_CASE_STRINGS) | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.Encoder(tokenizer.to_str())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_contiguously_lsb_first(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 127), 2**bits - 1)
    packed_int = sum(int(token) << bits * i for i, token in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(16 * bits, "little")
    assert unpack(pack(ids[:70], bits), bits)[:70].tolist() == ids[:70].tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert [required_bit_width(max_id) for max_id in (0, 1, 2, 255, 256, 49_407)] == [
        1,
        1,
        2,
        8,
        9,
        16,
    ]
    with pytest.raises(ValueError, match="8 bits"):
        pack(np.array([256]), 8)


def test_token_reader_supports_random_access():
    ids = np.random.default_rng(0).integers(0, 2**11, 3 * BLOCK_TOKENS + 5)
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, 11)
    writer.append(pa.array([None, 4]), ids[:5000], np.array([10, 4990]))
    writer.append(pa.array([9]), ids[5000:], np.array([len(ids) - 5000]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (4095, 4097),
        (4096, 8192),
        (len(ids) - 1, len(ids)),
    ]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(4).tolist() == ids[10:5000].tolist()
    with pytest.raises(KeyError):
        reader.document(5)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(content[:-1]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY, max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    assert encoder.by_word
    assert [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])] == [
        get_token_ids(tokenizer, t) for t in texts
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for text in (generate_text(seed % 3, 200) for seed in range(7)):
        assert encoder.encode(pa.array([text]))[0].tolist() == get_token_ids(
            tokenizer, text
        )


def test_multi_file_store_ignores_partial_file_from_failed_task(
    spark, corpus, tokenizer_path, tmp_path, dest
):
    texts = {n: f"Two  spaces,\n{n}" for n in range(9000)}
    path = tokenizer_path("byte_bpe_50k.json")
    whitespace_preserving_tokenizer = Tokenizer.from_file(path)
    (tmp_path / "000000-0000-lost.tokens").write_bytes(b"cut off")
    manifest_df = token_store.write_tokens(
        corpus(texts), dest, path, end_id=70_000, tokens_per_file=1000
    )
    assert manifest_df.count() >= 3
    expected = [
        [*get_token_ids(whitespace_preserving_tokenizer, text), 70_000]
        for text in texts.values()
    ]
    offsets = accumulate(map(len, expected), initial=0)
    assert_rows(
        token_store.read_tokens(spark, dest),
        zip(texts, offsets, map(len, expected), expected),
    )
    assert token_store.read_document(spark, dest, 8765).tolist() == expected[8765]
    with pytest.raises(KeyError):
        token_store.read_document(spark, dest, 9000)


def test_handles_edge_case_rows(
    spark, odd_documents, no_documents, tokenizer, tokenizer_path, dest, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    token_store.write_tokens(odd_documents, f"{dest}/odd ones", tokenizer_path(), 2)
    doc_ids, offsets, lengths, token_ids = zip(
        *collect_rows(
            token_store.read_tokens(spark, f"{dest}/odd ones").orderBy("start")
        )
    )
    assert list(doc_ids) == [None, *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1])]
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    assert sorted(zip(token_ids, doc_ids)) == sorted(
        ([*get_token_ids(tokenizer, text), 2], doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert_rows(queries.store_and_list_tokens(no_documents, f"{dest}/none"), [])


def test_sample_corpus_round_trips_through_token_store(
    spark, sample_dir, sample_texts, tokenizer
):
    doc_ids = sorted(sample_texts)
    token_ids = [
        np.array([*get_token_ids(tokenizer, sample_texts[doc_id]), 2], "<u4")
        for doc_id in doc_ids
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows(queries.packed_tokens(spark, sample_dir), expected)
