"""Test token counts, the range coder and token files."""

import struct
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from lodgehouse.llm import encoding
from lodgehouse.llm.corpus import resolve_tokenizer_path
from lodgehouse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from lodgehouse.llm.token_counts import count_tokens
from lodgehouse.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import sort_nulls_first, collect_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*"  \n\n\t\r\x01\x1c\x85\xa0\u2003\u0301▁.,'$<Σ字😀7"]
FRAGMENTS += ["the", "The", "'s", "<|endoftext|>"]


@cache
def library(name):
    """Return a reference function that encodes a whole text with the upstream tokenizer."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return encoding.Encoder(
        Path(name).suffix, Path(resolve_tokenizer_path(name)).read_bytes()
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_splitting_preserves_token_ids(name, texts):
    ids, offsets = encoder(name).ids(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(library(name), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_eviction_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 1000)
    assert encoder(name).cuts and (encoder(name).shortcut or name.endswith(".model"))
    for seed in range(3):
        text = generate_text(seed, 20_000)
        assert encoder(name).ids(pa.array([text]))[0].tolist() == library(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_on_unicode_text(name):
    chars = "".join(map(chr, np.random.default_rng(0).integers(0x41, 0x600, 30_000)))
    texts = [f"x {chars[i : i + 3]}.\n{chars[i]}!?" for i in range(0, len(chars), 3)]
    expected = [token for text in texts for token in library(name)(text)]
    assert encoder(name).ids(pa.array(texts))[0].tolist() == expected


def test_text_is_not_split_when_tokenizer_has_no_safe_boundaries():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.normalizer = normalizers.Prepend("x")
    tokenizer.enable_truncation(4)
    full_text_encoder = encoding.Encoder(".json", tokenizer.to_str().encode())
    assert full_text_encoder.cuts == b""
    for text in ("word", generate_text(1, 50)):
        assert full_text_encoder.ids(pa.array([text]))[0].tolist() == library(
            TOKENIZER_FILES[0]
        )(f"x{text}")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_on_edge_cases(spark, name):
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(name),
        batch_bytes=1000,
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    ]
    assert collect_rows(counts_df) == sort_nulls_first(expected)


@pytest.mark.parametrize("count", [0, 1, 2, 256, 257, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, 1 << 19])
def test_blocks_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    uniform = rng.integers(vocabulary, size=count)
    skewed = rng.zipf(1.3, count) % vocabulary
    for ids in (uniform, skewed, np.full(count, vocabulary - 1)):
        assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_block_format_is_backward_compatible():
    assert zlib.crc32(encode_block(np.arange(5000) ** 2 % 311, 400)) == 0x8F7D369E


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(0), 200_000

    def bits_per_id(ids):
        return 8 * len(encode_block(np.asarray(ids), 1024)) / size

    second_order_ids = [1, 2]
    while len(second_order_ids) < size:
        second_order_ids.append((second_order_ids[-1] + 5 * second_order_ids[-2]) % 101)
    assert bits_per_id(rng.integers(1024, size=size)) < 10.4
    assert bits_per_id(rng.integers(16, size=size)) < 4.4
    assert bits_per_id(np.arange(size) % 1000) < 1
    assert bits_per_id(second_order_ids) < 2


def test_detects_corruption_in_any_byte():
    block = encode_block(np.arange(40), 64)
    # Simulate corruption by flipping one bit in each byte in turn.
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="between 0 and 63"):
        encode_block(np.array([64]), 64)


def test_token_files_round_trip_all_rows_in_order(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*EDGE_CASE_ROWS, *((i * 37 % 200, generate_text(i, i)) for i in range(200))]
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, rows),
        path,
        resolve_tokenizer_path(TOKENIZER_FILES[1]),
        1,
        block_ids=3000,
    )
    blocks_df = spark.read.parquet(path)
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 1

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = sort_nulls_first(
        (doc_id, [*library(TOKENIZER_FILES[1])(text or ""), 1]) for doc_id, text in rows
    )
    assert sort_nulls_first((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    offset = 0
    for row in actual:
        checksum = zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids))
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            offset,
            len(row.ids),
            checksum,
        )
        offset += len(row.ids)

    # Simulate corruption by truncating each block.
    blocks_df.withColumn("block", F.substring("block", 1, 30)).write.parquet(
        f"{path}-damaged"
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, f"{path}-damaged").collect()


def test_handles_empty_input(spark, tmp_path):
    empty_df = make_documents(spark, [])
    path = str(tmp_path / "tokens")
    assert (
        count_tokens(empty_df, resolve_tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )
    write_token_files(empty_df, path, resolve_tokenizer_path(TOKENIZER_FILES[1]), 1)
    assert read_token_files(spark, path).collect() == []
