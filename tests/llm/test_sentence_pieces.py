"""Test n-best segmentation against brute force, and lossless encode/decode round trips."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lodgehouse.llm.corpus import resolve_tokenizer_path
from lodgehouse.llm.piece_lattice import SCORE_UNIT, Vocabulary, segment
from lodgehouse.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    segmentation_ids,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import sort_nulls_first, collect_rows

MODEL = resolve_tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [*"   \n\r.é字𝔘▁aa", "the", "in", "er", "tion", "Hello"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(MODEL).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def brute_force_top_scores(processor, piece_scores, text, n_best):
    """Return the ``n_best`` highest scores over all segmentations of the text."""

    @cache
    def score_suffix(suffix):
        if not suffix:
            return [0]
        candidate_scores = []
        for size in range(1, len(suffix) + 1):
            piece_id = (
                0
                if "▁" in suffix[:size]
                else processor.piece_to_id(suffix[:size].replace(" ", "▁"))
            )
            if piece_id or size == 1:
                fallback_ids = [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in suffix[0].encode()
                ]
                prefix_score = (
                    piece_scores[piece_id]
                    if piece_id
                    else piece_scores[fallback_ids].sum()
                )
                candidate_scores += [
                    prefix_score + score for score in score_suffix(suffix[size:])
                ]
        return sorted(candidate_scores, reverse=True)[:n_best]

    return [score * SCORE_UNIT for score in score_suffix(text and f" {text}")]


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
    ),
    count=st.integers(1, 9),
)
def test_n_best_segmentations_match_brute_force(vocabulary, library, texts, count):
    result = segment(vocabulary, pa.array(texts), count)
    for i, text in enumerate(texts):
        best_ids = result.ids[result.offsets[i] : result.offsets[i + 1]].tolist()
        ranked, paths = [(result.scores[i], []), *result.alternatives[i]], set()
        expected = brute_force_top_scores(library, vocabulary.scores, text, count)
        assert [score for score, _ in ranked] == expected
        for score, edits in ranked:
            ids = list(best_ids)
            for start, length, replacement in edits:
                ids[start : start + length] = replacement
            assert vocabulary.scores[ids].sum() * SCORE_UNIT == score
            assert library.decode(ids) == text
            paths.add(tuple(ids))
        assert len(paths) == len(ranked)


def test_segmentations_round_trip_on_edge_cases(spark):
    encoded_df = encode_pieces(make_documents(spark, EDGE_CASE_ROWS), MODEL, n_best=3)
    decoded_cols = [
        decode_pieces(spark, MODEL, segmentation_ids(rank)).alias(f"r{rank}")
        for rank in (1, 3)
    ]
    actual = collect_rows(
        encoded_df.select("doc_id", *decoded_cols, "round_trip", segmentation_ids(4))
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, text, text if text.strip() else "", True, None)
        for doc_id, text in texts
    ]
    assert actual == sort_nulls_first(expected)
    assert encode_pieces(make_documents(spark, []), MODEL).collect() == []


def test_decodes_sentencepiece_ids_and_tolerates_invalid_ids(spark, library):
    # Deliberately mix invalid IDs with valid ones.
    malformed_ids = [
        1,
        None,
        -5,
        10**6,
        *library.encode("ok"),
        library.piece_to_id("<0xFF>"),
        2,
    ]
    rows = [
        (1, library.encode(" Hello\nwörld 😀")),
        (2, None),
        (3, []),
        (4, malformed_ids),
    ]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    actual = collect_rows(
        ids_df.select("n", decode_pieces(spark, MODEL, "ids").alias("text"))
    )
    assert actual == [(1, " Hello\nwörld 😀"), (2, ""), (3, ""), (4, "ok�")]
