"""Encode documents as their N-best SentencePiece segmentations, and decode ids back to text."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import unpack_lists, lengths_to_offsets, to_list_array
from lodgehouse.llm.corpus import doc_id, map_text_batches, sanitised_text
from lodgehouse.llm.piece_lattice import Vocabulary, segment

_EDITS_TYPE = "array<struct<start int, length int, ids array<int>>>"
_ENCODED_SCHEMA = (
    "doc_id long, ids array<int>, n_pieces long, score double,"
    f" alternatives array<struct<score double, edits {_EDITS_TYPE}>>, round_trip boolean"
)


def encode_pieces(documents: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Segment each document's full text without a shuffle.

    Each output row has ``doc_id``; the best segmentation's ``ids``, ``n_pieces`` and ``score`` (a
    natural log-probability); up to ``n_best - 1`` ``alternatives`` in descending order of score,
    which ``segmentation_ids`` expands to ids; and ``round_trip``, true if the ids decode to exactly
    the input text. The best lattice path may differ from the result of a BPE model's merges.

    Null or empty text yields no ids, a score of 0 and no alternatives. Ties go to the path that
    ends in longer pieces. Null and duplicate document ids are passed through.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    get_vocabulary = _broadcast_vocabulary(documents.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        segmentations = segment(get_vocabulary(), batch["text"], n_best)
        decoded = get_vocabulary().decode(segmentations.ids, segmentations.offsets)
        return [
            batch["doc_id"],
            to_list_array(segmentations.ids, segmentations.offsets),
            np.diff(segmentations.offsets),
            segmentations.scores,
            segmentations.alternatives,
            pc.equal(decoded, batch["text"].cast(pa.binary())),
        ]

    return map_text_batches(
        documents.select(doc_id(), sanitised_text()), encode_batch, _ENCODED_SCHEMA
    )


def segmentation_ids(rank: int) -> Column:
    """Return an ``encode_pieces`` row's ids for ``rank`` (1 is best), or null if there are none."""
    if rank == 1:
        return F.col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.start + edit.length + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit.start), edit.ids, suffix)

    return F.aggregate(F.get("alternatives", rank - 2).edits, "ids", apply_edit)


def decode_pieces(spark: SparkSession, model_path: str, ids: Column | str) -> Column:
    """Decode a column of piece ids to text.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    get_vocabulary = _broadcast_vocabulary(spark, model_path)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        values, offsets = unpack_lists(id_lists)
        is_valid = (values >= 0) & (values < len(get_vocabulary().scores))
        return get_vocabulary().decode(
            values[is_valid].astype(np.int32), lengths_to_offsets(is_valid)[offsets]
        )

    return F.make_valid_utf8(decode_ids(ids).cast("string"))


def _broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    model = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _load_vocabulary(model.value)


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)
