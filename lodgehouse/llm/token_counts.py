"""Per-document token counts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.llm.corpus import BATCH_BYTES, slice_by_bytes, doc_id, sanitised_text
from lodgehouse.llm.encoding import broadcast_encoder


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` for each row, without a shuffle.

    The tokenizer is a ``tokenizers`` ``.json`` or a SentencePiece ``.model`` file. No special
    tokens are added, and special-token strings in a text follow the library's behaviour. An Arrow
    UDF processes batches of about ``batch_bytes`` and returns only the lengths; see ``encoding``
    for how texts are split without changing their counts.

    A null or empty text has no tokens. Null and duplicate ids are passed through.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_lengths = get_encoder().lengths
        for texts in batches:
            for row_slice in slice_by_bytes(texts, batch_bytes):
                yield pa.array(get_lengths(texts[row_slice]))

    return documents.select(doc_id(), sanitised_text()).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )
