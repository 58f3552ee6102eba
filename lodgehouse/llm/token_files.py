"""Read and write a tokenised corpus as compressed blocks.

The files are Parquet containers with one row per block, so that Spark commits them on any file
system and a retried task leaves no duplicates. Each row contains:

- ``shard``: the file index; shards, and the blocks in each, are in ascending ``doc_id`` order;
- ``offset`` and ``n_ids``: the block's token offset within the shard, and its token count;
- ``doc_ids`` and ``lengths``: the block's documents, which never span blocks;
- ``block``: the token ids, encoded by ``range_coder``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import lengths_to_offsets, to_list_array
from lodgehouse.llm.corpus import arrow_schema, slice_by_bytes, doc_id, sanitised_text
from lodgehouse.llm.encoding import Encoder, broadcast_encoder
from lodgehouse.llm.parcels import WIDE_ROW_OPTIONS
from lodgehouse.llm.range_coder import crc32_of_ids, decode_block, encode_block

BLOCK_IDS = 2_000_000

_BLOCK_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Disable Parquet compression because the blocks are already compressed.
_CONTAINER_OPTIONS = WIDE_ROW_OPTIONS | {
    "compression": "none",
    "parquet.enable.dictionary": False,
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each text's token ids plus ``eos_id`` to a new directory, ordered by ``doc_id``.

    A block is flushed once it reaches ``block_ids`` tokens, so a very long text produces a larger
    block. A null or empty text is written as just ``eos_id``. Null document ids sort first. Rows
    with duplicate ids are all written, ordered by text hash.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    batch_schema = arrow_schema(_BLOCK_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        vocabulary_size = max(get_encoder().vocabulary_size, eos_id + 1)
        for chunks in _iter_token_blocks(batches, get_encoder(), eos_id, block_ids):
            doc_ids, lengths, token_ids = zip(*chunks, strict=True)
            doc_ids = pa.concat_arrays(doc_ids)
            token_ids = np.concatenate(token_ids)
            list_offsets = np.array([0, len(doc_ids)])
            index = to_list_array(doc_ids, list_offsets), to_list_array(
                np.concatenate(lengths), list_offsets
            )
            block = encode_block(token_ids, vocabulary_size)
            yield pa.record_batch(
                [[shard], [offset], [len(token_ids)], *index, [block]],
                schema=batch_schema,
            )
            offset += len(token_ids)

    texts = documents.select(doc_id(), sanitised_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_texts.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
        **_CONTAINER_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify every block, and return one row per document.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``,
    ``ids_crc32`` of the decoded ids and, if ``with_ids``, ``ids``. A corrupt block fails the job.
    """
    schema = _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    batch_schema = arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
                token_ids, offsets = decode_block(block.as_py()), lengths_to_offsets(
                    lengths.values.to_numpy()
                )
                if offsets[-1] != len(token_ids):
                    raise ValueError(
                        f"the documents of a block in {path} do not add up to it"
                    )
                checksums = [
                    crc32_of_ids(token_ids[a:b]) for a, b in pairwise(offsets.tolist())
                ]
                columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths.values,
                    checksums,
                ]
                if with_ids:
                    columns.append(to_list_array(token_ids.view(np.int32), offsets))
                yield pa.record_batch(columns, schema=batch_schema)

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # Only one row per file, so the unpartitioned window and the broadcast stay cheap.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    joined = blocks.join(
        F.broadcast(shard_sizes.select("shard", shard_offset.alias("before"))), "shard"
    )
    blocks_with_start = joined.selectExpr(
        "before + offset AS start", "doc_ids", "lengths", "block"
    )
    return blocks_with_start.mapInArrow(decode_partition, schema)


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, block_ids: int
) -> Iterator[list[tuple]]:
    """Yield each block as a list of (document ids, lengths, token ids) chunks."""
    chunks, n_tokens = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 2 * block_ids):
            token_ids, offsets = encoder.ids(batch["text"][row_slice])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
            chunks.append(
                (batch["doc_id"][row_slice], np.diff(offsets) + 1, ids_with_eos)
            )
            n_tokens += len(ids_with_eos)
            if n_tokens >= block_ids:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks
