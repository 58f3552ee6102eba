"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from types import ModuleType

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.scratch import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash score predicted keep label line lines key position stripe kept kept_runs count"
    " fingerprint node root component_id tie shard block ids n_tokens seed item word content"
).split()

_SYLLABLES = "ka lo mi ne su ta ré zü pon der ish qua".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "one",
    "Two Words",
    " \t padded  twice \r\n\n\x0bline\x0c ",
    "ÉCOLE École ΟΔΟΣ İstanbul e\u0301 \u0301x",
    "no\xa0break \xa0 \u2003wide\u3000 \x85 \x1c gaps\u2028 end",
    "日本語のテキスト、句読点。😀 𝔘 \x00 \x01 ▁ ▁marker▁ x",
    "a <|endoftext|> b<|startoftext|>c <s> </s> it's 'll 1234",
    "x" * 3000,
    generate_text(99, 40_000),
]

# All edge-case texts, then a duplicate row, a duplicate ID, a duplicate text, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1004, "one"),
    (1005, "another text under a used id"),
    (-7, "Two Words"),
    (None, "nobody wrote this text"),
    (None, None),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, with null metadata and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    null_string = F.lit(None).cast("string")
    extra_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    extra_columns |= {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def capture_materialized(
    module: ModuleType, monkeypatch: pytest.MonkeyPatch
) -> dict[str, DataFrame]:
    """Patch the module's ``materialize`` and return a dict that collects its results by label."""
    captured = {}

    def materialize_and_capture(df: DataFrame, label: str) -> DataFrame:
        captured[label] = materialize(df, label)
        return captured[label]

    monkeypatch.setattr(module, "materialize", materialize_and_capture)
    return captured
