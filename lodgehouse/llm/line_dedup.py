"""Line-level deduplication across documents, using only DataFrame operations.

Duplicate detection shuffles line hashes, never text, and produces a compressed bitmap per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.llm.corpus import row_key
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize
from lodgehouse.session import shuffle_partitions

# Frequent lines are detected in a sample of this many lines per shuffle partition. A line that
# would fill a tenth of a partition is salted, so there are at most ten such lines per partition.
SAMPLE_PER_PARTITION = 100
FREQUENT_PER_PARTITION = 10

_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def build_keep_bitmaps(
    documents: DataFrame, min_docs: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return a bitmap of the lines to keep for each document that has lines to drop.

    Texts are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key appears in at least ``min_docs`` documents, all its lines are dropped, or
    with ``keep_first`` all but the first by document and position. Blank lines are always kept.

    Documents are identified by ``doc_id`` (which may be null) and ``text_hash``, so duplicate rows
    count once. ``kept_runs`` is the run-length encoded bitmap: each run keeps the zero-based lines
    in ``[start, stop)``, and the last run is open-ended.
    """
    lines = materialize(_hash_lines(documents), "lines")
    location = F.struct(*_DOCUMENT_KEY, "position")
    frequent_lines = _count_frequent_lines(lines, location)

    # An ordinary hash is one window partition. Frequent hashes are salted by document to avoid skew.
    salted = lines.join(F.broadcast(frequent_lines), _HASH_COLUMNS, "left").withColumn(
        "stripe", F.when(F.col("first_place").isNotNull(), F.xxhash64(*_DOCUMENT_KEY))
    )
    ordered_window = Window.partitionBy(*_HASH_COLUMNS, "stripe").orderBy(
        *_DOCUMENT_KEY, "position"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    document_key = F.struct(*_DOCUMENT_KEY)
    flagged = salted.repartitionByRange(*_HASH_COLUMNS, "stripe").select(
        "*",
        (F.row_number().over(ordered_window) == 1).alias("opens_range"),
        (~F.lag(document_key).over(ordered_window).eqNullSafe(document_key)).alias(
            "opens_document"
        ),
    )
    line_stats = flagged.select(
        *_DOCUMENT_KEY,
        "position",
        F.coalesce("n_docs", F.count_if("opens_document").over(full_window)).alias(
            "n_docs"
        ),
        F.coalesce(F.col("first_place") == location, "opens_range").alias("is_first"),
    )
    duplicates = line_stats.filter(
        (F.col("n_docs") >= min_docs) & ~(F.col("is_first") & F.lit(keep_first))
    )
    gaps = duplicates.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    )
    return gaps.select(
        *_DOCUMENT_KEY, _line_ranges_between(F.col("gaps")).alias("kept_runs")
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text is one empty line. If every line is dropped, ``kept_text`` is empty.
    """
    keyed = documents.select(*row_key(), F.struct("*").alias("row"))
    # Build a shuffle hash join on the smaller bitmap side to avoid sorting the texts.
    joined = lookup(
        keyed, bitmaps.hint("shuffle_hash"), _DOCUMENT_KEY, null_safe=["doc_id"]
    )
    with_lines = joined.select(
        "row", "kept_runs", _split_lines(F.col("row.text")).alias("lines")
    )

    def slice_lines(run: Column) -> Column:
        return F.slice(
            "lines", run.start + 1, F.coalesce(run.stop, F.size("lines")) - run.start
        )

    kept_lines = F.coalesce(F.flatten(F.transform("kept_runs", slice_lines)), "lines")
    return with_lines.withColumn("kept", kept_lines).select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def drop_duplicate_lines(
    documents: DataFrame, min_docs: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``, preserving all rows and columns.

    ``n_chars``, if present, is recomputed for modified texts. Null texts stay null.
    """
    cleaned = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_docs, keep_first)
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in documents.columns:
        length = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return cleaned.select(row.alias("row")).select("row.*")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Hash each normalised, non-blank line to 128 bits; 64 bits would collide in a large corpus."""
    keyed = documents.select(*row_key(), "text")
    lines = keyed.select(
        *_DOCUMENT_KEY,
        F.posexplode(_split_lines(F.col("text"))).alias("position", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(string.whitespace))
    non_blank = lines.withColumn("line", trimmed_line).filter("line != ''")
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return non_blank.withColumn("key", key).select(
        F.xxhash64("key").alias("hash_high"),
        F.xxhash64(F.lit("low"), "key").alias("hash_low"),
        *_DOCUMENT_KEY,
        "position",
    )


def _count_frequent_lines(lines: DataFrame, location: Column) -> DataFrame:
    """Compute the exact ``n_docs`` and ``first_place`` of lines frequent enough to cause skew.

    The sample only decides which lines are counted this way; it cannot change any result.
    """
    n_partitions = shuffle_partitions(lines.sparkSession)
    sample = lines.sample(
        min(SAMPLE_PER_PARTITION * n_partitions / max(lines.count(), 1), 1.0), 0
    )
    sample_counts = sample.groupBy(*_HASH_COLUMNS).count()
    candidates = sample_counts.filter(
        F.col("count") >= SAMPLE_PER_PARTITION / FREQUENT_PER_PARTITION
    )
    hot_keys = candidates.orderBy(F.desc("count"), *_HASH_COLUMNS).limit(
        FREQUENT_PER_PARTITION * n_partitions
    )
    occurrences = lines.join(F.broadcast(hot_keys), _HASH_COLUMNS, "semi")
    totals = occurrences.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct(F.struct(*_DOCUMENT_KEY)).alias("n_docs"),
        F.min(location).alias("first_place"),
    )
    return materialize(totals, "frequent-lines")


def _line_ranges_between(gaps: Column) -> Column:
    """Return the line ranges that remain after removing the sorted positions in ``gaps``."""
    starts = F.array_prepend(F.transform(gaps, lambda gap: gap + 1), 0)
    runs = F.zip_with(
        starts, gaps, lambda a, b: F.struct(a.alias("start"), b.alias("stop"))
    )
    return F.filter(runs, lambda run: ~run.start.eqNullSafe(run.stop))
