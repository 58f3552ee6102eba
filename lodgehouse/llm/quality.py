"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Two classifiers use separate feature views of a document. The content view covers word frequencies
and lexical diversity. The metadata view covers source, language, size, line layout, punctuation
and compressibility. In each round, each classifier's most confident predictions on unlabelled
documents become pseudo-labels for the other. Both classifiers are then calibrated on held-out
labels and blended.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from lodgehouse.llm.arrays import (
    unpack_strings,
    offsets_to_row_indices,
    sum_rows,
    to_binary_array,
)
from lodgehouse.llm.corpus import (
    sample_labels,
    map_text_batches,
    row_key,
    sanitised_text,
)
from lodgehouse.llm.logistic import LogisticModel, calibrate, fit_logistic, sigmoid
from lodgehouse.llm.words import tokenize_alphanumeric, hash_ngrams
from lodgehouse.operators.frames import union_all
from lodgehouse.scratch import materialize

VIEWS = ("content", "metadata")
WORD_BUCKETS = 128
SOURCE_BUCKETS = 64
LANGUAGE_BUCKETS = 16

# Labelled documents are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4

# Sample weight of a pseudo-label relative to a ground-truth label.
PSEUDO_LABEL_WEIGHT = 0.3

# Hashed features come first in each view. They are numerous and weak, so they get a higher penalty.
_HASHED_FEATURE_COUNTS = {
    "content": WORD_BUCKETS,
    "metadata": SOURCE_BUCKETS + LANGUAGE_BUCKETS,
}
_HASHED_PENALTY = 100.0

_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their ``blend``, and each view's pseudo-label count."""

    views: dict[str, LogisticModel]
    blend: LogisticModel
    pseudo_labels: dict[str, int]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace the view columns from ``extract_features`` with quality scores.

        ``content_score``, ``metadata_score`` and ``score`` each give the probability, from 0 to 1,
        that the document is of good quality.
        """
        passthrough_schema = features_df.drop(*VIEWS).schema
        score_names = [*(f"{view}_score" for view in VIEWS), "score"]

        def score_batches(batches):
            for batch in batches:
                logits = [
                    self.views[view].log_odds(_unpack_features(batch[view], view))
                    for view in VIEWS
                ]
                logits.append(self.blend.log_odds(np.column_stack(logits)))
                columns = [
                    *batch.select(passthrough_schema.names).columns,
                    *map(sigmoid, logits),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_schema.names, *score_names]
                )

        scores_ddl = ", ".join(f"{name} double" for name in score_names)
        return features_df.mapInArrow(
            score_batches, f"{passthrough_schema.toDDL()}, {scores_ddl}"
        )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and both feature views, stored in shared scratch space.

    Null text is treated as empty. A null or missing ``source`` or ``lang`` is its own category.
    """

    def hash_bucket(name: str, n_buckets: int) -> Column:
        value = F.col(name) if name in documents.columns else F.lit(None)
        return F.pmod(F.xxhash64(value.cast("string")), F.lit(n_buckets)).alias(name)

    def extract_batch(batch: pa.RecordBatch) -> list:
        views = _extract_content_features(batch["text"]), _extract_metadata_features(
            batch
        )
        return [*batch.select(_DOCUMENT_KEY).columns, *map(_pack_features, views)]

    inputs = documents.select(
        *row_key(),
        sanitised_text(),
        hash_bucket("source", SOURCE_BUCKETS),
        hash_bucket("lang", LANGUAGE_BUCKETS),
    )
    schema = "doc_id long, text_hash long, content binary, metadata binary"
    return materialize(map_text_batches(inputs, extract_batch, schema), "views")


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    max_rows: int = 20_000,
    per_round: int = 2_000,
    confidence: float = 0.9,
) -> QualityModel:
    """Co-train on up to ``max_rows`` documents with ``quality`` 0 or 1, and the rest as unlabelled.

    Round ``n`` scores all unlabelled documents. Each view gives the other up to ``n * per_round``
    pseudo-labels that meet ``confidence``, with class quotas matching the labelled distribution.
    Other label values are ignored, and conflicting labels count as positive. With no labels, every
    document scores 0.5.
    """
    sample = F.broadcast(
        materialize(sample_labels(labels, "quality", max_rows), "labels")
    )
    labelled = (
        features_df.join(sample, "doc_id").orderBy(*_DOCUMENT_KEY).limit(max_rows)
    )
    fold = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_FOLDS))
    labelled_table = labelled.withColumn("kept_back", fold == 0).toArrow()
    unlabelled = features_df.join(sample, "doc_id", "anti")
    positive_rate = (labelled_table["label"].to_numpy().sum() + 1) / (
        len(labelled_table) + 2
    )

    model = _fit(labelled_table, dict.fromkeys(VIEWS, labelled_table[:0]))
    for n in range(1, rounds + 1):
        quota = {
            1: positive_rate * n * per_round,
            0: (1 - positive_rate) * n * per_round,
        }
        model = _fit(
            labelled_table, _select_pseudo_labels(model, unlabelled, quota, confidence)
        )
    return model


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, three scores and a ``keep`` flag for ``score >= threshold``.

    Null and duplicate ids are passed through. See ``extract_features`` and ``co_train`` for other
    edge cases.
    """
    features_df = extract_features(documents)
    scored = co_train(features_df, labels).score(features_df).drop("text_hash")
    return scored.withColumn("keep", F.col("score") >= threshold)


def _select_pseudo_labels(
    model: QualityModel,
    unlabelled: DataFrame,
    quota: dict[int, float],
    confidence: float,
) -> dict[str, pa.Table]:
    """Return, per view, the documents the other view predicts most confidently, with ``label``."""
    scores = materialize(model.score(unlabelled), "view-scores")

    def select_confident(teacher: str, student: str, label: int) -> DataFrame:
        uncertainty = F.abs(F.col(f"{teacher}_score") - label)
        ranked = scores.filter(uncertainty <= 1 - confidence).orderBy(
            uncertainty, *_DOCUMENT_KEY
        )
        top_k = ranked.limit(round(quota[label]))
        return top_k.select(
            *_DOCUMENT_KEY, F.lit(student).alias("pupil"), F.lit(label).alias("label")
        )

    selected = union_all(
        select_confident(*pair, label)
        for pair in (VIEWS, VIEWS[::-1])
        for label in quota
    )
    rows = unlabelled.join(F.broadcast(selected), _DOCUMENT_KEY).dropDuplicates(
        ["pupil", *_DOCUMENT_KEY]
    )
    table = rows.toArrow().sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    return {view: table.filter(table["pupil"].to_numpy() == view) for view in VIEWS}


def _fit(labelled: pa.Table, pseudo_labelled: dict[str, pa.Table]) -> QualityModel:
    held_out = labelled["kept_back"].to_numpy()
    labels = labelled["label"].to_numpy()
    views, held_out_logits = {}, []
    for view, pseudo_rows in pseudo_labelled.items():
        x_labelled = _unpack_features(labelled[view], view)
        x_pseudo = _unpack_features(pseudo_rows[view], view)
        x_train = np.vstack([x_labelled[~held_out], x_pseudo])
        y_train = np.concatenate([labels[~held_out], pseudo_rows["label"].to_numpy()])
        sample_weights = np.repeat(
            [1, PSEUDO_LABEL_WEIGHT], [len(x_train) - len(x_pseudo), len(x_pseudo)]
        )
        penalty = (
            x_train.var(axis=0) if len(x_train) else np.ones(_count_features(view))
        ) + 1e-3
        penalty[: _HASHED_FEATURE_COUNTS[view]] *= _HASHED_PENALTY
        model = fit_logistic(x_train, y_train, sample_weights, penalty)
        calibrator = calibrate(
            model.log_odds(x_labelled[held_out])[:, None], labels[held_out]
        )
        views[view] = LogisticModel(
            model.weights * calibrator.weights,
            calibrator.log_odds(np.array([model.bias])),
        )
        held_out_logits.append(views[view].log_odds(x_labelled[held_out]))
    blend = calibrate(np.column_stack(held_out_logits), labels[held_out])
    return QualityModel(
        views, blend, {view: len(rows) for view, rows in pseudo_labelled.items()}
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    words = tokenize_alphanumeric(texts)
    hashes = words.hashes()
    rows = words.text_of_word
    lengths = words.ends - words.starts
    n_words = np.maximum(np.diff(words.offsets), 1)
    buckets = rows * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(np.int64)
    term_counts = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    def count_distinct(n: int) -> np.ndarray:
        starts, ngrams = hash_ngrams(hashes, words.offsets, n)
        keys = np.sort(rows[starts] << 40 | (ngrams >> 24).view(np.int64))
        return np.bincount(
            keys[np.diff(keys, prepend=-1) != 0] >> 40, minlength=len(texts)
        )

    repeat_rows = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    counts = [
        count_distinct(1),
        count_distinct(3),
        term_counts.max(axis=1),
        np.bincount(repeat_rows, minlength=len(term_counts)),
    ]
    counts += [
        sum_rows(lengths <= 3, words.offsets),
        sum_rows(lengths > 12, words.offsets),
    ]
    ratios = np.column_stack(counts) / n_words[:, None]
    return np.column_stack(
        [np.sqrt(term_counts / n_words[:, None]), ratios, ratios**2, np.log(n_words)]
    )


def _extract_metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    data, offsets = unpack_strings(batch["text"])
    size = np.maximum(np.diff(offsets), 1)
    byte_counts = np.bincount(
        offsets_to_row_indices(offsets) * 256 + data, minlength=256 * len(size)
    ).reshape(-1, 256)
    char_classes = [
        *string.punctuation,
        string.digits,
        string.ascii_uppercase,
        " ",
        "\n",
    ]
    char_counts = np.column_stack(
        [byte_counts[:, list(chars.encode())].sum(axis=1) for chars in char_classes]
    )
    compress = ZstdCompressor(1).compress
    compressed_size = np.array(
        [len(compress(text)) for text in np.split(data, offsets[1:-1])]
    )
    return np.column_stack(
        [
            np.eye(SOURCE_BUCKETS)[batch["source"].to_numpy()],
            np.eye(LANGUAGE_BUCKETS)[batch["lang"].to_numpy()],
            np.sqrt(char_counts / size[:, None]),
            np.log([size, char_counts[:, -1] + 1, compressed_size / size]).T,
            size**-0.5,
        ]
    )


def _count_features(view: str) -> int:
    batch = pa.record_batch({"text": [""], "source": [0], "lang": [0]})
    return (
        _extract_content_features(batch["text"])
        if view == "content"
        else _extract_metadata_features(batch)
    ).shape[1]


def _pack_features(features: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(features, np.float16).view(np.uint8)
    return to_binary_array(data.ravel(), np.arange(len(data) + 1) * data.shape[1])


def _unpack_features(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    return (
        unpack_strings(packed)[0]
        .view(np.float16)
        .reshape(-1, _count_features(view))
        .astype(np.float32)
    )
