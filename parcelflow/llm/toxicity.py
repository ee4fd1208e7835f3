"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted linear model of Wang and Manning (2012). Spark computes the document frequency of each hashed
n-gram per label, and MLlib fits the weights, so the training texts never leave the executors. The model size is
bounded by the number of hash buckets and the model is serialized with each task, so scoring needs no shuffle.

Each text is split into windows with 50% overlap and gets the maximum window score, so clean text cannot dilute a toxic
passage. Labels are document-level, so training represents each text by its window with the most evidence of toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, when, zeroifnull
from pyspark.sql.types import StructType

from parcelflow.functions.columns import ColumnOrName
from parcelflow.llm.batches import (
    first_occurrence_mask,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    sliced_udf,
    iter_slices,
)
from parcelflow.llm.expressions import text_or_empty
from parcelflow.llm.sampling import sample_by_label
from parcelflow.sources.files import materialize

THRESHOLD = 0.7
_BUCKET_BITS = 22
_SLICE_BYTES = 256 << 10
# Sliding window stride in characters. The window size is twice the stride.
_STRIDE = 500
# Smoothing for length normalization: feature values scale with 1 / sqrt(window length + this many characters).
_LENGTH_PRIOR = 200
# Term frequency saturation: each repeat of an n-gram adds less weight, and the total stays below this limit.
_MAX_REPEAT_WEIGHT = 3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling, feature selection and regularization settings.

    The sample contains about ``documents_per_label`` full documents per label, capped at three times that in total.
    An n-gram is selected as a feature if its absolute log-count ratio is at least ``min_ratio`` and its G statistic is
    at least ``min_evidence``. A G statistic of 11 corresponds to a p-value of about 0.001.
    """

    documents_per_label: int = 20_000
    orders: tuple[int, ...] = (4, 5, 6, 7)
    min_ratio: float = 1.0
    min_evidence: float = 11.0
    regularization: float = 0.005
    iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier defined by sorted feature hash ``buckets``, their log-count ``ratios`` and fitted ``weights``."""

    orders: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def score(self, text: ColumnOrName) -> Column:
        """Return the full text's toxicity probability, assuming equal class priors. Null is scored as empty text."""
        return sliced_udf(self._scores, "double", _SLICE_BYTES)(text_or_empty(text))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features (rows, columns, values) for each text's window with the most naive Bayes evidence."""
        windows, columns, values, offsets = self._window_features(texts)
        evidence = np.bincount(windows, values.clip(min=0), offsets[-1])
        rows = parent_indices(np.diff(offsets))
        in_top_window = np.isin(windows, np.lexsort((-evidence, rows))[offsets[:-1]])
        return (
            rows[windows[in_top_window]],
            columns[in_top_window],
            values[in_top_window],
        )

    def _window_features(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix with one row per window, and the row offsets of each text.

        Term frequency is used to distinguish a repeated insult from an incidental substring match.
        """
        rows, positions, buckets, lengths = _ngrams(
            texts, self.orders, self._is_feature
        )
        offsets = lengths_to_offsets(np.maximum((lengths - 1) // _STRIDE, 1))
        current_windows = offsets[rows] + positions // _STRIDE
        in_current = current_windows < offsets[rows + 1]
        in_previous = current_windows > offsets[rows]
        windows, buckets, term_freqs = _count_row_buckets(
            np.concatenate(
                (current_windows[in_current], current_windows[in_previous] - 1)
            ),
            np.concatenate((buckets[in_current], buckets[in_previous])),
        )
        columns = np.searchsorted(self.buckets, buckets)
        values = (
            self.ratios[columns]
            * _MAX_REPEAT_WEIGHT
            * term_freqs
            / (term_freqs + _MAX_REPEAT_WEIGHT - 1)
        )
        rows = parent_indices(np.diff(offsets))[windows]
        window_sizes = np.minimum(
            lengths[rows] - (windows - offsets[rows]) * _STRIDE, 2 * _STRIDE
        )
        return (
            windows,
            columns,
            values
            * np.sqrt((2 * _STRIDE + _LENGTH_PRIOR) / (window_sizes + _LENGTH_PRIOR)),
            offsets,
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        windows, columns, values, offsets = self._window_features(texts)
        margins = self.intercept + np.bincount(
            windows, values * self.weights[columns], offsets[-1]
        )
        return pa.array(
            0.5 + 0.5 * np.tanh(np.maximum.reduceat(margins, offsets[:-1]) / 2)
        )

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(1 << _BUCKET_BITS, bool)
        mask[self.buckets] = True
        return mask


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels_df``.

    Invalid, null and unmatched labels are ignored, and texts are deduplicated within each label. Class weights are
    balanced. If a class is missing or no n-gram passes feature selection, the model scores every text 0.5.
    """
    valid_df = labels_df.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int").alias("label")
    )
    sample_df = materialize(
        sample_by_label(
            docs_df,
            valid_df,
            config.documents_per_label,
            3 * config.documents_per_label,
        )
    )
    model = _log_count_ratios(sample_df, config)
    if not len(model.buckets):
        return model
    toxic_fraction = sample_df.agg(avg("label")).first()[0]
    class_weight = when(col("label") == 1, 1 / toxic_fraction).otherwise(
        1 / (1 - toxic_fraction)
    )
    train_df = materialize(
        _vectorize(sample_df, model).withColumn("weight", class_weight)
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=config.regularization,
        maxIter=config.iterations,
        standardization=False,
    ).fit(train_df)
    return replace(
        model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    The score depends only on the text; null or empty text is scored as having no features. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    scored_df = docs_df.withColumn("score", model.score(text))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs_df.where(model.score(text) < threshold)


def _log_count_ratios(
    sample_df: DataFrame, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Select discriminative n-grams and return an unfitted model with their log-count ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                rows, _, buckets, _ = _ngrams(batch["text"][chunk], config.orders)
                rows, buckets, _ = _count_row_buckets(rows, buckets)
                flat_indices = (
                    batch["label"].to_numpy()[chunk][rows] << _BUCKET_BITS | buckets
                )
                np.add.at(doc_freqs.ravel(), flat_indices, np.int32(1))
        seen = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
        )

    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts_df = materialize(
        sample_df.mapInArrow(count_doc_freqs, "bucket int, clean int, toxic int")
        .groupBy("bucket")
        .agg(*sums)
    )
    totals = counts_df.agg(*sums).first()
    if not all(totals):
        return ToxicityModel(
            config.orders, np.empty(0, np.int32), np.empty(0), np.empty(0)
        )
    shares = {label: totals[label] / sum(totals) for label in ("clean", "toxic")}
    # Additive smoothing: two pseudocounts, split by class share, shrink the log ratios of rare n-grams towards zero.
    log_ratio = log(
        (col("toxic") / shares["toxic"] + 2) / (col("clean") / shares["clean"] + 2)
    )
    total_freq = col("clean") + col("toxic")
    g_stat = sum(
        2 * col(label) * zeroifnull(log(col(label) / total_freq / shares[label]))
        for label in shares
    )
    selected_features = (
        counts_df.select("bucket", log_ratio.alias("ratio"), g_stat.alias("evidence"))
        .where(
            (F.abs("ratio") >= config.min_ratio)
            & (col("evidence") >= config.min_evidence)
        )
        .toArrow()
        .sort_by("bucket")
    )
    ratios = selected_features["ratio"].to_numpy()
    return ToxicityModel(
        config.orders,
        selected_features["bucket"].to_numpy(),
        ratios,
        np.zeros_like(ratios),
    )


def _vectorize(sample_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each text's ``label`` and its ``features`` as an MLlib sparse vector."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                labels, (rows, columns, values) = batch["label"][chunk], model.features(
                    batch["text"][chunk]
                )
                offsets = np.searchsorted(rows, np.arange(len(labels) + 1))
                fields = {
                    "type": np.zeros(len(labels), np.int8),
                    "size": np.full(len(labels), len(model.buckets), np.int32),
                    "indices": to_list_array(columns.astype(np.int32), offsets),
                    "values": to_list_array(values, offsets),
                }
                yield pa.record_batch(
                    {
                        "label": labels,
                        "features": pa.record_batch(fields).to_struct_array(),
                    }
                )

    return sample_df.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )


def _ngrams(
    texts: pa.Array, orders: tuple[int, ...], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, position and hash bucket of each character n-gram, and the normalized text lengths.

    Texts are lowercased and normalized to a single space around each word. If ``bucket_mask`` is given, only n-grams
    in the selected buckets are returned.
    """
    normalized = [f" {' '.join(text.lower().split())} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in normalized])
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    rows = parent_indices(lengths)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    ngrams_by_order = []
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + code_points[order - 1 :]
        if order in orders:
            buckets = hashes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            starts = starts[rows[starts] == rows[starts + order - 1]]
            ngrams_by_order.append((starts, buckets[starts]))
    starts, buckets = map(np.concatenate, zip(*ngrams_by_order))
    return (
        rows[starts],
        starts - lengths_to_offsets(lengths)[rows[starts]],
        buckets,
        lengths,
    )


def _count_row_buckets(
    rows: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) pairs in sorted order, with their counts."""
    sorted_keys = np.sort(rows << _BUCKET_BITS | buckets)
    run_starts = np.flatnonzero(first_occurrence_mask(sorted_keys))
    return *np.divmod(sorted_keys[run_starts], 1 << _BUCKET_BITS), np.diff(
        run_starts, append=len(sorted_keys)
    )
