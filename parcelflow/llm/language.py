"""Language identification using a byte-level bidirectional GRU.

The model is trained on a bounded sample and serialized with each task, so inference needs no shuffle. It classifies
every byte, and document probabilities are the mean of the per-byte probabilities. Texts are concatenated and processed
in overlapping windows, so throughput does not depend on document length. The context on either side of a window only
warms up the hidden states so that they match those of a single continuous pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from parcelflow.functions.columns import ColumnOrName
from parcelflow.llm.batches import (
    first_occurrence_mask,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    sliced_udf,
)
from parcelflow.llm.expressions import text_or_empty
from parcelflow.llm.gru import BOUNDARY_TOKEN, BidirectionalGRU, train
from parcelflow.llm.sampling import sample_by_label
from parcelflow.operators.skew import join_skewed
from parcelflow.sources.files import materialize

UNDETERMINED = "und"
_SEGMENT_BYTES = 64
_WINDOW_BYTES = 1024
_CONTEXT_BYTES = 64
_WINDOWS_PER_BATCH = 512
_MIN_TRIGRAM_COUNT = 3
_SLICE_BYTES = 4 << 20
_SPAN_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Model size, sampling limits and training hyperparameters.

    The sample contains about ``documents_per_language`` full documents per language and at most ``max_documents``
    in total. Segments for all training steps are sampled on the executors from any position in those documents.
    """

    documents_per_language: int = 2000
    max_documents: int = 50_000
    units: int = 8
    steps: int = 200
    batch_segments: int = 96
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class RejectionThresholds:
    """Thresholds for rejecting unsupported languages, needed because the network always predicts a known one.

    A text is rejected if either of two measures, both in bytes, exceeds ``tolerance``: the number of unknown byte
    trigrams beyond the fraction ``max_unknown`` of the text length, or the top language's shortfall from
    ``min_score`` multiplied by the text length.
    """

    max_unknown: float = 0.3
    min_score: float = 0.4
    tolerance: float = 12.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its class labels in lexicographic order, and the byte trigrams known from training."""

    languages: tuple[str, ...]
    network: BidirectionalGRU
    triples: np.ndarray

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct with the most likely language ``lang`` and its mean probability ``score``.

        Ties go to the first language. Null texts and texts without letters return 'und' with a score of 0.
        """
        text = text_or_empty(text)
        predict_udf = sliced_udf(
            self._likeliest, "struct<lang string, score double>", _SLICE_BYTES
        )
        return predict_udf(when(_has_letter(text), text).otherwise(""))

    def spans(
        self, text: ColumnOrName, smoothing_radius: int = _SEGMENT_BYTES
    ) -> Column:
        """Split the text into single-language spans with ``lang``, ``start`` and exclusive ``end`` in code points.

        Each character is assigned the most likely language within ``smoothing_radius`` bytes of its first byte.
        Null texts and texts without letters have no spans.
        """
        text = text_or_empty(text)
        return_type = "array<struct<lang string, start long, end long>>"
        spans_udf = sliced_udf(
            partial(self._spans, smoothing_radius), return_type, _SPAN_SLICE_BYTES
        )
        return spans_udf(when(_has_letter(text), text).otherwise(""))

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get all zeros."""
        data, offsets = flatten_bytes(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        batch_start = 0
        for probabilities in self._read(data, offsets):
            batch_offsets = (offsets - batch_start).clip(0, probabilities.shape[1])
            text_indices = np.flatnonzero(np.diff(batch_offsets))
            sums[text_indices] += np.add.reduceat(
                probabilities, batch_offsets[text_indices], axis=1
            ).T
            batch_start += probabilities.shape[1]
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def accepts(self, thresholds: RejectionThresholds, texts: pa.Array) -> pa.Array:
        """Return a boolean mask of the texts that match a supported language under ``thresholds``."""
        data, offsets = flatten_bytes(texts)
        unknown_positions = np.flatnonzero(~self._is_known[_byte_trigrams(data)])
        lengths = np.diff(offsets)
        unknown_counts = np.searchsorted(
            unknown_positions, offsets[1:] - 2
        ) - np.searchsorted(unknown_positions, offsets[:-1])
        score_deficit = (
            thresholds.min_score - self.pooled_probabilities(texts).max(axis=1)
        ) * lengths
        return pa.array(
            np.maximum(unknown_counts - thresholds.max_unknown * lengths, score_deficit)
            <= thresholds.tolerance
        )

    @cached_property
    def _is_known(self) -> np.ndarray:
        lookup = np.zeros(1 << 24, bool)
        lookup[self.triples] = True
        return lookup

    def _read(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Run inference on consecutive batches of windows, yielding probabilities of shape (languages, bytes)."""
        tokens = np.insert(data.astype(np.int16), offsets, BOUNDARY_TOKEN)
        padding = _CONTEXT_BYTES, _CONTEXT_BYTES + -len(tokens) % _WINDOW_BYTES
        tokens = np.pad(tokens, padding, constant_values=BOUNDARY_TOKEN)
        windows = sliding_window_view(tokens, _WINDOW_BYTES + 2 * _CONTEXT_BYTES)[
            ::_WINDOW_BYTES
        ]
        core = slice(_CONTEXT_BYTES, -_CONTEXT_BYTES)
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            probabilities = self.network.probabilities(
                batch.T.astype(np.intp, order="C")
            )[:, core].transpose(0, 2, 1)
            yield probabilities.reshape(len(self.languages), -1).compress(
                batch[:, core].ravel() != BOUNDARY_TOKEN, axis=1
            )

    def _spans(self, radius: int, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        byte_probabilities = (
            probabilities.T for probabilities in self._read(data, offsets)
        )
        prefix_sums = np.concatenate(
            [np.zeros((1, len(self.languages))), *byte_probabilities]
        ).cumsum(axis=0)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_offsets = np.searchsorted(char_starts, offsets)
        text_indices = parent_indices(np.diff(char_offsets))
        low = np.maximum(char_starts - radius, offsets[text_indices])
        high = np.minimum(char_starts + radius + 1, offsets[text_indices + 1])
        labels = (prefix_sums[high] - prefix_sums[low]).argmax(axis=1)
        starts = np.flatnonzero(
            first_occurrence_mask(labels) | first_occurrence_mask(text_indices)
        )
        ends = np.append(starts, len(char_starts))[1:]
        text_starts = char_offsets[text_indices[starts]]
        languages = pa.array(self.languages).take(labels[starts])
        spans = {
            "lang": languages,
            "start": starts - text_starts,
            "end": ends - text_starts,
        }
        return to_list_array(
            pa.record_batch(spans).to_struct_array(),
            np.searchsorted(starts, char_offsets),
        )

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        pooled = self.pooled_probabilities(texts)
        languages = np.where(
            pooled.any(axis=1),
            np.array(self.languages, object)[pooled.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(languages == UNDETERMINED, 0.0, pooled.max(axis=1).clip(0, 1))
        return pa.record_batch({"lang": languages, "score": scores}).to_struct_array()


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, weighting all languages equally. ``doc_id`` is only used for sampling.

    Rows with a null in any of these columns, or whose text has no letters, are ignored. If no rows remain, the model
    predicts 'und' with a score of 0. Training is deterministic regardless of row order.
    """
    labelled_docs = docs.where(isnotnull("lang"))
    labels = labelled_docs.select("doc_id", col("lang").alias("label"))
    sample = sample_by_label(
        labelled_docs, labels, config.documents_per_language, config.max_documents
    )
    training_data = _sample_segments(
        materialize(sample.where(_has_letter(col("text")))), config
    ).toArrow()
    training_data = training_data.sort_by(
        [("label", "ascending"), ("segment", "ascending")]
    )

    rng = np.random.default_rng(config.seed)
    if not training_data.num_rows:
        return LanguageModel(
            (UNDETERMINED,),
            BidirectionalGRU.untrained(1, 1, rng),
            np.empty(0, np.int32),
        )
    languages, counts = np.unique(training_data["label"].to_numpy(), return_counts=True)
    segments = training_data["segment"].combine_chunks()
    network = BidirectionalGRU.untrained(config.units, len(languages), rng)
    network = train(
        network,
        _training_batches(segments, counts, config.batch_segments, rng),
        config.steps,
        config.rate,
    )
    trigrams, trigram_counts = np.unique(
        _byte_trigrams(flatten_bytes(segments)[0]), return_counts=True
    )
    return LanguageModel(
        tuple(languages), network, trigrams[trigram_counts >= _MIN_TRIGRAM_COUNT]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns using ``LanguageModel.predict``.

    Each prediction depends only on the row's text. Duplicate rows are preserved, and empty input returns no rows.
    """
    predictions = docs.withColumn("lang_pred", model.predict(text))
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def language_spans(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add or replace the ``output`` column with ``LanguageModel.spans``, showing where a text switches language.

    Rows are processed independently, so duplicates are preserved.
    """
    return docs.withColumn(output, model.spans(text))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    thresholds: RejectionThresholds = RejectionThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Filter to rows in one of the model's languages, applying the same rule to texts of any length.

    Null texts and texts without letters are always dropped. A model trained on no data keeps all other rows.
    """
    docs_with_letters = docs.where(_has_letter(col(text)))
    if model.languages == (UNDETERMINED,):
        return docs_with_letters
    return docs_with_letters.where(
        sliced_udf(partial(model.accepts, thresholds), "boolean", _SLICE_BYTES)(
            text_or_empty(text)
        )
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _byte_trigrams(data: np.ndarray) -> np.ndarray:
    values = data.astype(np.int32)
    return values[:-2] << 16 | values[1:-1] << 8 | values[2:]


def _sample_segments(sample: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Sample roughly the number of segments training needs, balanced by language, at offsets hashed from each text."""
    label_counts = sample.groupBy("label").count()
    segments_per_language = try_divide(
        lit(config.steps * config.batch_segments),
        label_counts.select(count("*")).scalar(),
    )
    quotas = label_counts.select(
        "label", ceil(segments_per_language / col("count")).cast("int").alias("draws")
    )
    texts = join_skewed(
        sample.select("label", col("text").cast("binary").alias("data")),
        quotas,
        "label",
    )

    def extract_segment(seed: Column, index: Column) -> Column:
        return substr(
            "data",
            pmod(xxhash64(seed, index), length("data")).cast("int") + 1,
            lit(_SEGMENT_BYTES),
        )

    seeds = array_repeat(xxhash64("data", lit(config.seed)), col("draws"))
    return texts.select(
        "label", explode(transform(seeds, extract_segment)).alias("segment")
    )


def _training_batches(
    segments: pa.Array, counts: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of byte sequences, one per column, with targets for every non-padding byte.

    ``segments`` must be sorted by language. Each sequence splices two random segments, so the network learns to
    discard earlier context when the language changes.
    """
    (data, offsets), positions = (
        flatten_bytes(segments),
        np.arange(_SEGMENT_BYTES)[:, None],
    )
    while True:
        language_pairs = rng.integers(len(counts), size=(2, batch_size))
        segment_pairs = lengths_to_offsets(counts)[language_pairs] + rng.integers(
            counts[language_pairs]
        )
        after_splice = positions >= rng.integers(_SEGMENT_BYTES, size=batch_size)
        labels = np.where(after_splice, *language_pairs)
        segment_indices = np.where(after_splice, *segment_pairs)
        valid_mask = offsets[segment_indices] + positions < offsets[segment_indices + 1]
        tokens = np.where(
            valid_mask,
            data.take(offsets[segment_indices] + positions, mode="clip"),
            np.intp(BOUNDARY_TOKEN),
        )
        targets = (np.arange(len(counts))[:, None, None] == labels) & valid_mask
        yield tokens, (targets / valid_mask.sum()).astype(np.float32)
