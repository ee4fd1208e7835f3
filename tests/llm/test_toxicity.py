"""Tests for the toxicity classifier's features and its accuracy on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm import queries
from parcelflow.llm.queries import read_table, toxicity_scores
from parcelflow.llm.toxicity import (
    ToxicityTrainingConfig,
    _ngrams,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_toxic_text,
    get_initial_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            *(generate_toxic_text(n, 80) for n in range(60)),
            *(generate_text(n, 80) for n in range(60, 300)),
            None,
            "",
        ],
    )
    labels = [
        *((n, int(n < 60)) for n in range(302)),
        (0, 1),
        (None, 1),
        (70, None),
        (71, 5),
        (999, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs, "label", "toxic"),
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels), "text"),
    )


@pytest.fixture(scope="module")
def sample_run(spark, sample_data):
    """Return the toxicity scores for the sample data and the model that produced them."""
    models = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            queries,
            "score_toxicity",
            lambda *args: models.append(args[1]) or score_toxicity(*args),
        )
        return toxicity_scores(spark, str(sample_data / "sf0.1")), models[0]


def test_scores_match_sliding_window_reference(sample_data, sample_run):
    result, model = sample_run
    scores = collect_by_key(result, "doc_id", "score")
    weights = dict(zip(model.buckets, model.ratios * model.weights))
    for row in read_sample_table(sample_data, "documents", "sf0.1")[:150]:
        _, positions, buckets, [length] = _ngrams(pa.array([row["text"]]), model.orders)
        margins = []
        for start in range(0, max(length - 500, 1), 500):
            bucket_counts = Counter(
                buckets[(positions >= start) & (positions < start + 1000)]
            )
            weighted_sum = sum(
                weights.get(bucket, 0) * 3 * n / (n + 2)
                for bucket, n in bucket_counts.items()
            )
            margins.append(
                model.intercept
                + weighted_sum * math.sqrt(1200 / (min(length - start, 1000) + 200))
            )
        assert scores[row["doc_id"]] == pytest.approx(1 / (1 + np.exp(-max(margins))))


def test_toxic_text_is_detected_after_long_clean_prefix(spark, sample_data, sample_run):
    result, model = sample_run
    texts = collect_by_key(
        read_table(spark, str(sample_data / "sf0.1"), "documents"), "doc_id", "text"
    )
    flagged = collect_by_key(result, "doc_id", "predicted")
    labels = [
        row
        for row in read_sample_table(sample_data, "labels", "sf0.1")
        if is_held_out(row["doc_id"])
    ]
    clean_text = " ".join(
        texts[row["doc_id"]]
        for row in labels
        if not (row["toxic"] or flagged[row["doc_id"]])
    )[:120_000]
    prefixed_texts = [
        f"{clean_text} {texts[row['doc_id']]}"
        for row in labels
        if row["toxic"] and flagged[row["doc_id"]]
    ]
    scored_df = score_toxicity(
        documents(spark, [clean_text, *prefixed_texts]), model
    ).select("doc_id", "predicted")
    clean_prediction, *prefixed_predictions = (
        predicted for _, predicted in sorted(scored_df.collect())
    )
    assert clean_prediction == 0 and np.mean(prefixed_predictions) >= 0.95


def test_held_out_accuracy_on_sample_data(sample_data, sample_run):
    result, _ = sample_run
    assert get_initial_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_initial_plan(result)
    scores = collect_by_key(result, "doc_id", "held_out", "score", "predicted")
    assert len(scores) == len(read_sample_table(sample_data, "documents", "sf0.1"))
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    labels = [
        row
        for row in read_sample_table(sample_data, "labels", "sf0.1")
        if is_held_out(row["doc_id"])
    ]
    confusion_matrix = Counter(
        (row["toxic"], scores[row["doc_id"]][2]) for row in labels
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_features_are_scaled_by_log_count_ratios(spark):
    texts = ["aa", "aa b", "aa cc", "cc", "b cc", "cc dd", "AA  aa"]
    labels = [1, 1, 1, 0, 0, 0, 0]
    config = ToxicityTrainingConfig(
        orders=(4,), min_ratio=0, min_evidence=0, iterations=2
    )
    model = fit_toxicity_model(
        documents(spark, texts),
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
        config,
    )
    doc_freqs = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        normalized = f" {' '.join(text.lower().split())} "
        doc_freqs[label].update(
            {normalized[start : start + 4] for start in range(len(normalized) - 3)}
        )
    class_shares = [
        counts.total() / (doc_freqs[0] + doc_freqs[1]).total() for counts in doc_freqs
    ]
    ratios = {
        ngram: math.log(
            (doc_freqs[1][ngram] / class_shares[1] + 2)
            / (doc_freqs[0][ngram] / class_shares[0] + 2)
        )
        for ngram in doc_freqs[0] + doc_freqs[1]
    }
    assert sorted(model.ratios) == pytest.approx(sorted(ratios.values()))
    unscaled = model.features(pa.array(["aa", "cc"]))[2] * math.sqrt(
        (len(" aa ") + 200) / 1200
    )
    assert unscaled == pytest.approx([ratios[" aa "], ratios[" cc "]])


def test_features_saturate_with_term_frequency(model):
    def sum_features(repeats: int) -> float:
        return model.features(pa.array([f"0 {INSULTS[0]} 0 " * repeats + "0" * 2000]))[
            2
        ].sum()

    assert sum_features(0) == 0 < sum_features(1)
    assert [
        sum_features(repeats) / sum_features(1) for repeats in (2, 4, 58)
    ] == pytest.approx([1.5, 2, 2.9], rel=1e-3)
    assert sum_features(58) < sum_features(50_000) < 3 * sum_features(1)


def test_flags_insults_at_any_position_but_not_edge_case_texts(spark, model):
    toxic_texts = [
        generate_toxic_text(1000, 80),
        generate_toxic_text(1001, 5).upper(),
        " ".join([generate_text(1002, 100_000), *INSULTS]),
    ]
    texts = [
        *toxic_texts,
        generate_text(1003, 100_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "predicted")
    scores = collect_by_key(score_toxicity(docs, model), "doc_id", "score", "predicted")
    assert [scores[doc_id][1] for doc_id in range(len(texts))] == [
        text in toxic_texts for text in texts
    ]
    assert scores[texts.index(None)] == scores[texts.index("")]
    assert (
        collect_rows(drop_toxic(docs, model)) == collect_rows(docs)[len(toxic_texts) :]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (n, generate_toxic_text(n, 30) if is_held_out(n) else generate_text(n, 30))
        for n in range(150)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=docs,
        labels=[(n, int(is_held_out(n))) for n in range(150)],
    )
    assert set(
        collect_by_key(
            toxicity_scores(spark, data_dir), "doc_id", "score", "predicted"
        ).values()
    ) == {(0.5, 0)}


def test_empty_tables(spark, tmp_path):
    assert collect_rows(toxicity_scores(spark, write_corpus(spark, tmp_path))) == []
