"""Tests for the GRU gradients and the language model's accuracy on held-out documents."""

from __future__ import annotations

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm.gru import BidirectionalGRU
from parcelflow.llm.language import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
    filter_known_languages,
    language_spans,
)
from parcelflow.llm.queries import document_languages, read_table
from parcelflow.llm.sampling import sample_by_label
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_initial_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, create_df, collect_rows

SCHEMA = "doc_id long, text string, lang string"
TRAINING_DOCS = [
    (n, generate_text(n, 60, language), language)
    for n, language in enumerate(list(SYLLABLES) * 30)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, "xx"),
        (101, "123", "yy"),
        (102, "text", None),
        (None, "text", "zz"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, TRAINING_DOCS + invalid_rows), "label", "count"
    )
    return fit_language_model(docs, LanguageTrainingConfig(steps=60))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *(weights.astype(float) for weights in BidirectionalGRU.untrained(3, 2, rng))
    )
    segments = rng.integers(3, size=(6, 4))
    targets = rng.random((2, 6, 4))

    def compute_loss(step: float, param_index: int, direction: np.ndarray) -> float:
        perturbed = BidirectionalGRU(
            *(
                weights + step * direction if n == param_index else weights
                for n, weights in enumerate(network)
            )
        )
        return -(targets * np.log(perturbed.probabilities(segments))).sum()

    for param_index, gradient in enumerate(network.gradients(segments, targets)):
        for direction in rng.normal(size=(5, *gradient.shape)):
            slope = (
                compute_loss(1e-6, param_index, direction)
                - compute_loss(-1e-6, param_index, direction)
            ) / 2e-6
            assert (gradient * direction).sum() == pytest.approx(slope, rel=1e-5)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(sample_data, "documents")
    }
    result = document_languages(spark, str(sample_data / "sf0.01"))
    assert get_initial_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_initial_plan(result)
    rows = collect_rows(result)
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in true_labels
    }
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_spans_detect_language_boundaries(spark, model):
    parts = {
        language: generate_text(200, 150, language) + " "
        for language in ("ru", "en", "de")
    }
    spans = collect_by_key(
        language_spans(documents(spark, ["".join(parts.values())]), model),
        "doc_id",
        "spans",
    )[0]
    assert [span["lang"] for span in spans] == list(parts)
    assert [span["end"] for span in spans] == pytest.approx(
        np.cumsum([len(part) for part in parts.values()]), abs=20
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 30_000, "ru")]],
)
def test_spans_fully_cover_texts_containing_letters(spark, model, texts):
    spans_by_doc = collect_by_key(
        language_spans(
            with_conflicting_columns(documents(spark, texts), "spans"), model
        ),
        "doc_id",
        "spans",
    )
    assert len(spans_by_doc) == len(texts)
    for doc_id, text in enumerate(texts):
        length = len(text) if any(map(str.isalpha, text or "")) else 0
        assert [0, *(span["end"] for span in spans_by_doc[doc_id])] == [
            *(span["start"] for span in spans_by_doc[doc_id]),
            length,
        ]


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs = [
        (doc_id, text, "secret" if is_held_out(doc_id) else "open")
        for doc_id, text, _ in TRAINING_DOCS
    ]
    result = document_languages(spark, write_corpus(spark, tmp_path, documents=docs))
    assert set(collect_by_key(result, "doc_id", "lang_pred", "score").values()) == {
        ("open", 1.0)
    }


def test_identify_languages_handles_edge_case_texts(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "lang_pred", "score", "lang"
    )
    predictions = collect_by_key(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert predictions[doc_id] == pytest.approx(
            predictions[doc_id + len(EDGE_CASE_TEXTS)]
        )
        assert (
            predictions[doc_id][0] in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else predictions[doc_id] == ("und", 0.0)
        )


def test_probabilities_are_pooled_over_all_bytes_of_long_text(model):
    german = generate_text(1, 20_000, "de")
    english = generate_text(2, 80_000, "en")
    pooled = dict(
        zip(
            model.languages,
            model.pooled_probabilities(pa.array([f"{german} {english}"]))[0],
        )
    )
    english_fraction = len(english) / len(f"{german} {english}".encode())
    assert pooled == pytest.approx(
        {"de": 1 - english_fraction, "en": english_fraction, "ru": 0}, abs=0.05
    )


def test_filter_keeps_clean_documents_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [generate_text(500, 20, "de"), generate_text(501, 5), None, "12 34"]
        ),
        "score",
    )
    assert collect_rows(filter_known_languages(docs, model)) == collect_rows(docs)[:2]


def test_filter_drops_unknown_languages_and_gibberish_but_keeps_sample_data(
    spark, sample_data
):
    docs = read_table(spark, str(sample_data / "sf0.01"), "documents")
    model = fit_language_model(docs)
    rng = random.Random(1)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(60)
    )
    russian = "Это довольно длинное предложение о погоде, городе и людях, которые в нём живут."
    arabic = "هذه جملة طويلة تتحدث عن الطقس والمدينة والناس الذين يعيشون فيها."
    filtered_df = filter_known_languages(
        documents(spark, [gibberish, russian, russian * 2000, arabic, "Qx."]), model
    )
    assert get_initial_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_by_key(filtered_df, "doc_id", "text") == {4: "Qx."}
    assert filter_known_languages(docs, model).count() >= 0.99 * docs.count()


def test_chunked_inference_matches_full_sequence_pass(model):
    def compute_hidden_states(direction: int, data: bytes) -> list[np.ndarray]:
        states = [np.zeros(network.inputs.shape[-1])]
        for byte in data:
            input_proj = network.inputs[direction, :, byte]
            hidden_proj = states[-1] @ network.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    network = model.network
    mixed_text = " ".join(
        generate_text(n, 100, language) for n, language in enumerate([*SYLLABLES] * 3)
    )
    texts = [
        "a",
        generate_text(1, 900, "ru"),
        "zu",
        mixed_text,
        generate_text(2, 30, "de"),
    ]
    for text, pooled in zip(texts, model.pooled_probabilities(pa.array(texts))):
        forward = compute_hidden_states(0, text.encode())
        backward = compute_hidden_states(1, text.encode()[::-1])[::-1]
        exp_logits = np.exp(
            forward @ network.outputs[0].T
            + backward @ network.outputs[1].T
            + network.bias
        )
        assert pooled == pytest.approx(
            (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0), abs=1e-4
        )


def test_model_is_independent_of_partitioning(spark):
    docs = create_df(spark, SCHEMA, TRAINING_DOCS)
    config = LanguageTrainingConfig(documents_per_language=10, steps=3)
    first, second = (
        fit_language_model(df, config) for df in (docs, docs.repartition(7))
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_sample_by_label_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 5, 'rare', 'hot') AS label"
    )
    counts = dict(
        sample_by_label(docs, docs, 100, 1000).groupBy("label").count().collect()
    )
    assert counts["rare"] == 5 and 70 <= counts["hot"] <= 130
    assert sample_by_label(docs, docs, 100, 20).count() == 20


def test_empty_training_set(spark, tmp_path):
    assert collect_rows(document_languages(spark, write_corpus(spark, tmp_path))) == []
    untrained_model = fit_language_model(create_df(spark, SCHEMA, [(1, "text", None)]))
    assert collect_by_key(
        identify_languages(documents(spark, ["text"]), untrained_model),
        "lang_pred",
        "score",
    ) == {"und": 0.0}
    assert collect_by_key(
        filter_known_languages(documents(spark, ["text", "12", None]), untrained_model),
        "doc_id",
        "text",
    ) == {0: "text"}
