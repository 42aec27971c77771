"""Test the byte network's gradients and its accuracy on held-out texts."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelftrack.llm import queries
from shelftrack.llm.byte_network import (
    KERNEL_WIDTHS,
    WINDOW_BYTES,
    ByteNetwork,
    softmax,
    split_into_windows,
)
from shelftrack.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from shelftrack.llm.texts import Texts
from tests.llm.brute_force import get_ngrams
from tests.llm.support import documents, with_conflicting_columns, with_edge_case_rows
from tests.support import data_dir, read_input_rows, collect_sorted_tuples

# Two synthetic languages with the same letters in different orders.
SYLLABLES = {"ka": ["ka", "lo", "mi", "tu"], "ak": ["ki", "lu", "ma", "to"]}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (i, generate_language_text(lang, i, 30), lang)
        for i, lang in enumerate(["ka"] * 400 + ["ak"] * 20)
    ]
    edge_cases = [
        (None, generate_language_text("ka", 0, 9), "ka"),
        (900, None, "xx"),
        (901, "12", "yy"),
        (902, "abc"),
    ]
    return with_conflicting_columns(documents(spark, rows + edge_cases), "turn")


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_examples=100, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = vars(ByteNetwork.untrained(3, rng)).values()
    network = ByteNetwork(*[param.astype(float) for param in initial_params])
    windows = rng.integers(256, size=(5, WINDOW_BYTES), dtype=np.uint8)
    labels = np.arange(5) % 3

    def compute_loss():
        return -np.log(softmax(network.logits(windows))[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_logits_match_naive_convolution():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(3, rng)
    window = rng.integers(256, size=WINDOW_BYTES, dtype=np.uint8)
    hidden = []
    for kernel in network.filters.transpose(2, 0, 1):
        ngrams = get_ngrams(window, len(kernel))
        responses = [
            sum(network.embedding[byte] @ tap for byte, tap in zip(ngram, kernel))
            for ngram in ngrams
        ]
        hidden.append(max(0, *responses))
    assert np.allclose(network.logits(window[None]), hidden @ network.output, atol=1e-5)


def test_ties_resolve_to_first_language(model):
    uniform_network = replace(
        model.network, output=0 * model.network.output, biases=np.zeros(2)
    )
    assert replace(model, network=uniform_network).predict(pa.array(["kalo"]))[
        "lang_pred"
    ] == ["ak"]


def test_training_samples_windows_from_entire_text(spark):
    digits = "0123456789 " * 300
    rows = [
        (1, digits + generate_language_text("ka", 1, 400), "ka"),
        (2, generate_language_text("ak", 2, 400) + digits, "ak"),
    ]
    trained_model = train_language_model(documents(spark, rows), steps=150)
    texts = pa.array([generate_language_text(lang, 3, 30) for lang in ("ak", "ka")])
    assert trained_model.predict(texts)["lang_pred"].tolist() == ["ak", "ka"]


@pytest.mark.parametrize("size", [5, 63, 64, 65, 124, 125, 250])
def test_windows_cover_every_ngram_for_widest_kernel(size):
    text = bytes(range(1, size + 1))
    windows, _, offsets = split_into_windows(Texts.of(pa.array([b"", text, b"\xff"])))
    covered = {
        ngram
        for window in windows[offsets[1] : offsets[2]]
        for ngram in get_ngrams(window, max(KERNEL_WIDTHS))
    }
    assert {ngram for ngram in covered if 0 not in ngram} == set(
        get_ngrams(text, max(KERNEL_WIDTHS))
    )


def test_prediction_uses_entire_text_and_ignores_label(spark, model):
    mixed_text = f"{generate_language_text('ka', 1, 300)} {generate_language_text('ak', 2, 3000)}"
    texts = [
        generate_language_text("ak", -1, 8),
        generate_language_text("ka", -2, 8).upper(),
        mixed_text,
    ]
    docs_df = documents(spark, [(i, text, "ka") for i, text in enumerate(texts)])
    assert model.languages == ("ak", "ka")
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    )
    assert predictions == [(0, "ak"), (1, "ka"), (2, "ak")]


def test_training_does_not_depend_on_partitioning(training, model):
    retrained_model = train_language_model(
        training.repartition(5), max_examples=100, steps=150
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_handles_edge_case_rows(spark, model):
    rows = with_edge_case_rows(["kalo", "123 !? 🙂", "漢", "kilu"])
    docs_df = with_conflicting_columns(documents(spark, rows), "lang_pred")
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, model), "text", "lang_pred", "lang_score"
    )
    assert len(predictions) == len(rows)
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    identified_rows = collect_sorted_tuples(
        drop_unidentified(docs_df, model), "lang_pred"
    )
    assert identified_rows == [("mine",)] * sum(
        lang != "und" for _, lang, _ in predictions
    )


def test_handles_empty_training_set(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "abc")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(data_dir(), "documents")
    }
    predictions = collect_sorted_tuples(
        queries.languages(spark, data_dir()).filter("held_out"), "doc_id", "lang_pred"
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predictions)
        > 0.95 * len(predictions)
        > 100
    )


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, enumerate(["plain words", "漢字", "123 !", "", None]))
    assert collect_sorted_tuples(
        drop_unidentified(docs_df, train_language_model(docs_df)), "doc_id"
    ) == [(0,), (1,)]
