"""Test the toxicity clause grammar and learned insult weights. All abusive text is synthetic."""

import math
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrack.llm import queries
from shelftrack.llm.toxic_grammar import (
    Cue,
    build_cascade,
    compile_grammar,
    find_abusive_clauses,
)
from shelftrack.llm.toxicity import learn_insult_weights, score_toxicity
from shelftrack.llm.transducers import Arc, Transducer
from shelftrack.sources.frames import literal_table
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import data_dir, read_input_rows, collect_sorted_tuples

GRAMMAR = compile_grammar()
TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE such a «moron»!",
    "I am going to kill you",
    "What a stupid, worthless plan.",
    "You are not stupid, but you are scum.",
    "She said hello. You are a loser.",
    generate_text(1, 20_000) + ". You are trash",
    "I will kill all of you.",
    "I will kill him and his family.",
    "We are going to hurt your whole family.",
    "I told you, you are an idiot.",
    "He is a moron.",
    "Your mother is ugly.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    'She said, "you are an idiot".',
    "Kill the process if you must.",
    "Take out the trash.",
    "This command will destroy your data.",
    "Shoot your photos in daylight.",
    "Kill processes you no longer need.",
    "Empty your trash.",
    "He told me, you are an idiot.",
    "Thank you. Stupid bugs took all day.",
    "The idiotproof scumble of a clownfish",
    f"Take out the trash. {generate_text(2, 20_000)}. A clown came.",
]


def scores(spark, texts, insult_weights=None):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), insult_weights)
    return [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "toxicity")
    ]


def make_label_table(spark, rows):
    return literal_table(spark, rows, {"doc_id": "bigint", "toxic": "int"})


def test_composition_pipes_symbols_and_multiplies_weights():
    parity = Transducer(
        0, lambda is_odd, bit: Arc(is_odd ^ bit, is_odd ^ bit, gain=2.0)
    )
    delay = Transducer(
        0, lambda previous_bit, bit: Arc(bit, previous_bit, gain=1.0 + bit, boost=3.0)
    )
    transitions = parity.then(delay).table([0, 1])
    state = 0
    outputs = []
    for bit in (1, 0, 1, 0):
        state, *output = transitions[state][bit]
        outputs.append(tuple(output))
    assert outputs == [(0, 4.0, 3.0), (1, 4.0, 3.0), (1, 2.0, 3.0), (0, 2.0, 3.0)]


@given(st.lists(st.sampled_from(Cue), max_size=25))
def test_composed_grammar_matches_transducers_applied_sequentially(cues):
    weights = [float(cue in (Cue.INSULT, Cue.THREAT)) for cue in cues]
    tape = [
        *[(cue, weight, 1.0) for cue, weight in zip(cues, weights)],
        (Cue.STOP, 0.0, 1.0),
    ]
    for transducer in build_cascade():
        state = transducer.start
        for i, (symbol, weight, boost) in enumerate(tape):
            state, symbol, gain, factor = transducer.arc(state, symbol)
            tape[i] = symbol, weight * gain, boost * factor
    clause_ends = [
        i for i, (symbol, *_) in enumerate(tape) if symbol in (Cue.PAUSE, Cue.STOP)
    ]
    expected = []
    for previous_end, end in zip([-1, *clause_ends], clause_ends):
        _, gains, boosts = zip(*tape[previous_end + 1 : end + 1])
        if any(gains):
            expected.append(
                (previous_end + 1, end, pytest.approx(sum(gains) * math.prod(boosts)))
            )
    assert list(find_abusive_clauses(GRAMMAR, cues, weights)) == expected


def test_toxicity_depends_on_clause_context(spark):
    predictions = [
        score >= 0.7 for score in scores(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    ]
    assert predictions == [True] * len(TOXIC_TEXTS) + [False] * len(NON_TOXIC_TEXTS)


def test_surrounding_clean_text_does_not_lower_passage_score(spark):
    insults = ["What an idiot", "Such a moron", "A fool", "Total scum"]
    passage = ". ".join(insults)
    padded_texts = [
        f"{generate_text(1, prefix_length)}. {passage}. {generate_text(2, 20_000)}"
        for prefix_length in (1, 493, 9_995)
    ]
    scattered_text = f". {generate_text(3, 5_000)}. ".join(insults)
    passage_score, scattered_score, *padded_scores = scores(
        spark, [passage, scattered_text, *padded_texts]
    )
    assert (
        padded_scores == [passage_score] * 3 and scattered_score < 0.7 < passage_score
    )


def test_matched_clauses_are_reported_and_do_not_span_documents(spark):
    docs_df = documents(
        spark, enumerate(["Well, you are a fool; bye", "you are", "idiot"])
    )
    actual = [
        row.toxic_clauses for row in score_toxicity(docs_df.coalesce(1)).collect()
    ]
    assert actual == [[("you are a fool", 1.75)], [], [("idiot", 0.7)]]


def test_learns_insults_from_labels_without_overfitting_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(i, 9)} gnarf {generate_text(-i, 9)}" for i in range(1, 16)
    ]
    base_text = f"gnarf {generate_text(7, 90)} the bystander {generate_text(8, 90)}"
    toxic_texts += [replace_random_words(base_text, i, 1) for i in range(25)]
    clean_texts = [
        f"{generate_text(i, 30)} trash {replace_random_words(generate_text(-i, 30), i, 1)}"
        for i in range(100, 400)
    ]
    rows = list(enumerate([*toxic_texts, *clean_texts, None]))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows] + [
        (None, 1),
        (0, 0),
        (50, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "toxic")
    insult_weights = learn_insult_weights(docs_df, make_label_table(spark, labels))
    assert [word for word, weight in insult_weights.items() if weight > 0.5] == [
        "gnarf"
    ]
    learned_score, downweighted_score = scores(
        spark, ["you are a gnarf", "you are trash"], insult_weights
    )
    assert learned_score > 0.7 and downweighted_score < 0.01


def test_labels_are_pooled_by_stem_unless_forms_come_from_one_long_document(spark):
    word_forms = [
        f"gnarf{suffix}" for suffix in "o a os as ito ita azo aza ote ota".split()
    ]
    toxic_texts = [
        f"{generate_text(i, 9)} {form} {generate_text(-i, 9)}"
        for i, form in enumerate(word_forms, 1)
    ]
    toxic_texts.append(
        " ".join([generate_text(0, 9000), *(f"bystander{i}" for i in range(20))])
    )
    clean_texts = [
        f"{generate_text(i, 30)} gnarfield {generate_text(-i, 30)}"
        for i in range(100, 200)
    ]
    rows = list(enumerate(toxic_texts + clean_texts))
    labels_df = make_label_table(
        spark, [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    )
    insult_weights = learn_insult_weights(documents(spark, rows), labels_df)
    assert {word for word, weight in insult_weights.items() if weight > 0.5} == set(
        word_forms
    )
    assert insult_weights == learn_insult_weights(
        documents(spark, rows).repartition(5), labels_df
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = with_edge_case_rows(["fine"] * 4)
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxicity")
    )
    assert collect_sorted_tuples(scored_df, "toxicity", "score") == [
        (0.0, "mine")
    ] * len(rows)
    assert (
        learn_insult_weights(documents(spark, rows), make_label_table(spark, [])) == {}
    )
    assert (
        learn_insult_weights(
            documents(spark, [(1, None)]), make_label_table(spark, [(1, 1), (2, 0)])
        )
        == {}
    )
    assert scores(spark, []) == []


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    input_dir = data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(input_dir, "labels")
    }
    predictions = collect_sorted_tuples(
        queries.toxicity_scores(spark, input_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    assert all(zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id, _ in predictions)
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.95 * (true_positives + pairs.count((0, 1)))
    assert true_positives > 0.9 * (true_positives + pairs.count((1, 0)))
