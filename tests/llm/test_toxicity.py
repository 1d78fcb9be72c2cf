"""Tests for the toxicity grammar and model training. All insults and threats are synthetic."""

import random

import pytest

from sealframe.llm import queries, toxicity
from sealframe.llm.grammar import Arc, Grammar, Transducer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, stored, table

LABELS_SCHEMA = "doc_id long, toxic int"

TOXIC = [
    "You are an idiot.",
    "I'll kill you",
    "They should be hanged!",
    "It's not that you aren't a moron.",
    'She said "hello". You complete loser!',
    "You are not a fool but an imbecile.",
]
HARMLESS = [
    "You are not an idiot.",
    "I would never hurt you, and I will not kill you.",
    "He called me an idiot.",
    'The sign read "I will kill you".',
    "This will kill the process.",
    "Take out the trash.",
    "I am such an idiot.",
    "The scumble and the idiom were fine.",
    "",
    None,
]


@pytest.mark.parametrize(
    ("text", "kind", "weight"),
    [
        ("what an idiot", "insulting", 1.0),
        ("you are an idiot", "insulting", 2.0),
        ("you stupid idiot", "insulting", (0.7 + 1.3) * 2),
        ("you are not an idiot", "insulting", 0.2),
        ("he said you are not an idiot", "insulting", 0.2 * 0.15),
        ("we are going to hurt you", "threatening", 3.0),
    ],
)
def test_weights_multiply_across_transducer_cascade(text, kind, weight):
    (clause,) = Grammar().clauses(f"Fine.\nWell, {text}; bye")
    assert (clause.line, clause.kind, clause.weight) == (1, kind, pytest.approx(weight))


def test_composed_transducer_matches_sequential_application():
    def transduce(transducer, symbols):
        state = 0
        for symbol in symbols:
            state, output, weight = transducer.arcs[state][symbol]
            yield output, weight

    first = Transducer.from_rule(
        lambda prev, s: Arc(s, prev, 2.0 if s == prev else 1.0), "a", "ab"
    )
    second = Transducer.from_rule(
        lambda n, s: Arc((n + (s == "b")) % 3, s, n + 1.0), 0, "ab"
    )
    symbols = random.Random(0).choices("ab", k=200)
    intermediate, weights = zip(*transduce(first, symbols))
    expected = [
        (output, w1 * w2)
        for w1, (output, w2) in zip(weights, transduce(second, intermediate))
    ]
    assert list(transduce(first.then(second), symbols)) == expected


def test_classifies_by_clause_context_not_keywords(spark):
    docs_df = documents(spark, list(enumerate(TOXIC + HARMLESS)))
    filtered_df = toxicity.drop_toxic(docs_df, toxicity.ToxicityModel())
    assert filtered_df.columns == docs_df.columns
    assert {row.text for row in filtered_df.collect()} == set(HARMLESS)


def test_fit_learns_stems_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(0)

    def make_text(*insults):
        words = ["".join(rng.choices("abcde", k=3)) for _ in range(40)] + list(insults)
        return " ".join(rng.sample(words, len(words)))

    rows = [(i, make_text()) for i in range(300)]
    insults = [f"zork{vowel}" for vowel in "aeiouy"]
    rows += [(300 + i, make_text(*rng.choices(insults, k=3))) for i in range(30)]
    duplicate_text = make_text("zorka", "zorko", *["innocent"] * 20)
    rows += [(330 + i, duplicate_text) for i in range(30)]
    labels_df = table(spark, [(i, int(i >= 300)) for i, _ in rows], LABELS_SCHEMA)
    model = toxicity.fit(documents(spark, rows), labels_df)
    assert "zork*" in model.insults and all(
        term.startswith("zork") for term in model.insults
    )

    unseen_df = documents(
        spark, [(1, make_text("Zorkulous", "zorkish")), (0, make_text("innocent"))]
    )
    assert [row.doc_id for row in toxicity.drop_toxic(unseen_df, model).collect()] == [
        0
    ]


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"{'calm ' * 100_000}. You idiot, I will kill you."),
    ]
    docs_df = documents(spark, rows)
    labels = [
        (None, 1),
        (1, None),
        (6, 0),
        (7, 1),
        (12, 0),
        (12, 0),
        (13, 0),
        (20, 0),
        (20, 1),
    ]
    model = toxicity.fit(docs_df, table(spark, labels, LABELS_SCHEMA))
    scored_df = toxicity.score_toxicity(docs_df, model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert sort_rows(scored_df.collect()) == sort_rows((i, i == 20) for i, _ in rows)


def test_empty_tables(spark, no_docs):
    model = toxicity.fit(no_docs, table(spark, [], LABELS_SCHEMA))
    assert model == toxicity.ToxicityModel()
    assert toxicity.score_toxicity(no_docs, model).collect() == []


def test_held_out_accuracy_on_stored_documents(spark, tables):
    labels = dict(stored(tables, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        is_correct = [
            row.predicted == label for row in held_out if labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
