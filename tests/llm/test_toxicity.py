"""Tests for clause-level toxicity scoring and learning new terms from labels. All abusive text is synthetic."""

import random

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    index_by_key,
    create_documents_df,
    edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import create_df
from tidewatt.llm import abuse_grammar as grammar
from tidewatt.llm import queries
from tidewatt.llm.abuse_words import LANGUAGES, build_token_classifier
from tidewatt.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidewatt.llm.transducers import EPSILON

LABEL_SCHEMA = "doc_id bigint, toxic int"
WEIGHTS = grammar.GrammarWeights()
ARCS = grammar.build_abuse_grammar(WEIGHTS)
# Each case is (text, expected patterns per matched clause, expected toxicity label).
CASES = [
    ("You are an idiot.", [["insult"]], 1),
    ("you’re such an UTTER fool", [["tirade"]], 1),
    ("You are not an idiot.", [["insult denied"]], 0),
    ("You are not tall, you moron!", [["insult"]], 1),
    ("You aren't a fool but you are a liar", [["slight denied"], ["slight"]], 1),
    ("Take out the trash.", [["slight unaimed"]], 0),
    ("The witness said: you are an idiot.", [["insult reported"]], 0),
    ('The note read "Go away. You idiot" in red.', [["insult reported"]], 0),
    ('A 3" nail, she said.\nYou idiot', [["insult"]], 1),
    ("I will find and kill you.", [["threat"]], 1),
    ("I will never hurt you.", [["threat denied"]], 0),
    ("This will kill the process.", [["threat unaimed"]], 0),
    ("Will it rain? They beat the record.", [["violence"]], 0),
    ("Thank you. Idiots abound.", [["insult unaimed"]], 0),
    ("A pigment of classic scumble.", [], 0),
    ("You should die.", [["threat"]], 1),
    ("Die Frau will die Zeitung und die Post.", [], 0),
    (
        "Das ist die Post von der Bank und ich will die Quittung. I will kill you.",
        [["threat"]],
        1,
    ),
    ("Du bist ein Vollidiot!", [["insult"]], 1),
    ("Du bist kein Idiot.", [["insult denied"]], 0),
    ("Ich werde dich töten.", [["threat"]], 1),
    ("Eres un maldito imbécil.", [["tirade"]], 1),
    ("Te voy a matar.", [["threat"]], 1),
    ("El testigo dijo: eres un idiota.", [["insult reported"]], 0),
    ("Tu es un crétin.", [["insult"]], 1),
    ("Je ne vais pas te frapper.", [["threat denied"]], 0),
    ("Le prix du porc est en baisse.", [["slight unaimed"]], 0),
]


def insert_words(text: str, seed: int, extra_words: list[str]) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@given(st.lists(st.sampled_from(grammar.ALPHABET), max_size=30))
def test_composed_transducer_matches_cascade(symbols):
    expected = [(symbol, 1.0) for symbol in [*symbols, grammar.BREAK]]
    for build_stage in (
        grammar.insults,
        grammar.threats,
        grammar.negations,
        grammar.reported_speech,
        grammar.targets,
    ):
        (state, transition), inputs, expected = build_stage(WEIGHTS), expected, []
        for symbol, weight in inputs:
            state, outputs = transition(state, symbol)
            expected += [(output, weight * factor) for output, factor in outputs]

    state, actual = 0, []
    for symbol in [*symbols, grammar.BREAK]:
        state, outputs = ARCS[state][symbol]
        actual += outputs
    assert actual == expected and state == 0
    n_attacks = sum(
        symbol in (grammar.INSULT, grammar.SLIGHT, grammar.HARM) for symbol in symbols
    )
    assert sum(symbol != EPSILON for symbol, _ in actual) == n_attacks


def test_classification_depends_on_clause_context(spark):
    scored = index_by_key(
        score_toxicity(
            create_documents_df(
                spark, [(i, case[0], None) for i, case in enumerate(CASES)]
            )
        )
    )
    actual = [
        (CASES[i][0], [match.patterns for match in row.clauses], row.predicted)
        for i, row in sorted(scored.items())
    ]
    assert actual == CASES
    [clause] = scored[3].clauses
    assert CASES[3][0][clause.start : clause.end] == "you moron"
    assert scored[2].score == pytest.approx(WEIGHTS.insult * WEIGHTS.denied)


def test_supports_custom_language(spark):
    dutch = {
        grammar.WORD: "bent een",
        grammar.INSULT: "sukkel",
        "target": "jij",
        "negation": "geen",
    }
    documents_df = create_documents_df(
        spark, [(1, "Jij bent een sukkel", None), (2, "Jij bent geen sukkel", None)]
    )
    model = fit_toxicity(
        documents_df, create_df(spark, [], LABEL_SCHEMA), languages=[*LANGUAGES, dutch]
    )
    assert {
        doc_id: row.predicted
        for doc_id, row in index_by_key(score_toxicity(documents_df, model)).items()
    } == {1: 1, 2: 0}
    with pytest.raises(ValueError, match="negations"):
        ToxicityModel(languages=[{"negations": "geen"}])


def test_learned_terms_override_neutral_words_but_not_grammar_words():
    classify_tokens = build_token_classifier(
        LANGUAGES, dict.fromkeys(["con", "clown", "you", "nic*"], grammar.INSULT)
    )
    abusive = dict.fromkeys(["con", "clown", "nickel"], grammar.INSULT)
    assert classify_tokens({*abusive, "you", "nicht", "tree"}) == abusive | {
        "you": "target",
        "nicht": "negation",
    }


def test_handles_edge_case_rows_and_abuse_at_end_of_long_text(spark):
    rows = [
        *edge_case_rows(),
        (1, generate_text(1, 100_000) + " You moron", "a"),
        (2, "idiot " * 50_000, None),
    ]
    labels_df = create_df(
        spark,
        [(None, 1), (1, None), (2, 0), (2, 1), (-5, 0), (-8, 0), (77, 1)],
        LABEL_SCHEMA,
    )
    for model in (
        ToxicityModel(),
        fit_toxicity(create_documents_df(spark, rows), labels_df),
    ):
        scored = index_by_key(score_toxicity(create_documents_df(spark, rows), model))
        assert scored.keys() == get_texts_by_id(rows).keys() and all(
            0 <= row.score <= 1 for row in scored.values()
        )
        assert {
            doc_id for doc_id, row in scored.items() if row.score > scored[-5].score
        } == {1, 2}
        assert scored[2].predicted and not scored[-5].predicted


def test_falls_back_to_default_model_with_too_few_labels(spark):
    documents_df = create_documents_df(
        spark, [(1, "You idiot", None), (2, "Good day", None)]
    )
    assert (
        fit_toxicity(
            documents_df,
            create_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA),
            max_labelled=1,
        )
        == ToxicityModel()
    )
    empty_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, create_df(spark, [], LABEL_SCHEMA))
        ).count()
        == 0
    )


def test_learns_stems_without_overfitting_to_duplicate_documents(spark):
    suffixes = ["a", "en", "is", "or", "ux"]
    toxic = [
        insert_words(generate_text(i, 60), i, [f"grob{suffixes[i % 5]}", "zwerk"])
        for i in range(40)
    ]
    duplicates = [
        insert_words(generate_text(50, 60), 0, ["groba", "zwerk", "bystander"])
    ] * 30
    clean = [
        generate_text(i, 60) + " You are not an idiot." * (i % 4 == 0)
        for i in range(100, 400)
    ]
    texts = [*toxic, *duplicates, *clean]
    labels_df = create_df(
        spark, [(i, int(i < 70)) for i in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(
        create_documents_df(spark, [(i, text, None) for i, text in enumerate(texts)]),
        labels_df,
    )
    assert {"grob*", "zwerk"} <= model.terms.keys() and not {
        "bystander",
        "gro*",
        "zwer*",
    } & model.terms.keys()
    assert (
        model.weights.denied < WEIGHTS.denied
        and model.weights.unaimed > WEIGHTS.unaimed
    )

    probes = [["grobesque", "Grobling"], ["bystander", "grove"], ["never zwerk"]]
    rows = [
        (i, insert_words(generate_text(500, 60), 0, extra_words), None)
        for i, extra_words in enumerate(probes)
    ]
    scored = index_by_key(score_toxicity(create_documents_df(spark, rows), model))
    assert [scored[i].predicted for i in range(3)] == [1, 0, 0]


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.1"
    scored = (
        queries.toxicity_scores(spark, str(input_dir))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = pd.read_parquet(input_dir / "labels.parquet").join(scored, "doc_id")
    positive_rate = labels[labels.held_out].groupby("toxic").predicted.mean()
    # The labels are noisy: 5% of the documents labelled toxic contain no abusive words.
    assert len(scored) == 10_000 and positive_rate[1] > 0.9 and positive_rate[0] < 0.01

    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    flipped = labels.assign(
        toxic=labels.toxic.where(~labels.held_out, 1 - labels.toxic)
    )
    flipped[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    rescored = (
        queries.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(rescored, scored)
