"""The insults in these tests are synthetic and do not target anyone."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import queries
from shelfmatch.llm.lexicon import LexiconAutomaton, Term, WordSplitter
from shelfmatch.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm import plain
from tests.llm.corpora import to_multiset, create_documents_df, generate_text, read

LEXICON = [Term("nitwit", 0.9, 1, 0.6), Term("dunderhead", 0.8, 2, 0.5)]
WORDS = st.text("abcß", min_size=1, max_size=6)
WORD_SPLITTER = WordSplitter()


def score_texts(spark, texts, lexicon=LEXICON):
    rows = score_toxicity(
        create_documents_df(spark, list(enumerate(texts))), lexicon
    ).collect()
    return [row.score for row in rows]


def learned(spark, toxic_texts, clean_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return learn_lexicon(
        create_documents_df(spark, list(enumerate(toxic_texts + clean_texts))),
        spark.createDataFrame(labels, ["doc_id", "toxic"]),
    )


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=6), st.lists(WORDS, max_size=30)
)
def test_automaton_matches_reference_edit_distance(max_edits, words):
    _, code_points, _, starts, ends = WORD_SPLITTER(pa.array([" ".join(words)]))
    matched_indices, terms, edits = LexiconAutomaton(max_edits).read(
        code_points, starts, ends
    )
    expected = {}
    for word_index, word in enumerate(words):
        distances = [(plain.edit_distance(word, term), term) for term in max_edits]
        if candidates := [
            (distance, term)
            for distance, term in distances
            if distance <= max_edits[term]
        ]:
            expected[word_index] = min(candidates)
    assert dict(zip(matched_indices, zip(edits, terms))) == expected


def test_detects_misspellings_with_offsets(spark):
    row = score_toxicity(
        create_documents_df(spark, [(1, "😀 N1twit, dundrhed! nit")]), LEXICON
    ).first()
    assert [hit[:4] for hit in row.hits] == [
        ("nitwit", 1, 2, 8),
        ("dunderhead", 2, 10, 18),
    ]
    assert row.score == pytest.approx(1 - 0.4 * 0.5)


def test_context_distinguishes_quotation_from_abuse(spark):
    cases = {
        "You nitwit.": 0.9,
        "nitwit nitwit nitwit": 0.9,
        "I said you are a nitwit": 0.9,
        '"Fine", you nitwit, "go on"': 0.9,
        "Don't be a nitwit, it's late": 0.9,
        "That is what she said. Nitwit!": 0.9,
        'The sign read "no nitwit here" in red.': 0.9 * 0.15,
        "Le panneau : « nitwit » en rouge": 0.9 * 0.15,
        "The word nitwit is old.": 0.9 * 0.25,
        "Somebody wrote “you nitwit” below it.": 0.9 * 0.15 * 0.25,
        generate_text("long", 50_000) + " nitwit": 0.9,
    }
    assert score_texts(spark, cases) == pytest.approx(list(cases.values()))


def test_learns_lexicon_from_labels(spark):
    texts = [
        generate_text(n) + " nitwit" * (n % 10 == 0) + " twerp" * (n % 10 == 1)
        for n in range(200)
    ]
    # Add a benign word one edit away from a toxic term, and near-duplicates sharing a rare benign word.
    texts = [text + " twerk" * (n % 10 == 2) for n, text in enumerate(texts)]
    texts += [f"bystander nitwit {n}" for n in range(15)]
    labels = [(n, int(n % 10 < 2 or n >= 200)) for n in range(len(texts))]
    lexicon = learn_lexicon(
        create_documents_df(spark, list(enumerate(texts))),
        spark.createDataFrame(labels, ["doc_id", "toxic"]),
    )
    assert (
        min(score_texts(spark, ["nitwit", "twerp", "nitwitt", "tw3rp"], lexicon)) >= 0.3
    )
    assert score_texts(spark, ["twerk", "bystander", generate_text(999)], lexicon) == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("edits", [0, 3])
def test_learns_insults_when_near_duplicates_are_a_third_of_the_corpus(spark, edits):
    insults = ["nitwit", "twerp", "dunderhead"]
    benign_text = generate_text("popular")

    def make_near_duplicate(seed):
        words = [*benign_text.split(), *insults]
        rng = random.Random(seed)
        for index in rng.sample(range(len(words)), edits):
            words[index] = "ba"
        return " ".join([*words, str(seed)])

    toxic_texts = [make_near_duplicate(n) for n in range(400)] + [
        f"{generate_text(n)} {insults[n % 3]}" for n in range(45)
    ]
    lexicon = learned(spark, toxic_texts, [generate_text(n) for n in range(45, 800)])
    assert min(score_texts(spark, insults, lexicon)) >= 0.9
    assert score_texts(spark, [benign_text], lexicon) == [0]


def test_rare_similar_benign_word_does_not_disable_fuzzy_matching(spark):
    toxic_texts = [
        generate_text(n) + (" trash" if n < 100 else " twerp") for n in range(110)
    ]
    clean_texts = [generate_text(n) for n in range(110, 500)] + ["a crash", "a twerk"]
    lexicon = learned(spark, toxic_texts, clean_texts)
    common_score, rare_score, *benign_scores = score_texts(
        spark, ["tr4sh", "tw3rp", "crash", "twerk"], lexicon
    )
    assert common_score >= queries.TOXICITY_THRESHOLD and 0 < rare_score < common_score
    assert benign_scores == [0, 0]


def test_scores_every_row(spark, corpus, docs):
    rows = queries.toxicity(spark, corpus).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, plain.held_out(doc_id, 4)) for doc_id, _ in docs
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity(spark, large_dir).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert np.mean([label for label, predicted in pairs if predicted]) >= 0.9
    assert np.mean([predicted for label, predicted in pairs if label]) >= 0.9
