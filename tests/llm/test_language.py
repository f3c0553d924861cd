import numpy as np
import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.language import fit_dictionaries, identify_language
from tests.llm import plain
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    create_documents_df,
    generate_text,
    read,
)


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def training():
    return [
        (generate_text(n, lang=lang), lang) for n in range(60) for lang in SYLLABLES
    ]


def test_only_texts_without_letters_are_undetermined(spark, corpus, docs):
    rows = queries.language_id(spark, corpus).collect()
    expected = [
        (n, plain.held_out(n, 4), not any(map(str.isalpha, t or ""))) for n, t in docs
    ]
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == to_multiset(expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(read(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) >= 0.97
    assert np.mean([row.rejected for row in rows]) <= 0.05


def test_rejects_low_margin_predictions_and_scores_full_text(spark, training):
    texts = [
        generate_text("new"),
        "Это совсем другой язык, которого нет ни в одном словаре.",
        generate_text("opening", 1000) + " " + generate_text("rest", 5000, "xb"),
    ]
    dictionaries = fit_dictionaries(labelled(spark, training))
    rows = identify_language(
        create_documents_df(spark, list(enumerate(texts))), dictionaries
    ).collect()
    assert [(row.language, row.rejected) for row in rows] == [
        ("xa", False),
        ("und", True),
        ("xb", False),
    ]


def test_tie_selects_first_language_alphabetically_and_is_rejected(spark):
    dictionary = generate_text(1).encode()
    row = identify_language(
        create_documents_df(spark, [(1, generate_text(2))]),
        {"b": dictionary, "a": dictionary},
    ).first()
    assert row == (1, "und", "b", 0.0, True)


def test_language_is_undetermined_without_dictionaries(spark):
    row = identify_language(
        create_documents_df(spark, [(1, generate_text(2))]), {}
    ).first()
    assert row == (1, "und", "und", 0, True)


def test_dictionaries_are_unaffected_by_duplicates_row_order_and_nulls(spark, training):
    noisy = (
        training[::-1]
        + training[:1] * 100
        + [(None, "xc"), ("123", "xc"), ("text", None)]
    )
    fitted = [
        fit_dictionaries(labelled(spark, rows), passages=20)
        for rows in (training, noisy)
    ]
    assert fitted[0] == fitted[1]


def test_raises_when_dictionaries_are_too_large_to_broadcast(spark, training):
    with pytest.raises(ValueError, match="too many"):
        fit_dictionaries(labelled(spark, training), passage_chars=10**6)
