import random

import numpy as np
import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.quality import QualityModel, assess_quality, filter_by_quality
from tests.llm import plain
from tests.llm.corpora import to_multiset, create_documents_df, generate_text, read


def test_quality_metrics_match_reference(spark, corpus, docs):
    rows = queries.quality_rules(spark, corpus).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in docs
    )
    assert all(row.kept == (not row.base_failed and row.score >= -0.25) for row in rows)


def test_likelihood_ratio_rejects_corrupted_text_that_passes_base_rules(spark):
    clean_docs = [(n, generate_text(n, 300)) for n in range(300)]
    # Deliberately corrupted synthetic texts.
    corrupted_docs = [
        (1000, " | ".join(generate_text("table").split())),
        (1001, "### ".join(generate_text("symbols").split())),
        (1002, generate_text("shouting", 2000).upper()),
    ]
    raw_df = create_documents_df(spark, clean_docs + corrupted_docs)
    model = QualityModel.fit(create_documents_df(spark, clean_docs[:150]), raw_df)
    assert not assess_quality(raw_df, model).filter("base_failed").count()
    assert to_multiset(filter_by_quality(raw_df, model).collect()) == to_multiset(
        clean_docs
    )


@pytest.mark.parametrize("edits", [0, 4])
def test_keeps_clean_text_when_its_duplicates_are_a_third_of_the_corpus(spark, edits):
    def make_near_duplicate(seed):
        words = generate_text("popular", 300).split()
        rng = random.Random(seed)
        for word in generate_text(-seed, edits).split():
            words[rng.randrange(len(words))] = word
        return " ".join(words)

    clean_docs = [
        (n, generate_text(n, 300) if n < 600 else make_near_duplicate(n))
        for n in range(900)
    ]
    raw_df = create_documents_df(
        spark, [*clean_docs, (1000, " | ".join(generate_text("table").split()))]
    )
    model = QualityModel.fit(create_documents_df(spark, clean_docs[:300]), raw_df)
    assert to_multiset(filter_by_quality(raw_df, model).collect()) == to_multiset(
        clean_docs
    )


def test_documents_sharing_only_a_passage_are_not_downweighted(spark):
    docs = [
        (n, f"{generate_text(f'passage {n % 5}', 100)} {generate_text(n, 200)}")
        for n in range(300)
    ]
    trusted_df = create_documents_df(spark, docs[:100])
    raw_df = create_documents_df(spark, docs)
    uncapped_model = QualityModel.fit(trusted_df, raw_df, copy_share=1.0)
    assert np.array_equal(
        QualityModel.fit(trusted_df, raw_df).log_ratios, uncapped_model.log_ratios
    )


def test_score_is_length_normalized_and_threshold_is_inclusive(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 30)), (2, generate_text(2, 3000))]
    )
    for threshold, expected_kept in [(-0.5, True), (-0.499, False)]:
        rows = assess_quality(
            docs_df, QualityModel(np.full(7, -0.5), threshold)
        ).collect()
        assert [(row.score, row.kept) for row in rows] == [(-0.5, expected_kept)] * 2


def test_model_is_log_ratio_of_smoothed_multinomials(spark):
    raw_df = create_documents_df(spark, [(1, "good"), (2, "bad"), (3, "bad")])
    model = QualityModel.fit(raw_df.filter("doc_id = 1"), raw_df, buckets=101)
    scores = [row.score for row in assess_quality(raw_df, model).collect()]
    assert scores == pytest.approx(np.log(104 / 102 * np.array([2 / 2, 1 / 3, 1 / 3])))


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    raw_df = create_documents_df(spark, [(1, generate_text(1)), (2, "short")])
    filtered_df = filter_by_quality(raw_df, QualityModel.fit(raw_df.limit(0), raw_df))
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    docs = read(medium_dir, "documents", "doc_id", "text")
    labels = dict(read(medium_dir, "labels", "doc_id", "quality"))
    trusted_df = create_documents_df(
        spark,
        [(doc_id, text) for doc_id, text in docs if doc_id % 2 and labels.get(doc_id)],
    )
    scored_df = assess_quality(
        create_documents_df(spark, docs),
        QualityModel.fit(trusted_df, create_documents_df(spark, docs)),
    )
    held_out_rows = scored_df.filter("doc_id % 2 = 0 AND NOT base_failed").collect()
    assert (
        np.mean([row.kept for row in held_out_rows if labels.get(row.doc_id) == 1])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in held_out_rows if labels.get(row.doc_id) == 0])
        <= 0.1
    )
