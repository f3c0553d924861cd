from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmatch.llm import queries
from shelfmatch.llm.blocks import BLOCK_BYTES
from shelfmatch.llm.language_model import Smoothing, score_documents
from shelfmatch.llm.shards import FAN_OUT
from tests.llm import plain
from tests.llm.corpora import create_documents_df, make_edge_case_documents, write

COUNT_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens"


def assert_close(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=str) for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_scores_match_reference_implementation(spark, corpus, docs):
    rows = queries.lm_scoring(spark, corpus).select(
        *COUNT_COLUMNS, "base_score", "score", "held_out"
    )
    rows = rows.collect()
    docs_with_train_flag = [(n, text, not plain.held_out(n, 7)) for n, text in docs]
    assert_close(
        [row[:6] for row in rows],
        plain.language_model_scores(docs_with_train_flag, 3, Smoothing()),
    )
    assert all(row.held_out == plain.held_out(row.doc_id, 7) for row in rows)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 999), (3, 6), (4, 999)])
def test_scores_match_reference_across_ngram_orders_and_blocks(
    spark, configure, order, fan_out
):
    configure(FAN_OUT, fan_out)
    configure(BLOCK_BYTES, 1500)
    docs = make_edge_case_documents()
    smoothing = Smoothing(0.5, 0.3)
    scored = score_documents(
        create_documents_df(spark, docs), col("doc_id") % 3 != 0, order, smoothing
    )
    docs_with_train_flag = [(n, text, n is not None and n % 3 != 0) for n, text in docs]
    expected = plain.language_model_scores(docs_with_train_flag, order, smoothing)
    assert_close(
        scored.select(*COUNT_COLUMNS, "unigram_score", "score").collect(), expected
    )


def test_word_order_affects_score(spark):
    docs = [(0, "the cat sat on the mat")] * 50 + [
        (1, "the cat sat"),
        (2, "sat cat the"),
    ]
    scored = score_documents(
        create_documents_df(spark, docs), col("doc_id") == 0
    ).filter("doc_id > 0")
    ordered, shuffled = scored.orderBy("doc_id").collect()
    assert ordered.unigram_score == pytest.approx(shuffled.unigram_score)
    assert (
        ordered.score > shuffled.score + 1 and ordered.perplexity < shuffled.perplexity
    )


def test_query_uses_trigram_model(spark, tmp_path):
    held_out_ids = [n for n in range(100) if plain.held_out(n, 7)][:2]
    # Both texts have the same bigrams.
    train_text = "a x b x c x d"
    swapped_text = "a x c x b x d"
    docs = [(n, train_text) for n in range(100) if not plain.held_out(n, 7)]
    corpus_dir = write(
        tmp_path, [*docs, *zip(held_out_ids, (train_text, swapped_text))], []
    )
    first, second = (
        queries.lm_scoring(spark, corpus_dir)
        .filter("held_out")
        .orderBy("doc_id")
        .collect()
    )
    assert first.score > second.score + 0.1


def test_score_is_zero_without_training_data(spark):
    row = score_documents(create_documents_df(spark, [(1, "a b")]), lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    held_out = queries.lm_scoring(spark, medium_dir).filter("held_out")
    assert held_out.select(F.sum("score") > F.sum("base_score")).first()[0]


def test_ngram_shuffle_files_are_deleted_before_scoring(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    docs = spark.range(50).selectExpr("id AS doc_id", "concat('a b c ', id) AS text")
    files_before = list_shuffle_files()
    scored = score_documents(docs, lit(True), order=3)
    assert list_shuffle_files() <= files_before
    assert [row.n_known for row in scored.collect()] == [5] * 50
