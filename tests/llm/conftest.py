"""Shared fixtures for test corpus directories."""

import os

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    return corpora.write(
        corpus_dir, corpora.make_edge_case_documents(), corpora.BENCHMARK
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(params=["odd_corpus", "empty_corpus", "small_dir"])
def corpus(request):
    """Parametrize a test over the edge-case, empty and smallest supplied corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(corpus):
    """Return the ``(doc_id, text)`` tuples of the current corpus."""
    return corpora.read(corpus, "documents", "doc_id", "text")


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Provide a function that returns the physical plans of all DataFrames checkpointed so far."""
    dataframe_cls = type(spark.range(0))
    captured_plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        captured_plans.append(capsys.readouterr().out)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return lambda: "\n".join(captured_plans)
