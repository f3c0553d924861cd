import pytest

import corpus_pipeline
from shelfmatch.llm import queries
from shelfmatch.llm.corpus import read_documents, tokenizer_file
from shelfmatch.llm.pieces import decode_documents
from tests.llm import plain
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, to_multiset, read
from tests.llm.test_simhash import expected_clusters


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    encoded = corpus_pipeline.run(spark, corpus, str(tmp_path))
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == read_documents(spark, corpus).dtypes for df in outputs)
    filtered, deduplicated, decontaminated, redacted = (
        df.select("doc_id", "text").collect() for df in outputs
    )

    expected_ids = (
        queries.quality_rules(spark, corpus).filter("kept").select("doc_id").collect()
    )
    assert to_multiset(doc[:1] for doc in filtered) == to_multiset(expected_ids)
    assert {doc.doc_id for doc in deduplicated} == {
        canonical_id for _, _, canonical_id in expected_clusters(filtered)
    }
    assert len(set(deduplicated)) == len(deduplicated)
    report = plain.compute_contamination(
        deduplicated, read(corpus, "benchmark", "item_id", "text")
    )
    assert to_multiset(decontaminated) == to_multiset(
        doc for doc, row in zip(deduplicated, report) if not row[-1]
    )
    assert to_multiset(doc[:1] for doc in redacted) == to_multiset(
        doc[:1] for doc in decontaminated
    )
    assert not any(plain.find_seed_spans(doc.text) for doc in redacted)
    assert {
        doc for doc in decontaminated if not set(doc.text) & set("0123456789@")
    } <= set(redacted)
    assert outputs[-1].filter("n_chars != length(text)").isEmpty()
    decoded = decode_documents(encoded, tokenizer_file(queries.PIECE_MODEL_FILE))
    assert to_multiset(decoded.collect()) == to_multiset(redacted)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_corpus, name, stage
):
    input_df = read_documents(spark, odd_corpus)
    result = stage(spark, input_df, odd_corpus)
    assert result.dtypes == input_df.dtypes
    assert set(result.select(*CONFLICTING_COLUMN_NAMES).collect()) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_cli_writes_one_table_per_stage(spark, empty_corpus, tmp_path):
    corpus_pipeline.main([empty_corpus, str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
