import duckdb
import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.decontamination import Contamination
from shelfmatch.llm.sql import DECONTAMINATION_SQL
from shelfmatch.settings import BROADCAST_BYTES
from tests.llm import plain
from tests.llm.corpora import (
    BENCHMARK,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read,
)


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_report_matches_reference_implementation(spark, corpus, docs):
    expected = plain.compute_contamination(
        docs, read(corpus, "benchmark", "item_id", "text")
    )
    assert to_multiset(queries.decontamination(spark, corpus).collect()) == to_multiset(
        expected
    )


def test_report_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    expected = connection.sql(DECONTAMINATION_SQL).fetchall()
    assert to_multiset(queries.decontamination(spark, corpus).collect()) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "limit", [0, 2000], ids=["nothing fits", "only the hashes fit"]
)
def test_report_is_unchanged_above_broadcast_threshold(
    spark, odd_corpus, configure, limit
):
    configure(BROADCAST_BYTES, limit)
    expected = plain.compute_contamination(make_edge_case_documents(), BENCHMARK)
    assert to_multiset(
        queries.decontamination(spark, odd_corpus).collect()
    ) == to_multiset(expected)


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    docs = [
        (1, f"Secret {generate_text(1, 19)}"),
        (2, f"secret {generate_text(1, 20)}"),
        (3, None),
        (3, None),
    ]
    result = Contamination(
        create_documents_df(spark, docs), items(spark, "SECRET")
    ).without_documents()
    assert to_multiset(result.collect()) == to_multiset(docs[1:])


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = [
        (1, "-- Keep É: What IS it? Keep, too. what is it"),
        (2, "what, is. it"),
        (3, None),
    ]
    result = Contamination(
        create_documents_df(spark, docs), items(spark, "what is it")
    ).without_spans()
    assert to_multiset(result.collect()) == to_multiset(
        [(1, "-- Keep É: Keep, too. "), (2, ""), (3, None)]
    )


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, odd_corpus, plans):
    queries.decontamination(spark, odd_corpus).checkpoint()
    assert "BroadcastHashJoin" in plans() and not any(
        w in plans() for w in ("Python", "Arrow")
    )
