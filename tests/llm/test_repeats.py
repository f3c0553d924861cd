import random

import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.blocks import BLOCK_BYTES
from shelfmatch.llm.repeats import remove_repeats
from shelfmatch.llm.shards import FAN_OUT
from shelfmatch.settings import ROWS_PER_TASK
from tests.llm import plain
from tests.llm.corpora import to_multiset, create_documents_df, generate_text


def test_digests_match_reference(spark, corpus, docs):
    expected = [
        (*row[:4], plain.sha256(row[4]))
        for row in plain.remove_duplicate_substrings(docs, 50)
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, corpus).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("length", "hot_from", "fan_out"),
    [
        (50, 10**6, 99),
        (50, 3, 99),
        (50, 30, 3),
        (2, 10**6, 99),
        (11, 5, 7),
        (90, 10**6, 99),
    ],
)
def test_deduplicates_highly_repetitive_text_across_blocks(
    spark, configure, length, hot_from, fan_out
):
    configure(BLOCK_BYTES, 2000)
    configure(ROWS_PER_TASK, hot_from)
    configure(FAN_OUT, fan_out)
    rng = random.Random(length)
    sources = [
        generate_text(1),
        generate_text(2, lang="xb"),
        "ab" * 200,
        "\0" * 400,
        "abcabd" * 70,
    ]

    def sample_substring():
        start = rng.randrange(250)
        return rng.choice(sources)[start : start + rng.randrange(130)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(6))) for _ in range(250)
    ]
    docs = [(rng.randrange(200), text) for text in texts + texts[:1] * 120]
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            sum(span.end - span.start for span in row.spans),
            len(row.spans),
            bytes(row.kept),
        )
        for row in remove_repeats(create_documents_df(spark, docs), length).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        plain.remove_duplicate_substrings(docs, length)
    )


def test_spans_require_fifty_bytes_and_never_cross_documents(spark):
    text = generate_text(1)[:100]
    docs = [
        (1, text[:50]),
        (2, text[50:]),
        (3, f"({text[:49]})"),
        (4, f"<{text[:50]}>"),
    ]
    docs += [(5, text[25:75]), (6, f"é{text}")]
    rows = (
        remove_repeats(create_documents_df(spark, docs).coalesce(1))
        .filter("size(spans) > 0")
        .collect()
    )
    actual = [(row.doc_id, row.spans, row.text) for row in rows]
    assert actual == [(4, [(1, 51)], "<>"), (6, [(2, 102)], "é")]


def test_handles_runs_where_every_position_is_a_trigger(spark):
    docs = [(1, "a" * 60), (2, "a" * 400_000 + "b" + "a" * 400_000), (3, "c" * 300_000)]
    rows = (
        remove_repeats(create_documents_df(spark, docs).coalesce(1))
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(rows) == to_multiset([docs[0], (2, "b"), docs[2]])
