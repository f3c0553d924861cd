import pytest
from pyspark.sql.functions import array, lit, struct
from tokenizers import Tokenizer

from shelfmatch.llm import queries
from shelfmatch.llm.corpus import tokenizer_file
from shelfmatch.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.llm.corpora import to_multiset, create_documents_df, make_edge_case_documents


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def token_spans():
    """Return a function giving token character offsets from Hugging Face, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def allocate_tokens(spans, sections, rule):
    counts = [[0, 0] for _ in sections]
    for start, end in spans:
        overlaps = [
            (i, min(end, section_end) - max(start, section_start))
            for i, (section_start, section_end) in enumerate(sections)
        ]
        if candidates := [(i, overlap) for i, overlap in overlaps if overlap > 0]:
            largest = max(candidates, key=lambda pair: pair[1])
            section_index, overlap = {
                "first": candidates[0],
                "last": candidates[-1],
                "largest": largest,
            }[rule]
            counts[section_index][0] += 1
            counts[section_index][1] += overlap < end - start
    return tuple((*section, *count) for section, count in zip(sections, counts))


def summary(row):
    assert row.n_tokens == row.n_unassigned + sum(
        section.n_tokens for section in row.sections
    )
    return row.doc_id, row.n_tokens, tuple(section[1:] for section in row.sections)


def test_per_line_counts_match_full_text_tokenization(spark, corpus, docs, token_spans):
    def expected_summary(doc_id, text):
        line_ends = sorted(
            {
                i + 1
                for i, char in enumerate(text or "")
                if char == "\n" or i + 1 == len(text)
            }
        )
        spans = token_spans(text)
        return (
            doc_id,
            len(spans),
            allocate_tokens(spans, list(zip([0, *line_ends], line_ends)), "largest"),
        )

    rows = queries.token_counts(spark, corpus).collect()
    assert to_multiset(map(summary, rows)) == to_multiset(
        expected_summary(*doc) for doc in docs
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(
    spark, ranks, token_spans, rule
):
    layout = [
        (1, 1),
        (0, 0),
        (0, 1),
        (0, 3),
        (2, 1),
        (0, 8),
        (None, -4),
        (0, 2),
        (0, 3),
        (1, 99),
    ]
    sections = array(
        *[struct(lit("s"), lit(gap).cast("int"), lit(size)) for gap, size in layout]
    )

    def expected_summary(doc_id, text):
        ranges, end, length = [], 0, len(text or "")
        for gap, size in layout:
            start = end + (gap or 0)
            end = start + max(size, 0)
            ranges.append((min(start, length), min(end, length)))
        return (
            doc_id,
            len(token_spans(text)),
            allocate_tokens(token_spans(text), ranges, rule),
        )

    counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_documents()),
        ranks,
        sections=sections,
        rule=rule,
    )
    assert to_multiset(map(summary, counts_df.collect())) == to_multiset(
        expected_summary(*doc) for doc in make_edge_case_documents()
    )


def test_token_spanning_fields_is_attributed_to_one_field(spark, ranks):
    schema = "doc_id long, a string, b string, c string"
    posts_df = spark.createDataFrame([(1, "hel", None, "lo")], schema)
    for rule, expected_counts in [
        ("first", [1, 0, 0]),
        ("last", [0, 0, 1]),
        ("largest", [1, 0, 0]),
    ]:
        row = count_tokens(
            posts_df, ranks, *concat_fields("abc", ""), rule=rule
        ).first()
        assert [(section.name, section.n_tokens) for section in row.sections] == list(
            zip("abc", expected_counts)
        )
    assert count_tokens(posts_df, ranks, *concat_fields("ac")).first().n_unassigned == 1


def test_counts_tokens_in_very_long_whitespace_run(spark, ranks):
    row = count_tokens(
        create_documents_df(spark, [(1, " " * 1_100_000 + "a")]), ranks
    ).first()
    assert row.n_tokens == 1_100_000


def test_rejects_unknown_attribution_rule(spark, ranks):
    with pytest.raises(ValueError, match="rule"):
        count_tokens(create_documents_df(spark, []), ranks, rule="middle")
