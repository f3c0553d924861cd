"""All addresses, numbers, identifiers and credentials in these tests are synthetic."""

import random

from shelfmatch.llm import queries
from shelfmatch.llm.pii import DISCOVERED_KIND, SEED_KINDS, BootstrapConfig, PiiDetector
from tests.llm import plain
from tests.llm.corpora import to_multiset, create_documents_df


def expected_seed_row(doc_id, text):
    spans = plain.find_seed_spans(text)
    counts = [sum(span[0] == kind for span in spans) for kind in SEED_KINDS]
    return (
        doc_id,
        *counts,
        plain.sha256(",".join(":".join(map(str, span)) for span in spans)),
    )


def redacted(spark, texts, **config_overrides):
    detector = PiiDetector(
        create_documents_df(spark, list(enumerate(texts))),
        BootstrapConfig(**config_overrides),
    )
    return [row.text for row in detector.redacted().orderBy("doc_id").collect()]


def test_seed_spans_match_reference_and_are_preserved_in_output(spark, corpus, docs):
    rows = queries.pii(spark, corpus).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        expected_seed_row(*doc) for doc in docs
    )
    for row in rows:
        seed_spans = [
            span
            for span in row.spans.split(",")
            if not span.startswith(DISCOVERED_KIND)
        ]
        assert plain.sha256(",".join(seed_spans)) == row.base_sha256


def test_handles_adjacent_and_overlapping_seed_spans(spark, as_if_large):
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "0000255",
        "256",
        "+1 202 555 0143",
        "😀",
        "é",
        "@",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+378282246310005",
        *" .-+(0x\n",
    ]
    rng = random.Random(3)
    docs = [(doc_id, "".join(rng.choices(parts, k=12))) for doc_id in range(600)]
    for row in PiiDetector(create_documents_df(spark, docs)).spans().collect():
        seed_spans = [tuple(span) for span in row.spans if span.kind != DISCOVERED_KIND]
        assert seed_spans == plain.find_seed_spans(docs[row.doc_id][1])
        for _, start, end in set(map(tuple, row.spans)) - set(seed_spans):
            assert all(
                end <= seed_start or seed_end <= start
                for _, seed_start, seed_end in seed_spans
            )


def test_trusted_patterns_discover_identifiers_iteratively(spark):
    seed_texts = [f"Reach me: user{n}@example.org" for n in range(30)]
    first_iteration_texts = [
        f"reach me: AB-{n}0417; account AB-{n}0417" for n in range(9)
    ]
    unseen_texts = [
        "My account ZX99812 is closed",
        "Order QQ77123 came",
        "reach me: 2024-05-17",
    ]
    order_texts = [f"order QQ1000{n}" for n in range(20)] + [
        f"order a{n}@example.org" for n in range(4)
    ]
    texts = unseen_texts + first_iteration_texts + seed_texts + order_texts
    actual = redacted(spark, texts)
    assert actual[:3] == ["My account [IDENTIFIER] is closed", *unseen_texts[1:]]
    assert actual[3] == "reach me: [IDENTIFIER]; account [IDENTIFIER]"
    assert redacted(spark, texts, iterations=1)[:4] == [*unseen_texts, actual[3]]


def test_labelled_credentials_are_redacted_across_documents_and_induce_patterns(spark):
    cases = {
        'DB_PASSWORD=fake1234 {"token": "fake-77a"}': (
            'DB_PASSWORD=[IDENTIFIER] {"token": "[IDENTIFIER]"}'
        ),
        "I typed fake1234 twice": "I typed [IDENTIFIER] twice",
        "Bearer unseen42": "Bearer [IDENTIFIER]",
    }
    clean_texts = [
        "a token QX-7500",
        "subtoken: QX-7501",
        "secret: 2024-05-17",
        "password: forgotten",
    ]
    support_texts = [
        f"api_key = 'fake00{n}', sent as Bearer fake00{n}" for n in range(9)
    ]
    texts = [*cases, *clean_texts, *support_texts]
    assert redacted(spark, texts)[: -len(support_texts)] == [
        *cases.values(),
        *clean_texts,
    ]
    assert redacted(spark, texts, labels=(), iterations=1) == texts


def test_duplicates_do_not_increase_pattern_support(spark):
    assert (
        redacted(spark, ["mail AB-10417"] + ["mail a@example.org"] * 50)[0]
        == "mail AB-10417"
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.org, 10.0.0.1 😀": "😀 [EMAIL], [IP] 😀",
        "+378282246310005!": "[PHONE]!",
        "x 1.2.3.4@b.org y": "x [EMAIL] y",
        "version 2.0 of 1999": "version 2.0 of 1999",
        None: None,
    }
    assert redacted(spark, cases) == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["7" * 300_000, "a" * 300_000 + "@", "1 " * 150_000, "a-" * 150_000 + " 1"]
    texts = [*runs, "a@" + "b." * 100_000 + "c", "a@b.org, " * 30_000]
    assert redacted(spark, texts) == [*runs, "[EMAIL]", "[EMAIL], " * 30_000]


def test_query_plans_contain_no_python_udfs(spark, odd_corpus, plans):
    queries.pii(spark, odd_corpus).checkpoint()
    assert not any(keyword in plans() for keyword in ("Python", "Arrow"))
