"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "xa": "ba de fi go lu ma ne pi ro su".split(),
    "xb": "ärk öst ünd sch witz kräh zwö ßen".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row words score kept spans key start hash root id_hash text_hash count block".split()


def generate_text(seed, num_words=80, lang="xa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents():
    """Build ``(doc_id, text)`` rows with nulls, duplicates, ties, and unusual or very long text."""
    shared = generate_text("shared", 60)
    return [
        *[
            (100 + n, generate_text(n, lang=sorted(SYLLABLES)[n % 2]))
            for n in range(40)
        ],
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (
            6,
            "ÄÖ İstanbul ΣΑΣ 😀😀 日本語 のテキスト x \x00 \x1c\x85 á ▁ <|endoftext|>",
        ),
        (7, f"{generate_text('a')}\n{shared}\n\n{shared}\n \n \n"),
        (7, f"{generate_text('a')}\n{shared}\n\n{shared}\n \n \n"),
        (7, f"{shared} under a repeated id"),
        (None, f"no id {shared}"),
        (None, None),
        (
            -8,
            f"{shared.upper()} 😀 mail kim@example.org or +1 (202) 555-0143 from 192.0.2.7",
        ),
        (2**62, generate_text("long", 30_000)),
        (9, "x" * 5000),
        (10, "x" * 5000 + "1" * 3000),
        (11, "again and " * 300),
        (12, "12345 !!! ---"),
    ]


BENCHMARK = [
    (10, generate_text("shared", 60)),
    (9, generate_text("shared", 20)),
    (9, "two, words!"),
    (3, None),
    (4, "?!"),
    (None, "one"),
]


def create_documents_df(spark, docs):
    return spark.createDataFrame(docs, "doc_id long, text string")


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def read(corpus_dir, table_name, *columns):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write(corpus_dir, docs, benchmark):
    """Write the three corpus tables, with extra document columns to test for name collisions."""
    ids = pa.array([doc_id for doc_id, _ in docs], pa.int64())
    texts = [text for _, text in docs]
    langs = [sorted(SYLLABLES)[n % 2] if n < 40 else None for n in range(len(docs))]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs, pa.string()),
            "source": pa.nulls(len(docs), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
            **{
                name: pa.array([name] * len(docs), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array([1 if lang else None for lang in langs], pa.int32()),
            "toxic": pa.array(
                [(0, 0, 1, None)[n % 4] for n in range(len(docs))], pa.int32()
            ),
        },
        "benchmark": {
            "item_id": pa.array([item_id for item_id, _ in benchmark], pa.int64()),
            "text": pa.array([text for _, text in benchmark], pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
