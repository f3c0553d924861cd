"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
schema, including extra columns. Empty input produces empty output. Stages that run Python UDFs
reduce the Arrow batch size unless it is already configured on the session.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.llm.corpus import read_documents, read_table, tokenizer_file
from shelfmatch.llm.decontamination import Contamination
from shelfmatch.llm.pieces import encode_documents
from shelfmatch.llm.pii import PiiDetector
from shelfmatch.llm.quality import (
    QualityModel,
    filter_by_quality,
    sample_high_quality_documents,
)
from shelfmatch.llm.queries import PIECE_MODEL_FILE
from shelfmatch.llm.simhash import drop_near_duplicates
from shelfmatch.sources.workspace import new_unique_path

# By default an Arrow batch holds up to 64 MB of text, which is copied several times off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those labelled high quality."""
    _set_default_batch_size(spark)
    reference_docs = sample_high_quality_documents(
        read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    )
    return filter_by_quality(docs, QualityModel.fit(reference_docs, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Keep null texts."""
    return Contamination(
        docs, read_table(spark, tables_dir, "benchmark")
    ).without_documents()


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace PII with its entity type. All rows are kept, and null texts stay null."""
    return PiiDetector(docs).redacted()


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` (none for null text) and ``round_trip``."""
    _set_default_batch_size(spark)
    return encode_documents(docs, tokenizer_file(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``tables_dir`` and return the final stage's output.

    Each stage is written as Parquet to ``output/<name>`` and read back by the next. By default
    ``output`` is a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_unique_path(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "output", help="a new folder, which gets one table for each stage"
    )
    args = parser.parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args.tables, args.output)


if __name__ == "__main__":
    main()
