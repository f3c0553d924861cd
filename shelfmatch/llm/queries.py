"""Queries that run each operator on a full corpus directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text). Every query returns one row
per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfmatch.llm.corpus import (
    is_held_out,
    read_documents,
    read_table,
    tokenizer_file,
)
from shelfmatch.llm.decontamination import Contamination
from shelfmatch.llm.language import fit_dictionaries, identify_language
from shelfmatch.llm.language_model import score_documents
from shelfmatch.llm.pieces import encode_documents
from shelfmatch.llm.pii import SEED_KINDS, PiiDetector
from shelfmatch.llm.quality import (
    QualityModel,
    assess_quality,
    sample_high_quality_documents,
)
from shelfmatch.llm.repeats import remove_repeats
from shelfmatch.llm.simhash import near_duplicate_groups
from shelfmatch.llm.token_counts import count_tokens
from shelfmatch.llm.toxicity import learn_lexicon, score_toxicity

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.3

NGRAM_ORDER = 3


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics, scores and filter flags, trusting texts labelled high quality."""
    docs = read_documents(spark, sf_dir)
    trusted_docs = sample_high_quality_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return assess_quality(docs, QualityModel.fit(trusted_docs, docs))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on 75% of the documents.

    ``lang_pred`` is the nearest language even if the prediction is ``rejected`` because its
    margin, returned as ``score``, is too small.
    """
    docs = read_documents(spark, sf_dir)
    held_out = is_held_out(4)
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("margin").alias("score"),
        "rejected",
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from 75% of the labels."""
    docs = read_documents(spark, sf_dir)
    held_out = is_held_out(4)
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens, in total and per line."""
    return count_tokens(read_documents(spark, sf_dir), tokenizer_file(RANKS_FILE))


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip decoding check."""
    encoded = encode_documents(
        read_documents(spark, sf_dir), tokenizer_file(PIECE_MODEL_FILE)
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document.

    Returns removal counts and a SHA-256 digest of the remaining bytes.
    """
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s.start
    )
    return remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in 13-grams shared with benchmark items, and summarize the matched items."""
    contamination = Contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.report().select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(read_documents(spark, sf_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the documents."""
    return score_documents(
        read_documents(spark, sf_dir), ~is_held_out(7), NGRAM_ORDER
    ).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seed spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s.kind, s.start, s["end"])
        )
        return array_join(formatted, ",")

    detector = PiiDetector(read_documents(spark, sf_dir))
    return detector.spans().select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ],
        sha2(serialize_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
