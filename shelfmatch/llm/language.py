"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample passages. A text is compressed with every
dictionary and assigned the language with the smallest output, unless the runner-up is too close.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from shelfmatch.llm import batches
from shelfmatch.llm.corpus import text_or_empty
from shelfmatch.sources.local import create_local_df
from shelfmatch.sources.workspace import materialize

UNDETERMINED = "und"

# Limit on the combined dictionary size in characters, since every task holds all dictionaries.
_MAX_SAMPLE_CHARS = 32 << 20

# Texts are compressed in frames of this size. In a single long frame, the start of the text
# would act as its own dictionary and mask the differences between languages.
_FRAME_BYTES = 2048

# Lower levels use greedy matching, which makes the compressed sizes too noisy to compare.
_COMPRESSION_LEVEL = 6

# Frames that barely shrink are stored uncompressed. Padding makes every frame compressible.
_FRAME_PADDING = b" " + bytes(48)


def fit_dictionaries(
    docs: DataFrame, passages: int = 512, passage_chars: int = 256
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from one passage per sampled ``text``.

    Each language's sample is its ``passages`` distinct texts with the smallest hashes, so
    duplicates count once. Texts without letters are ignored. Languages are returned in
    descending order of frequency.
    """
    labelled = (
        docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
        .filter(col("lang").isNotNull() & _has_letter(col("text")))
        .withColumn("lot", xxhash64("text"))
    )
    text_hashes = materialize(labelled.select("lang", "lot").distinct())
    max_languages = _MAX_SAMPLE_CHARS // (passages * passage_chars)
    langs_by_frequency = (
        text_hashes.groupBy("lang").count().orderBy(desc("count"), "lang")
    )
    lang_counts = langs_by_frequency.take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError("there are too many languages for so many passages of each")

    # Prefilter by hash so the task that ranks a language gets only about twice the texts it needs.
    is_candidate = col("lot") / 2.0**64 + 0.5 <= (2 * passages + 20) / col("count")
    lang_counts_df = create_local_df(
        docs.sparkSession, lang_counts, "lang string, count long"
    )
    sample_keys = (
        text_hashes.join(broadcast(lang_counts_df), "lang")
        .filter(is_candidate)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("place") <= passages)
    )
    max_offset = greatest(length("text") - passage_chars, lit(0))
    passage = substring(
        "text", (pmod("lot", max_offset + 1) + 1).cast("int"), passage_chars
    )
    sample = labelled.join(broadcast(sample_keys), ["lang", "lot"]).select(
        "lang", "place", passage
    )
    passages_by_lang = {lang: [] for lang, _ in lang_counts}
    for lang, _, text in sorted(sample.distinct().collect()):
        passages_by_lang[lang].append(text)
    return {
        lang: b" ".join(_to_lowercase_bytes(pa.array(texts)))
        for lang, texts in passages_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each ``doc_id`` using only its full text, without a shuffle.

    ``nearest`` is the language that compresses best, with ties broken by dictionary order.
    ``margin`` is the fraction of bytes (0 to 1) saved over the runner-up, which may be the
    no-dictionary baseline. Below ``min_margin`` the text is ``rejected`` and ``language`` is
    ``und`` instead of ``nearest``. Null texts and texts without letters get ``und`` in both
    columns and a margin of 0, as does every text if ``dictionaries`` is empty.
    """
    langs = list(dictionaries) or [UNDETERMINED]
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries.get(lang) for lang in langs]
    )

    def make_kernel():
        compressors = [
            _make_compressor(content) for content in [*broadcast_dicts.value, None]
        ]

        def classify(texts: pa.Array) -> pa.Array:
            framed = [_split_frames(text) for text in _to_lowercase_bytes(texts)]
            sizes = np.array(
                [
                    [sum(map(len, map(c.compress, frames))) for frames in framed]
                    for c in compressors
                ]
            )
            nearest = sizes[:-1].argmin(axis=0)
            text_indices = np.arange(len(texts))
            best_size = sizes[nearest, text_indices]
            sizes[nearest, text_indices] = sizes.max()
            runner_up_size = sizes.min(axis=0)
            return batches.struct_array(
                nearest=pa.array(langs).take(nearest),
                margin=np.maximum(runner_up_size - best_size, 0)
                / np.maximum(runner_up_size, 1),
            )

        return classify

    classify_udf = batches.make_text_udf(make_kernel, "nearest string, margin double")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    predictions = texts.select(
        "doc_id",
        _has_letter(texts.text).alias("readable"),
        classify_udf(texts.text).alias("best"),
    )
    nearest = when(predictions.readable, predictions.best.nearest).otherwise(
        UNDETERMINED
    )
    margin = when(predictions.readable, predictions.best.margin).otherwise(0.0)
    is_rejected = ~predictions.readable | (margin < min_margin)
    return predictions.select(
        "doc_id",
        when(is_rejected, UNDETERMINED).otherwise(nearest).alias("language"),
        nearest.alias("nearest"),
        margin.alias("margin"),
        is_rejected.alias("rejected"),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast("binary").to_pylist()


def _split_frames(text: bytes) -> list[bytes]:
    starts = range(0, len(text), _FRAME_BYTES)
    return [
        b" " + text[start : start + _FRAME_BYTES] + _FRAME_PADDING for start in starts
    ]


def _make_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary, write_dict_id=False)
