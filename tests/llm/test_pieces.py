import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfmatch.llm import queries
from shelfmatch.llm.corpus import tokenizer_file
from shelfmatch.llm.pieces import (
    Encoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import to_multiset, create_documents_df, make_edge_case_documents

# Synthetic unigram model, with log-probabilities chosen so that their sums never tie.
PIECE_SCORES = {
    "a": -1.1,
    "b": -1.53,
    "c": -2.007,
    "ab": -2.4001,
    "bc": -2.90002,
    "abca": -5.300003,
}


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def encoder(library):
    return Encoder(Vocabulary.of(library))


def test_ids_match_sentencepiece_and_round_trip(spark, corpus, docs, model, library):
    encoded_df = queries.sentencepiece_ids(spark, corpus)
    expected = [
        (doc_id, tuple(library.encode(text or "")), "▁" not in (text or ""))
        for doc_id, text in docs
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.round_trip) for row in encoded_df.collect()
    ) == to_multiset(expected)
    decoded_rows = decode_documents(encoded_df, model).collect()
    assert to_multiset(decoded_rows) == to_multiset(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in docs
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("  \n-=*.aent0é日") | st.integers(0, 70).map(" ".__mul__)
    )
)
def test_encoder_matches_sentencepiece_on_arbitrary_text(library, encoder, parts):
    texts = [*parts, "".join(parts)]
    assert encoder.encode(
        list(map(library.normalize, texts))
    ).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.text("abc", max_size=10))
def test_unigram_encoder_selects_most_likely_segmentation(text):
    def best_score(suffix):
        prefixes = [piece for piece in PIECE_SCORES if suffix.startswith(piece)]
        return max(
            (
                PIECE_SCORES[piece] + best_score(suffix[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(PIECE_SCORES.items())
    }
    [ids] = Encoder(Vocabulary(pieces, unknown_id=99)).encode([text]).to_pylist()
    segmentation = [list(PIECE_SCORES)[piece_id] for piece_id in ids]
    assert "".join(segmentation) == text
    assert sum(map(PIECE_SCORES.get, segmentation)) == pytest.approx(best_score(text))


def test_unigram_ids_match_sentencepiece(spark, library, tmp_path):
    def encode_proto_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    # Build a model file from the supplied pieces, with synthetic log-probabilities and no byte fallback.
    pieces = [
        serialize_piece(library.id_to_piece(piece_id), -math.log(piece_id + 0.3), 1)
        for piece_id in range(259, 32000)
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(b"".join([serialize_piece("<unk>", 0, 2), *pieces]))
    unigram = SentencePieceProcessor(model_file=str(model_path))

    docs = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if text and len(text) < 2000
    ]
    rows = encode_documents(create_documents_df(spark, docs), str(model_path)).collect()
    assert [row.ids for row in rows] == [unigram.encode(text) for _, text in docs]


def test_merges_consecutive_unknown_characters_without_byte_fallback():
    encoder = Encoder(Vocabulary({"a": (1, -0.5)}, unknown_id=0))
    assert encoder.encode(["a??a?", "", "?a"]).to_pylist() == [[1, 0, 1, 0], [], [0, 1]]


def test_decodes_special_and_invalid_ids(spark, model, library):
    id_lists = [
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [259, 272],
        [229],
        [],
        None,
        [272, None, -1, 10**9],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    expected = [*map(library.decode, id_lists[:6]), "", library.decode([272, 0, 0, 0])]
    assert [
        row.text for row in decode_documents(encoded_df, model).collect()
    ] == expected
