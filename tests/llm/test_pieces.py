"""Tests for token encoding, decoding and counting, using the sentencepiece library as the reference."""

import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    has_shuffle,
    get_tokenizer_model_path,
    create_docs_from_texts,
    generate_text,
)
from tests.support import frame
from tillhouse.llm import token_counts
from tillhouse.llm.pieces import Decoder, Encoder, decode, encode, round_trip
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import PieceTrie, load_vocabulary


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=get_tokenizer_model_path())


@pytest.fixture(scope="module")
def coders(vocabulary):
    return Encoder(vocabulary), Decoder(vocabulary)


@pytest.fixture(scope="module")
def unigram_file(library, vocabulary, tmp_path_factory) -> str:
    """Path to a unigram model with the same pieces, serialized by hand in the protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece_id: int, score: float) -> bytes:
        type_checks = {6: library.is_byte, 3: library.is_control, 2: library.is_unknown}
        piece_type = next(
            (
                type_code
                for type_code, has_type in type_checks.items()
                if has_type(piece_id)
            ),
            1,
        )
        return encode_field(
            1,
            encode_field(1, library.id_to_piece(piece_id).encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    scores = np.nan_to_num(vocabulary.log_probabilities(), neginf=0)
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(
        b"".join(encode_piece(*entry) for entry in enumerate(scores))
        + byte_fallback
        + keep_spaces
    )
    return str(path)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\nabeth=-é", max_size=80), min_size=1, max_size=8
    )
)
def test_encode_and_decode_match_sentencepiece(coders, library, texts):
    encoder, decoder = coders
    ids = encoder(pa.array(texts))
    assert ids.to_lists().to_pylist() == library.encode(texts)
    assert decoder(ids).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


def test_encoding_repeated_patterns_matches_sentencepiece(coders, library):
    texts = [
        unit * count
        for unit in (" ", "a", "in", "the", "=-")
        for count in (*range(40), 1023, 1024, 1025, 50_000)
    ]
    assert coders[0](pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_round_trip_handles_edge_case_documents(odd_docs, vocabulary, library):
    result = round_trip(odd_docs, vocabulary)
    expected = [
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result.collect()
    ) == Counter((doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected)
    assert not has_shuffle(result)


def test_decode_restores_encoded_texts(spark, vocabulary):
    texts = [generate_text(count, count) for count in range(30)]
    decoded = decode(
        encode(create_docs_from_texts(spark, texts), vocabulary), vocabulary
    )
    assert dict(decoded.collect()) == dict(enumerate(texts))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        [1, *rng.choices([0, 28705, *range(3, 400)], k=count % 9), 2]
        for count in range(300)
    ]
    rows = [*enumerate(id_lists), (300, None), (301, [None, 272]), (302, [-1, 32_000])]
    decoded = dict(
        decode(
            frame(spark, "doc_id bigint, ids array<int>", rows), vocabulary
        ).collect()
    )
    assert decoded == dict(
        enumerate([*library.decode(id_lists), "", "the", library.decode([0, 0])])
    )


def test_token_counts_match_sentencepiece_unigram_tokenizer(spark, unigram_file):
    texts = [generate_text(count, count) for count in range(60)] + [
        "internationalisation international intern in",
        "\n🦜▁x  y",
    ]
    unigram = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    counts_by_id = collect_by_id(
        count_tokens(
            create_docs_from_texts(spark, texts), load_vocabulary(unigram_file)
        )
    )
    assert [counts_by_id[doc_id].n_tokens for doc_id in range(len(texts))] == list(
        map(len, unigram.encode(texts))
    )
    assert counts_by_id[59].log_probability == pytest.approx(
        sum(unigram.get_score(unigram.encode(texts[59])))
    )


def test_edge_case_token_counts_match_reference_viterbi(odd_docs, vocabulary):
    log_probs = vocabulary.log_probabilities().tolist()
    ids = [*vocabulary.byte_ids, *vocabulary.pieces.values()]
    scores = {vocabulary.surfaces[piece_id]: log_probs[piece_id] for piece_id in ids}

    def count_viterbi_tokens(text: str) -> int:
        data = f" {text}".replace("▁", " ").encode()
        paths = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                start
                for start in range(max(end - 16, 0), end)
                if data[start:end] in scores
            )
            paths.append(
                max(
                    (paths[start][0] + scores[data[start:end]], paths[start][1] + 1)
                    for start in starts
                )
            )
        return paths[-1][1]

    result = count_tokens(odd_docs, vocabulary)
    expected = [
        (doc_id, len((text or "").encode()), count_viterbi_tokens(text) if text else 0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(row[:3] for row in result.collect()) == Counter(expected)
    assert not has_shuffle(result)


def test_long_word_code_path_matches_trie_search(vocabulary, monkeypatch):
    texts = [
        "x" * 1024,
        "x" * 1025,
        " the",
        generate_text(2500, 1).replace(" ", ""),
        "🦜é" * 300,
        " " * 2001,
    ]
    words = RaggedArray.of_bytes(pa.array(texts))
    trie = PieceTrie(vocabulary)
    log_probs = np.append(vocabulary.log_probabilities(), -np.inf)
    long_word_result = token_counts._viterbi_batch(words, trie, log_probs)
    monkeypatch.setattr(token_counts, "_LONG_WORD", np.inf)
    np.testing.assert_array_equal(
        long_word_result, token_counts._viterbi_batch(words, trie, log_probs)
    )


def test_megabyte_word_is_counted_in_full(spark, vocabulary):
    counts_by_id = collect_by_id(
        count_tokens(
            create_docs_from_texts(
                spark, ["international" * n for n in (10, 20, 80_000)]
            ),
            vocabulary,
        )
    )
    assert counts_by_id[2].n_tokens == counts_by_id[0].n_tokens + 7999 * (
        counts_by_id[1].n_tokens - counts_by_id[0].n_tokens
    )


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert (
        count_tokens(no_docs, vocabulary).isEmpty()
        and decode(encode(no_docs, vocabulary), vocabulary).isEmpty()
    )


def test_bpe_encoder_rejects_unigram_vocabulary(unigram_file):
    with pytest.raises(ValueError, match="byte-pair"):
        Encoder(load_vocabulary(unigram_file))
