import struct
from itertools import product
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salescast.llm.pieces import viterbi
from salescast.llm.pieces.coding import PieceCoder, decode_pieces, encode_pieces
from salescast.llm.queries import sentence_pieces
from salescast.sources.workspace import create_local_df
from tests.llm.support import documents, documents_from_texts, stored
from tests.support import to_sorted_tuples

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def coder():
    return PieceCoder.load()


@pytest.fixture(scope="module")
def package(coder):
    return SentencePieceProcessor(model_proto=coder.model_file)


def make_random_model(model_type: int, seed: int) -> bytes:
    """Serialize a SentencePiece model with randomly scored a/b pieces and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        scalar_fields = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_field(1, encode_field(1, text.encode()) + scalar_fields)

    rng = Random(seed)
    ngrams = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab", repeat=size)
    ]
    vocabulary = [
        "▁",
        "a",
        "b",
        *rng.sample(ngrams[2:] + ["▁" + ngram for ngram in ngrams], 35),
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, -rng.uniform(1, 9)) for text in vocabulary),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" \n\tetaoin-=*.▁é中1", max_size=80), min_size=1, max_size=8
    )
)
def test_encoding_and_decoding_match_sentencepiece(coder, package, texts):
    ids = coder.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts)
    assert coder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_sentencepiece_on_random_models(seed):
    rng = Random(seed)
    texts = [
        "".join(rng.choices("aaabbb  xy", k=rng.randrange(30))) for _ in range(300)
    ]
    bpe_model = make_random_model(BPE, seed)
    unigram_model = make_random_model(UNIGRAM, seed)
    expected = SentencePieceProcessor(model_proto=bpe_model).encode(texts)
    assert PieceCoder(bpe_model).encode(pa.array(texts)).to_pylist() == expected

    # Viterbi paths that permute the same pieces have equal scores, so ignore piece order.
    expected = SentencePieceProcessor(model_proto=unigram_model).encode(texts)
    actual = PieceCoder(unigram_model).encode(pa.array(texts)).to_pylist()
    assert list(map(sorted, actual)) == list(map(sorted, expected))


@pytest.mark.parametrize("alphabet", [" ", "-", "a", "acgt", "etaoin"])
def test_long_run_without_word_boundary_needs_few_vocabulary_lookups(
    coder, package, monkeypatch, alphabet
):
    lookup_spy = Mock(wraps=coder.vocabulary.step_scores)
    monkeypatch.setattr(coder.vocabulary, "step_scores", lookup_spy)
    text = f"Before {''.join(Random(0).choices(alphabet, k=40_001))} and after."
    assert coder.encode(pa.array([text])).to_pylist() == [package.encode(text)]
    assert lookup_spy.call_count < 20


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_per_word_encoding_matches_batched_encoding(monkeypatch, kind):
    rng = Random(kind)
    coder = PieceCoder(make_random_model(kind, 0))
    texts = [
        "".join(rng.choices("aaaaabbbbb x", k=rng.randrange(60))) for _ in range(40)
    ]
    batched_ids = coder.encode(pa.array(texts))
    for name, value in {
        "_LONG_WORD": 0,
        "_LONERS": 10_000,
        "_CHARACTERS_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(viterbi, name, value)
    assert coder.encode(pa.array(texts)) == batched_ids


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCoder(make_random_model(WORD, 0))


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, medium, package):
    table = stored(medium).sort_by("doc_id")
    expected = zip(
        table["doc_id"].to_pylist(), package.encode(table["text"].to_pylist())
    )
    actual = to_sorted_tuples(sentence_pieces(spark, medium))
    assert actual == [(doc_id, ids, len(ids), True) for doc_id, ids in expected]


def test_handles_edge_case_rows_and_column_name_collisions(spark, coder, package):
    texts = [
        None,
        "",
        " ",
        "\x00🙂<s>",
        "same",
        "same",
        "long text " * 100_000,
        "=" * 3000,
        "a▁b",
    ]
    docs = documents_from_texts(spark, texts).withColumns(
        {"n_pieces": F.lit("own"), "decoded": F.lit(0)}
    )
    round_trip_df = decode_pieces(encode_pieces(docs, coder, verify=True), coder)
    assert to_sorted_tuples(
        round_trip_df.select("doc_id", "piece_ids", "decoded", "round_trip")
    ) == [
        (
            doc_id,
            package.encode(text or ""),
            (text or "").replace("▁", " "),
            text != "a▁b",
        )
        for doc_id, text in enumerate(texts)
    ]


def test_decoding_handles_null_control_and_invalid_ids(spark, coder, package):
    truncated_utf8_ids = [package.piece_to_id("<0xC3>")]
    id_sequences = [
        None,
        [1, *package.encode("Hi"), 2],
        [None],
        [-1],
        [10**6],
        truncated_utf8_ids,
    ]
    ids_df = create_local_df(
        spark, enumerate(id_sequences), "no int, piece_ids array<int>"
    )
    decoded = [row[-1] for row in to_sorted_tuples(decode_pieces(ids_df, coder))]
    assert decoded == ["", "Hi", *[package.decode([0])] * 3, "�"]


def test_empty_input_returns_empty_result(spark, coder):
    assert encode_pieces(documents(spark, []), coder).collect() == []
