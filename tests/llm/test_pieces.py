import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from candlemill.llm.pieces import decode_pieces, encode_pieces, parse_piece_model
from candlemill.llm.queries import token_round_trip
from candlemill.llm.viterbi import Lattice, MergeLattice
from tests.llm.support import (
    collect_by_id,
    create_text_df,
    get_physical_plan,
    generate_text,
)
from tests.support.spark import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and more" + " " * 37,
    "tabs\tand\r\nline\n\nends\x00",
    "<s> </s> <unk> <0x41>",
    "日本語のテキスト 🦜🦜 𝔘𝔫𝔦𝔠𝔬𝔡𝔢 é",
    "1234567890.5",
    "a" * 1001,
    generate_text(1, 500).replace(" ", ""),
]


def encode_with_sentencepiece(model, texts):
    return SentencePieceProcessor(model_proto=model.file).encode(
        [text or "" for text in texts]
    )


def variant(model, mutate_proto):
    proto = ModelProto.FromString(model.file)
    mutate_proto(proto)
    return parse_piece_model(proto.SerializeToString())


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, corpus, corpus_texts, piece_model
):
    result = token_round_trip(spark, corpus)
    assert "Exchange" not in get_physical_plan(result)
    rows = sorted(result.collect())
    assert [row.token_ids for row in rows] == encode_with_sentencepiece(
        piece_model, corpus_texts
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_edge_case_encoding_matches_sentencepiece_and_round_trips(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, "a▁mark"]
    encoded = encode_pieces(create_text_df(spark, texts), piece_model, verify=True)
    result = decode_pieces(encoded, piece_model)
    assert collect_by_id(result, "round_trip") == [True] * len(EDGE_CASE_TEXTS) + [
        False
    ]
    assert collect_by_id(result, "token_ids") == encode_with_sentencepiece(
        piece_model, texts
    )
    assert collect_by_id(result, "decoded") == ["", *EDGE_CASE_TEXTS[1:], "a mark"]


def test_unigram_model_without_byte_fallback_matches_sentencepiece(spark, piece_model):
    def convert_to_unigram(proto):
        # Use synthetic integer scores so that sums and ties are exact.
        rng = random.Random(1)
        proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        proto.normalizer_spec.remove_extra_whitespaces = True
        del proto.pieces[3:259]
        for piece in proto.pieces[3:]:
            piece.score = -rng.randint(1, 12)

    model = variant(piece_model, convert_to_unigram)
    texts = [*EDGE_CASE_TEXTS, generate_text(2), generate_text(3, lang="bb")]
    result = decode_pieces(encode_pieces(create_text_df(spark, texts), model), model)
    expected = encode_with_sentencepiece(model, texts)
    assert collect_by_id(result, "token_ids") == expected
    decode = SentencePieceProcessor(model_proto=model.file).decode
    assert collect_by_id(result, "decoded") == [
        decode(ids) if ids else "" for ids in expected
    ]


def test_decodes_edge_case_ids_without_error(spark, piece_model):
    word_id = piece_model.ids[" the"]
    lead_byte_id = piece_model.byte_ids[0xC3]
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [lead_byte_id],
        [None],
        [-1],
        [10**12],
    ]
    decoded = decode_pieces(
        frame(spark, enumerate(id_lists), "doc_id long, ids array<long>"),
        piece_model,
        "ids",
    )
    assert collect_by_id(decoded, "decoded") == [
        "",
        "",
        "the the",
        "\ufffd",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]


def test_rejects_model_with_pieces_spanning_words(piece_model):
    with pytest.raises(ValueError, match="spans words"):
        variant(piece_model, lambda proto: proto.pieces.add(piece="of▁the"))


def test_segmenting_sorted_words_visits_each_trie_node_once():
    class CountingLattice(Lattice):
        steps = 0

        def _descend(self, characters):
            self.steps += len(characters)
            super()._descend(characters)

    lattice = CountingLattice({"a": -1, "b": -1, "ab": -1.5, "abb": -9})
    words = ["ab", "aba", "abb", "abba", "b"]
    assert list(lattice.segment(words))[2:4] == [["ab", "b"], ["ab", "b", "a"]]
    assert lattice.steps == len({word[:end] for word in words for end in range(1, 5)})


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, 0)),
    st.lists(st.text("abc", max_size=12)),
)
def test_merge_lattice_matches_reference_bpe_for_any_vocabulary(scores, words):
    def apply_bpe(symbols):
        candidates = [
            n for n in range(len(symbols) - 1) if symbols[n] + symbols[n + 1] in scores
        ]
        if not candidates:
            return symbols
        best = max(candidates, key=lambda n: scores[symbols[n] + symbols[n + 1]])
        return apply_bpe(
            [*symbols[:best], symbols[best] + symbols[best + 1], *symbols[best + 2 :]]
        )

    assert list(MergeLattice(scores).segment(words)) == [
        apply_bpe(list(word)) for word in words
    ]
