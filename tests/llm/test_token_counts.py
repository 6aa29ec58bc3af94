import math
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from storecast.llm import queries, token_counts
from storecast.llm.token_counts import Trie, Vocabulary
from tests.llm.corpus import rows_by_doc_id

TEXTS = [
    None,
    "",
    " ",
    "the there therefore  the\ttheme\n",
    "naïve 東京 𝄞\0 a▁b",
    "ab" * 900,
]


def write_unigram_model(vocabulary, output_dir, with_bytes=True):
    """Write the vocabulary's pieces and scores as a SentencePiece unigram model; return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [encode_piece("<unk>", 0, unknown_type)]
    pieces += [
        encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256 * with_bytes)
    ]
    pieces += [
        encode_piece(*pair, normal_type)
        for pair in zip(vocabulary.pieces, vocabulary.scores)
    ]
    byte_fallback = encode_field(2, bytes([0x98, 2, with_bytes]))
    keep_spaces = encode_field(3, b"\x20\x00")
    path = output_dir / "unigram.model"
    path.write_bytes(b"".join([*pieces, byte_fallback, keep_spaces]))
    return str(path)


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie.of(pa.array(["tea", "team", "ten", "tea", "é"]))
    assert len(trie.keys) == len(["", "t", "é", "te", "tea", "ten", "team"])
    assert trie.terminals.tolist() == [4, 6, 5, 4, 2]


def reference_token_counts(model_file, texts):
    encoder = SentencePieceProcessor(model_file=model_file)
    return [len(encoder.encode(text or "")) for text in texts]


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_counts_match_sentencepiece(vocabulary, tmp_path, with_bytes):
    model_file = write_unigram_model(vocabulary, tmp_path, with_bytes)
    counts = Vocabulary(model_file).count(pa.array(TEXTS)).field("n_tokens")
    assert counts.to_pylist() == reference_token_counts(model_file, TEXTS)


def test_bpe_counts_match_sentencepiece_on_concatenated_pieces_and_repeated_chars(
    vocabulary, bpe_file
):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(vocabulary.pieces, k=8)) for _ in range(8000)]
    texts += [f"x{symbol * count}y" for symbol in " -=a.\r" for count in range(70)]
    counts = vocabulary.count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == reference_token_counts(bpe_file, texts)


def test_likelihood_sums_over_all_segmentations(vocabulary):
    piece_probs = dict(zip(vocabulary.pieces, map(math.exp, vocabulary.scores)))

    @cache
    def marginal_prob(text):
        split_points = range(1, len(text) + 1)
        return (
            sum(
                piece_probs.get(text[:i], 0) * marginal_prob(text[i:])
                for i in split_points
            )
            if text
            else 1
        )

    (result,) = vocabulary.count(pa.array(["the theory thereof"])).to_pylist()
    assert result["log_likelihood"] == pytest.approx(
        math.log(marginal_prob("▁the▁theory▁thereof"))
    )


def test_pre_tokenize_splits_long_word_losslessly_at_character_boundaries():
    text = "a" + "東" * 20_000 + " end"
    words, bounds = token_counts.pre_tokenize(pa.array([text, "", "next"]))
    assert "".join(words.to_pylist()[: bounds[1]]) == text and bounds.tolist() == [
        0,
        5,
        5,
        6,
    ]


def test_counts_match_sentencepiece_on_long_text_without_spaces(
    vocabulary, bpe_file, tmp_path
):
    texts = ["x" * offset + "information" * 1600 for offset in range(4)]
    texts += ["x" * offset + "information7" * 1500 for offset in range(4)] + [
        "𝄞" * 9000
    ]
    for model_file in (
        bpe_file,
        write_unigram_model(vocabulary, tmp_path, with_bytes=False),
    ):
        counts = Vocabulary(model_file).count(pa.array(texts)).field("n_tokens")
        assert counts.to_pylist() == reference_token_counts(model_file, texts)


def test_counts_match_sentencepiece_on_supplied_documents(
    spark, supplied_dir, vocabulary, bpe_file, tmp_path
):
    docs = rows_by_doc_id(queries.read(spark, supplied_dir, "documents"))
    rows = rows_by_doc_id(queries.token_counts(spark, supplied_dir))
    texts = [doc.text for doc in docs.values()]
    unigram_file = write_unigram_model(vocabulary, tmp_path)
    assert [rows[n].n_tokens for n in docs] == reference_token_counts(bpe_file, texts)
    assert [rows[n].n_unigram_tokens for n in docs] == reference_token_counts(
        unigram_file, texts
    )
