"""Compare token counts and BPE encoding with the reference libraries."""

import hashlib
import json
import random
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, rows_by_doc_id, make_docs_df

# Appended to a serialised SentencePiece model, this sets trainer_spec.model_type to UNIGRAM.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def pieces_path():
    return queries.get_tokenizer_path(queries.PIECES_FILE)


@pytest.fixture(scope="module")
def bpe_path():
    return queries.get_tokenizer_path(queries.BPE_FILE)


@pytest.fixture(scope="module")
def unigram(pieces_path):
    return SentencePieceProcessor(
        model_proto=Path(pieces_path).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )


@pytest.fixture(scope="module")
def counter(pieces_path):
    return UnigramCounter(Path(pieces_path).read_bytes())


@pytest.fixture(scope="module")
def exact_unigram(unigram):
    pieces = [
        (unigram.id_to_piece(i), unigram.get_score(i)) for i in range(len(unigram))
    ]
    return models.Unigram(pieces, unigram.unk_id(), byte_fallback=True)


@pytest.fixture(scope="module")
def library_count(unigram, exact_unigram):
    return lambda text: len(exact_unigram.tokenize(unigram.normalize(text or "")))


@pytest.fixture(scope="module")
def library(bpe_path):
    return Tokenizer.from_file(bpe_path)


@pytest.fixture(scope="module")
def encoder(bpe_path):
    return bpe.TextEncoder(json.loads(Path(bpe_path).read_text("utf-8")))


@given(text=st.text("aeinrst  .=-\n1é日🙂", max_size=40) | st.text(max_size=20))
@settings(deadline=None, database=None, max_examples=500)
def test_token_counts_match_unigram_reference(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_sentencepiece_differs_only_when_rounding_selects_suboptimal_path(
    counter, unigram, exact_unigram, sample_texts
):
    words = sorted({word for text in sample_texts.values() for word in text.split()})
    for word, ids in zip(words, unigram.encode(words)):
        if counter.count(word) != len(ids):
            best_ids = [
                token.id for token in exact_unigram.tokenize(unigram.normalize(word))
            ]
            assert counter.count(word) == len(best_ids)
            assert sum(map(unigram.get_score, best_ids)) > sum(
                map(unigram.get_score, ids)
            )


def test_score_tie_prefers_longer_last_piece(pieces_path):
    counter = UnigramCounter(Path(pieces_path).read_bytes())
    counter._scores = {
        "a": -1.0,
        "b": -1.0,
        "c": -1.0,
        "d": -1.0,
        "abc": -3.0,
        "cd": -2.0,
    }
    tokens = models.Unigram(list(counter._scores.items()), None, False).tokenize("abcd")
    assert [token.value for token in tokens] == ["a", "b", "cd"]
    assert counter._best_path_length("abcd") == 3


def test_token_counts_match_reference_on_edge_cases(spark, pieces_path, library_count):
    actual = rows_by_doc_id(
        count_tokens(make_docs_df(spark, enumerate(EDGE_CASE_TEXTS)), pieces_path)
    )
    assert [actual[doc_id].n_tokens for doc_id in sorted(actual)] == list(
        map(library_count, EDGE_CASE_TEXTS)
    )


def test_token_counts_match_reference_on_sample_corpus(
    spark, sample_dir, sample_texts, library_count
):
    expected = {doc_id: library_count(text) for doc_id, text in sample_texts.items()}
    assert dict(queries.token_counts(spark, sample_dir).collect()) == expected


@given(text=st.text("aab e'sS1.!é", max_size=60) | st.text(max_size=30))
@settings(deadline=None, database=None, max_examples=500)
def test_bpe_ids_match_reference(encoder, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_bpe_ids_match_reference_on_latin_characters(encoder, library):
    texts = [
        f"a{chr(codepoint)}b {chr(codepoint)}{chr(codepoint)}'s"
        for codepoint in range(0x250)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_batch_with_mixed_scripts_and_special_tokens(encoder, library):
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x180)),
        "<|endoftext|>",
        "S49407",
        "'s",
        "'LL",
        "Σ",
        "語",
        "\u0301",
    ]
    texts = [
        "".join(rng.choices(fragments + [" "] * 80, k=rng.randint(0, 12)))
        for _ in range(5_000)
    ]
    texts += ["S49407", "S49407<|endoftext|>S", "İ'S ſ's"]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_recursive_encoding_matches_reference_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 14:
        left = rng.choice([t for t in tokens if "<" not in t])
        right = rng.choice(tokens)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    model = {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
        "end_of_word_suffix": "</w>",
    }
    word_encoder = bpe.WordEncoder(model)
    reference = models.BPE(**model)
    for word in ("".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(200)):
        assert list(array("i", word_encoder.encode(word))) == [
            token.id for token in reference.tokenize(word)
        ]


def test_rejects_out_of_vocabulary_byte():
    model = {"vocab": {"a": 0, "a</w>": 1}, "merges": [], "end_of_word_suffix": "</w>"}
    with pytest.raises(ValueError, match="lacks the byte 98"):
        bpe.WordEncoder(model).encode("aba")


def test_encode_and_decode_match_reference_on_edge_cases(spark, bpe_path, library):
    docs_df = make_docs_df(spark, enumerate(EDGE_CASE_TEXTS))
    for row in bpe.decode(bpe.encode(docs_df, bpe_path), bpe_path).collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)


def test_decoding_skips_null_and_unknown_ids(spark, bpe_path, library):
    token_ids_df = spark.sql(
        "VALUES (array(320, NULL, 49408, -1, 49407)), (NULL) AS t(token_ids)"
    )
    decoded = [row.decoded for row in bpe.decode(token_ids_df, bpe_path).collect()]
    assert decoded == [library.decode([320, 49407], skip_special_tokens=False), ""]


def test_bpe_digests_match_reference_on_sample_corpus(
    spark, sample_dir, sample_texts, library
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    actual = rows_by_doc_id(queries.bpe_digests(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(decoded),
        )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(
            make_docs_df(spark, []), queries.get_tokenizer_path("byte_bpe_50k.json")
        )
