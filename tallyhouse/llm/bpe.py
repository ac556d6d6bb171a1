"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to the same two tokens (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Of all tokens that are suffixes of a prefix, exactly
one is therefore compatible with the last token of the preceding text. The vocabulary's suffix
automaton enumerates those suffixes, the compatible token is stored for every prefix, and the ids
are recovered by backtracking. Merges are never replayed.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.batches import Columns, annotate
from tallyhouse.llm.ragged import Ragged, prefix_sums
from tallyhouse.llm.suffix_automaton import NO_KEY, SuffixAutomaton
from tallyhouse.llm.words import WordCache, EncodedWords, to_string_list

CACHED_PAIRS = 1 << 17

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), start=0x100)
)

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Printable Latin letters and symbols behave the same in all Unicode versions, and NFC is a no-op
# for them. The dotted capital I is the one exception, since it lowercases to two characters.
_NON_SIMPLE_LATIN_PATTERN = "[^!-~¡-ſ]|İ"
# Special tokens are represented as this prefix plus their id. It is uppercase, so it cannot occur
# in a normalised word.
_SPECIAL_TOKEN_MARKER = "S"


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library with ``add_special_tokens=False``.

    ``tokenizer_path`` is the JSON file of a lowercasing, byte-level BPE tokenizer with an
    end-of-word suffix. It is read on the driver and broadcast. Special tokens that appear literally
    in a text get their own ids. Null, empty and blank texts produce no ids. Long texts are not
    truncated, duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through, nulls included, unless a result column replaces them.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(_read(tokenizer_path))
    )
    return annotate(
        docs,
        "token_ids array<int>",
        lambda texts: {"token_ids": encoder.value.encode(texts)},
    )


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the space-joined tokens of ``token_ids``, including special tokens.

    This matches the tokenizers library for a tokenizer without a decoder, which also skips
    out-of-vocabulary ids. Null ids are skipped too, and a null list is treated as empty.
    """
    decoder = encoded_docs.sparkSession.sparkContext.broadcast(
        Decoder(_read(tokenizer_path))
    )
    return annotate(
        encoded_docs,
        "decoded string",
        lambda token_ids: {"decoded": decoder.value.decode(token_ids)},
        source=F.coalesce("token_ids", F.array()).cast("array<int>"),
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    config = _read(tokenizer_path)
    sc = docs.sparkSession.sparkContext
    codec = sc.broadcast((TextEncoder(config), Decoder(config)))

    def round_trip(texts: pa.StringArray) -> Columns:
        encoder, decoder = codec.value
        token_ids = encoder.encode(texts)
        return {"token_ids": token_ids, "decoded": decoder.decode(token_ids)}

    return annotate(docs, "token_ids array<int>, decoded string", round_trip)


def _read(tokenizer_path: str) -> dict:
    config = json.loads(Path(tokenizer_path).read_text("utf-8"))
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        config["model"].get("end_of_word_suffix")
        and config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and config["decoder"] is None
    ):
        raise ValueError(
            f"{tokenizer_path} is not a lower-casing byte-level BPE with word ends"
        )
    return config


def _special_ids(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _mark_word_end(symbols: str) -> str:
    """Offset the last byte by 256 to make it a distinct end-of-word symbol."""
    return symbols[:-1] + chr(ord(symbols[-1]) + 0x100)


class MergeTable:
    """BPE merges indexed by token id. ``tokens`` holds the tokens reachable by merging."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.tokens = {token for token in vocab if len(token.removesuffix(suffix)) == 1}
        self._ranks: dict[tuple[int, int], int] = {}
        # (rank, left id, right id) of the merge that produces each token; rank -1 for single bytes.
        self._origins = [(-1, 0, 0)] * (max(vocab.values()) + 1)
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            # A merge is unreachable if earlier merges (the only ones loaded so far) pre-empt it.
            if {left, right} <= self.tokens and self.are_compatible(*pair):
                self.tokens.add(left + right)
                self._ranks[pair] = rank
                self._origins[vocab[left + right]] = (rank, *pair)

    def are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority over those within a token.

        Merges next to the boundary are undone in reverse rank order.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


class WordEncoder:
    """Dynamic-programming BPE encoder for a single word, given as one character per byte."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = MergeTable(model)
        self._compatible = lru_cache(CACHED_PAIRS)(merges.are_compatible)
        self._lengths = [0] * (max(vocab.values()) + 1)
        symbols_to_id = {}
        for token in sorted(merges.tokens, key=vocab.get):
            symbols = token.removesuffix(suffix).translate(_CHAR_TO_BYTE)
            symbols_to_id[
                _mark_word_end(symbols) if token.endswith(suffix) else symbols
            ] = vocab[token]
            self._lengths[vocab[token]] = len(symbols)
        self._suffixes = SuffixAutomaton(symbols_to_id)

    def encode(self, word: str) -> bytes:
        """Return the token ids of a non-empty word, packed as 32-bit integers."""
        are_compatible = self._compatible
        lengths = self._lengths
        suffix_links = self._suffixes.shorter
        last_token, backpointers = [NO_KEY], [0]
        for end, token in enumerate(
            self._suffixes.longest_keys(_mark_word_end(word)), 1
        ):
            while token != NO_KEY:
                start = end - lengths[token]
                if not start or are_compatible(last_token[start], token):
                    break
                token = suffix_links[token]
            else:
                raise ValueError(f"the vocabulary lacks the byte {ord(word[end - 1])}")
            last_token.append(token)
            backpointers.append(start)
        token_ids, end = array("i"), len(word)
        while end:
            token_ids.append(last_token[end])
            end = backpointers[end]
        token_ids.reverse()
        return token_ids.tobytes()


class TextEncoder:
    """Encoder that splits texts into special tokens and normalised words, with a word cache."""

    def __init__(self, config: dict) -> None:
        self._model_json = json.dumps(config["model"])
        split_step = config["pre_tokenizer"]["pretokenizers"][0]
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "pre_tokenizer": split_step,
        }
        self._text_rules = Tokenizer.from_str(json.dumps(config | overrides))
        self._word_pattern = split_step["pattern"]["Regex"]
        self._special_ids = _special_ids(config)
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        escaped_tokens = [re.escape(token) for token in special_tokens]
        self._special = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._unusual_pattern = "|".join([_NON_SIMPLE_LATIN_PATTERN, *escaped_tokens])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text.

        Whitespace is only a delimiter, so each distinct whitespace-delimited chunk is pre-tokenized
        once, and each distinct word is encoded once.
        """
        chunks = EncodedWords.split(texts)
        words = EncodedWords.split(self._spaced_words(chunks.vocabulary))
        packed_ids = list(map(self._cached_word, to_string_list(words.vocabulary)))
        token_counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids_by_word = Ragged(
            np.frombuffer(b"".join(packed_ids), np.int32), prefix_sums(token_counts)
        )
        return ids_by_word.join_rows(words.codes).join_rows(chunks.codes).to_arrow()

    @cached_property
    def _word_encoder(self) -> WordEncoder:
        return WordEncoder(json.loads(self._model_json))

    @cached_property
    def _cached_word(self) -> Callable[[str], bytes]:
        return WordCache(self._encode_word).__getitem__

    def _encode_word(self, word: str) -> bytes:
        if word[0] == _SPECIAL_TOKEN_MARKER:
            return array("i", [int(word[1:])]).tobytes()
        return self._word_encoder.encode(word.encode().decode("latin-1"))

    def _spaced_words(self, chunks: pa.StringArray) -> pa.StringArray:
        """Return the normalised words of each chunk, separated by spaces."""
        needs_fallback = pc.match_substring_regex(chunks, self._unusual_pattern)
        fast_path_words = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._word_pattern, r"\0 "
        )
        fallback_words = [
            " ".join(self._words(chunk))
            for chunk in to_string_list(chunks.filter(needs_fallback))
        ]
        return pc.replace_with_mask(
            fast_path_words,
            needs_fallback,
            pa.array(fallback_words, fast_path_words.type),
        )

    def _words(self, chunk: str) -> Iterator[str]:
        """Split a chunk using the tokenizer's own Unicode tables, which may differ from Arrow's."""
        tokenizer = self._text_rules
        for part in self._special.split(chunk):
            if part in self._special_ids:
                yield f"{_SPECIAL_TOKEN_MARKER}{self._special_ids[part]}"
            else:
                words_with_offsets = tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(part)
                )
                yield from (word for word, _ in words_with_offsets)


class Decoder:
    """Decoder that maps token ids back to token strings."""

    def __init__(self, config: dict) -> None:
        vocab = config["model"]["vocab"] | _special_ids(config)
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(self._unknown + 1)]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list into space-joined tokens, skipping null and unknown ids."""
        flat_ids = (
            token_ids.flatten().fill_null(self._unknown).to_numpy().view(np.uint32)
        )
        tokens = self._tokens.take(np.minimum(flat_ids, self._unknown))
        cumulative_valid = prefix_sums(tokens.is_valid().to_numpy(zero_copy_only=False))
        offsets = cumulative_valid[
            prefix_sums(pc.list_value_length(token_ids).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        return pc.binary_join(token_lists, " ")
