"""Batch tokenization with a word-level cache, so each distinct word is sent to the tokenizer once."""

from __future__ import annotations

import codecs
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillsight.llm.batches import array_from_bytes, flatten_to_bytes, sizes_to_offsets
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 96 * 2**20
BYTES_PER_ENTRY = 130
WORDS_PER_CALL = 512
CLOSING_PUNCTUATION = b".,;:!?"
# A space followed by UTF-8 encoded Latin-1 letters, which the byte-level pre-tokenizer never splits.
PLAIN_WORD_PATTERN = re.compile(rb" (?:[A-Za-z]++|\xc3[^\x97\xb7])++")


def _build_byte_alphabet() -> str:
    """Build the byte-to-character table: visible bytes map to themselves, the rest to code points from 256 upward."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    substitutes = (character for character in alphabet if ord(character) > 0xFF)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def _without_pre_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a model-only tokenizer if BPE merges alone determine a plain word's ids, otherwise None."""
    model = tokenizer.model
    if (
        not isinstance(model, models.BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        None
        if model.ignore_merges or any(token.content.isalpha() for token in added_tokens)
        else Tokenizer(model)
    )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens never span a boundary from ``_word_offsets``, as in byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    non_boundary_bytes = set(range(0x21, 0x7F)) - set(CLOSING_PUNCTUATION)
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            not (token.lstrip or token.rstrip)
            and non_boundary_bytes.issuperset(token.content.encode())
            for token in added_tokens
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries: between texts, and before each space or line feed that follows known non-whitespace.

    Closing punctuation is also split from a preceding ASCII letter, so a word isn't cached again for every mark.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & np.logical_or.reduce(
        [data[1:] == mark for mark in CLOSING_PUNCTUATION]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most words in a corpus are repeats, so their ids are cached within a fixed memory budget. Falls back to encoding
    whole texts if the tokenizer's tokens might span a word boundary.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        if self._by_word and isinstance(self._tokenizer.model, models.BPE):
            # Disable the tokenizer's own cache: it would never get a hit, and it stays in the worker after each task.
            self._tokenizer.model._resize_cache(0)
        self._merger = _without_pre_tokenizer(self._tokenizer)
        self._characters = _build_byte_alphabet()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts; return the concatenated token ids and the offsets that delimit each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = array_from_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[word_offsets.searchsorted(text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if self._known_bytes > REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        uncached = [word for word in words if word not in self._known]
        plain_words = (
            list(filter(PLAIN_WORD_PATTERN.fullmatch, uncached)) if self._merger else []
        )
        for start in range(0, len(plain_words), WORDS_PER_CALL):
            self._learn_plain(plain_words[start : start + WORDS_PER_CALL])
        uncached = [word for word in uncached if word not in self._known]
        for start in range(0, len(uncached), WORDS_PER_CALL):
            self._learn(uncached[start : start + WORDS_PER_CALL])
        return pa.array(list(map(self._known.get, words)), pa.large_binary())

    def _learn_plain(self, words: list[bytes]) -> None:
        """Encode plain words as one string without pre-tokenization. Cache them only if no token spans two words."""
        data, word_offsets = flatten_to_bytes(pa.array(words, pa.large_binary()))
        text, _ = codecs.charmap_decode(data.tobytes(), "strict", self._characters)
        (encoding,) = self._merger.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE)
        if np.isin(word_offsets, sizes_to_offsets(self._token_bytes[ids])).all():
            self._remember(words, word_offsets, ids)

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache words in one call. Byte-level tokens have one character per byte, which locates word ends.

        The tokenizer has a per-string overhead, so words are concatenated wherever it will split them again anyway.
        """
        data, word_offsets = flatten_to_bytes(pa.array(words, pa.large_binary()))
        split_offsets = np.setdiff1d(
            word_offsets, _word_offsets(data, word_offsets[:0]), assume_unique=True
        )
        texts = (
            array_from_bytes(data, split_offsets).view(pa.large_string()).to_pylist()
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        self._remember(words, word_offsets, np.array(encoding.ids, ID_TYPE))

    def _remember(
        self, words: list[bytes], word_offsets: np.ndarray, ids: np.ndarray
    ) -> None:
        id_offsets = (
            sizes_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets)
            * ID_TYPE.itemsize
        )
        self._known.update(
            zip(words, array_from_bytes(ids, id_offsets).to_numpy(zero_copy_only=False))
        )
        self._known_bytes += (
            BYTES_PER_ENTRY * len(words) + word_offsets[-1] + ids.nbytes
        )
