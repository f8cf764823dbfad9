"""Tokenization with the ``tokenizers`` library, caching token IDs for each distinct word."""

import json
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from careloom.llm.shingles import counts_to_offsets, text_bytes
from careloom.models.arrays import Ragged

# UTF-8 leading bytes that can never start a whitespace character. All non-ASCII whitespace
# starts with one of the four excluded bytes (0xC2 and 0xE1-0xE3).
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_MAX_REMEMBERED = 800_000
_MAX_REMEMBERED_BYTES = 64
_WORDS_PER_CALL = 128


class TokenEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A plain byte-level tokenizer always starts a token at a space directly before a word, and at a
    period or comma directly after a letter. Texts are split into segments at these boundaries, and
    their token IDs are stored in a bounded cache. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.is_byte_level = _is_plain_byte_level(json.loads(definition))
        self.remembered: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, lazily initialized once per Python worker."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token of a byte-level tokenizer, indexed by token ID."""
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as 32-bit token IDs."""
        if not self.is_byte_level:
            return self._encode_whole(texts)
        bounds, data = text_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_split_point[spaces] = _STARTS_WORD[data[spaces + 1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_split_point[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        segments = _to_string_array(split_points, data).dictionary_encode()
        offsets, ids = text_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return Ragged(
            offsets[np.searchsorted(split_points, bounds)] // 4, ids.view(np.int32)
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        ids = [
            self.tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return Ragged(
            counts_to_offsets(lengths), np.fromiter(chain.from_iterable(ids), np.int32)
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token IDs as packed int32 bytes, encoding any cache misses."""
        # Evict the newest entries first, since common words tend to be cached early.
        while len(self.remembered) > _MAX_REMEMBERED:
            self.remembered.popitem()
        cache_keys = segments.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self.remembered.get, cache_keys))
        if cache_misses := [index for index, ids in enumerate(encoded) if ids is None]:
            for index, ids in zip(
                cache_misses, self._encode_pieces(segments.take(cache_misses))
            ):
                encoded[index] = ids
                if len(ids) <= _MAX_REMEMBERED_BYTES:
                    self.remembered[cache_keys[index]] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_pieces(self, segments: pa.Array) -> list[bytes]:
        """Encode segments in concatenated batches, then split the token IDs by byte offset."""
        bounds, data = text_bytes(segments)
        starts = bounds[:-1]
        can_merge = (data[starts] == ord(" ")) & (np.diff(bounds) > 1)
        can_merge[can_merge] = _STARTS_WORD[data[starts[can_merge] + 1]]
        can_merge[::_WORDS_PER_CALL] = False
        ids = self._encode_whole(
            _to_string_array(bounds[np.append(~can_merge, True)], data)
        ).items
        byte_offsets = 4 * np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), bounds
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"]) & set(" .,")
            for token in definition["added_tokens"]
        )
    )
