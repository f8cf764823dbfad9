"""Hash the words and word shingles of a text column into 64-bit NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.models.arrays import Ragged

# The SplitMix64 increment, used to derive uncorrelated seeds.
SEED_STEP = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 512
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Compute a well-distributed, salted 64-bit hash of each value (the SplitMix64 finalizer)."""
    mixed = values + np.atleast_1d(salt + 1).astype(np.uint64) * SEED_STEP
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and zero-based occurrence numbers."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts)])


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of ``text`` to bound intermediate array sizes."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        split_points = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *split_points, len(batch)])
        )


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        bounds - bounds[0], np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    )


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, exactly as `careloom.llm.expressions.split_words` does."""
        bounds, data = text_bytes(texts)
        in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
        is_start = in_word[1:] & ~in_word[:-1]
        is_end = in_word[:-1] & ~in_word[1:]
        is_start[bounds], is_end[bounds] = in_word[bounds + 1], in_word[bounds]
        starts = np.flatnonzero(is_start)
        return cls(
            data, starts, np.flatnonzero(is_end), np.searchsorted(starts, bounds)
        )

    def hashes(self) -> Ragged:
        """Hash each word in full, reading it in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix64(
                blocks[start] & _LOW_BYTES[np.minimum(end - start, 8)], end - start
            )

        hashes = hash_block(self.starts, self.ends)
        word, block = enumerate_repeats((self.ends - self.starts - 1) >> 3)
        np.add.at(
            hashes, word, hash_block(self.starts[word] + 8 * block + 8, self.ends[word])
        )
        return Ragged(self.offsets, hashes)


def hash_word_ngrams(words: Ragged, ngram_size: int) -> Ragged:
    """Hash each word n-gram. Texts that are too short, even empty, are padded to one n-gram."""
    pad_lengths = np.maximum(ngram_size - words.lengths, 0)
    padded = np.insert(words.items, np.repeat(words.offsets[1:], pad_lengths), 0)
    hashes = padded.copy()
    for step in range(1, ngram_size):
        hashes *= SEED_STEP
        hashes[:-step] += padded[step:]
    invalid_starts = np.cumsum(words.lengths + pad_lengths)[:, None] - np.arange(
        1, ngram_size
    )
    counts = words.lengths + pad_lengths - ngram_size + 1
    return Ragged(
        counts_to_offsets(counts), mix64(np.delete(hashes, invalid_starts.ravel()))
    )


def shingles(texts: pa.Array, ngram_size: int) -> Ragged:
    """Lowercase the texts and hash their word n-grams with `hash_word_ngrams`."""
    return hash_word_ngrams(Words.of(pc.utf8_lower(texts)).hashes(), ngram_size)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


class Bags(NamedTuple):
    """Per-text multisets: distinct ``elements``, their row indices (``owners``) and ``counts``."""

    owners: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: Ragged) -> "Bags":
        """Count the occurrences of each hash within each row."""
        row_indices = rows.owners
        keys = mix64(rows.items, row_indices)
        order = np.argsort(keys)
        starts, counts = find_equal_runs(keys[order])
        return cls(row_indices[order[starts]], rows.items[order[starts]], counts)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a row index and hash per occurrence, reducing multiset overlap to set overlap."""
        element_idx, occurrence = enumerate_repeats(self.counts)
        return self.owners[element_idx], mix64(self.elements[element_idx], occurrence)
