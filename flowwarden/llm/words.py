"""Vectorized word tokenization and shingling of text batches into flat arrays of 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowwarden.llm.batches import lengths_to_bounds

# Translation table that lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps the rest to zero.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashSequences(NamedTuple):
    """A ragged array with one hash sequence per text; text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace non-ASCII punctuation, symbols and whitespace with ASCII spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )


def hash_words(texts: pa.Array) -> HashSequences:
    """Tokenize each text and hash its words.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no
    words. Hashing is vectorized for words of up to 16 bytes, which are read as two 64-bit integers.
    """
    prefixed_texts = pc.binary_replace_slice(
        texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
    )
    offsets = lengths_to_bounds(pc.binary_length(prefixed_texts).to_numpy())
    content = prefixed_texts.buffers()[2][: offsets[-1]].to_pybytes().translate(
        _WORD_BYTES
    ) + bytes(16)
    in_word = np.frombuffer(content, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = mix64(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    over_8_idx = np.flatnonzero(lengths > 8)
    second_chunks = (
        uint64_windows[starts[over_8_idx] + 8]
        & _LOW_BYTE_MASKS[np.minimum(lengths[over_8_idx] - 8, 8)]
    )
    hashes[over_8_idx] = mix64(hashes[over_8_idx] ^ second_chunks)
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    spans = zip(starts[over_16_idx].tolist(), lengths[over_16_idx].tolist())
    hashes[over_16_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(content[i : i + size]) for i, size in spans),
        np.uint64,
    )
    return HashSequences(hashes, np.searchsorted(starts, offsets))


def hash_shingles(words: HashSequences, width: int) -> HashSequences:
    """Hash each text's shingles of ``width`` words, in order. A shorter text with any words yields one shingle."""
    word_counts = words.lengths()
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded_hashes = np.insert(
        words.hashes, np.repeat(words.bounds[1:], padded_counts - word_counts), 0
    )
    shingles = padded_hashes.copy()
    is_valid_start = np.ones(len(padded_hashes), bool)
    text_ends = np.cumsum(padded_counts)[word_counts > 0]
    for step in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles[:-step] += padded_hashes[step:]
        is_valid_start[text_ends - step] = False
    return HashSequences(
        mix64(shingles[is_valid_start]),
        lengths_to_bounds(np.maximum(padded_counts - width + 1, 0)),
    )


def to_sorted_sets(sequences: HashSequences) -> HashSequences:
    """Sort and deduplicate each sequence."""
    hashes = sequences.hashes.copy()
    bounds = sequences.bounds
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:stop].sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[bounds] = False
    return HashSequences(
        hashes[~is_duplicate[:-1]],
        bounds - np.searchsorted(np.flatnonzero(is_duplicate), bounds),
    )
