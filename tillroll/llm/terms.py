"""Text features for the quality model, hashed into a fixed-size vector."""

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa

#: Maps each feature family to its column count and weight (the L2 norm of its block of the vector).
FEATURE_FAMILIES = {
    "word": (704, 0.5),
    "shape": (256, 1.0),
    "echo": (32, 1.0),
    "length": (32, 0.2),
}
NUM_TERMS = sum(num_columns for num_columns, _ in FEATURE_FAMILIES.values())

#: A word's shape is a bitmask of the character classes it contains, with an "other" class for all remaining ASCII.
_CHAR_CLASSES = [ascii_lowercase, ascii_uppercase, digits, ".?", ",;:", "!", "'\"()-"]
_OTHER_CLASS_BIT = 1 << len(_CHAR_CLASSES)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_class_bits() -> np.ndarray:
    bits = np.where(np.arange(256) < 0x80, _OTHER_CLASS_BIT, 1).astype(np.uint8)
    for index, chars in enumerate(_CHAR_CLASSES):
        bits[list(chars.encode())] = 1 << index
    bits[list(whitespace.encode())] = 0
    return bits


_CLASS_BITS = _build_class_bits()


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_TERMS`` features per text: weighted square roots of each family's relative term frequencies."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_bytes = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    class_bits = _CLASS_BITS.take(text_bytes)
    boundaries = 1 + np.flatnonzero(np.diff(class_bits > 0))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
    )
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    hashes = _word_hashes(text_bytes, starts, ends)
    terms_by_family = {
        "word": (text_indices, (hashes >> np.uint64(40)).astype(np.int64)),
        "shape": (
            text_indices,
            np.bitwise_or.reduceat(class_bits, starts).astype(np.int64),
        ),
        "echo": (
            text_indices,
            _bit_length(_bigram_repeat_distances(hashes, text_indices)),
        ),
        "length": (np.arange(len(texts)), _bit_length(word_counts)),
    }
    blocks = []
    for family, (num_columns, weight) in FEATURE_FAMILIES.items():
        rows, terms = terms_by_family[family]
        counts = np.bincount(
            rows * num_columns + terms % num_columns, minlength=len(texts) * num_columns
        ).reshape(-1, num_columns)
        blocks.append(
            weight
            * np.sqrt(
                counts / np.maximum(counts.sum(axis=1, keepdims=True), 1),
                dtype=np.float32,
            )
        )
    return np.hstack(blocks)


def _word_hashes(
    text_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    uint64_view = np.ndarray(len(text_bytes) - 7, "<u8", text_bytes, strides=(1,))
    lengths = ends - starts
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_view[starts] << unused_bits >> unused_bits
    tail = uint64_view[np.maximum(starts, ends - 8)] << unused_bits
    return (head * _ODD_MULTIPLIER + tail + lengths.astype(np.uint64)) * _ODD_MULTIPLIER


def _bigram_repeat_distances(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each bigram's distance in words from its previous occurrence in the same text, or 0 if there is none."""
    bigram_hashes = (
        hashes
        + np.where(np.diff(text_indices, prepend=-1) == 0, np.roll(hashes, 1), 0)
        * _ODD_MULTIPLIER
    )
    keys = (bigram_hashes + text_indices.astype(np.uint64)) * _ODD_MULTIPLIER
    order = np.argsort(keys, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    distances = np.zeros(len(hashes), np.int64)
    distances[order[repeat_indices + 1]] = (
        order[repeat_indices + 1] - order[repeat_indices]
    )
    return distances


def _bit_length(numbers: np.ndarray) -> np.ndarray:
    return np.frexp(numbers)[1]
