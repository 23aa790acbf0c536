"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999), in sorted hash arrays."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: N-grams are stored as fixed-width code points so that Spark can slice them with ``substring``.
CODE_POINT_DTYPE = np.dtype("<u4")

_SPACE = ord(" ")
#: Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
UNSEEN_PROBABILITY = 2.0**-17
_POSITIONS_PER_BLOCK = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashArray(NamedTuple):
    """A read-only map from 64-bit hashes to numeric values, using binary search for lookups."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, lookup_keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(
            self.keys[indices] == lookup_keys, self.values[indices], default
        )


class CharacterModel(NamedTuple):
    """P(c | context) = shares[context + c] + backoffs[context] * P(c | context without its first character)."""

    shares: HashArray
    backoffs: HashArray

    @classmethod
    def from_shares(
        cls, ngrams: Sequence[bytes], discounted_probs: np.ndarray
    ) -> "CharacterModel":
        """Build a model from discounted probabilities. Each context's remaining mass is its back-off weight."""
        hashes, context_hashes = np.zeros((2, len(ngrams)), np.uint64)
        byte_lengths = np.fromiter(map(len, ngrams), np.int64)
        for byte_length in np.unique(byte_lengths):
            indices = np.flatnonzero(byte_lengths == byte_length)
            code_points = np.frombuffer(
                b"".join(ngrams[i] for i in indices), CODE_POINT_DTYPE
            ).reshape(len(indices), -1)
            hashes[indices], context_hashes[indices] = hash_ngrams(
                code_points
            ), hash_ngrams(code_points[:, :-1])
        sort_order = np.argsort(hashes)
        context_keys, context_indices = np.unique(
            context_hashes[sort_order], return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_indices, discounted_probs[sort_order])
        return cls(
            HashArray(hashes[sort_order], discounted_probs[sort_order]),
            HashArray(context_keys, backoff_weights),
        )


class NgramCosts(NamedTuple):
    """Sorted n-gram hashes and the cost in bits of each n-gram (rows) under each model (columns)."""

    keys: np.ndarray
    bits: np.ndarray


class NgramBlock(NamedTuple):
    """A dictionary-encoded block of n-grams: ``numbers`` holds an index into ``distinct`` for each text position."""

    distinct: np.ndarray
    numbers: np.ndarray


def hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Rows of different lengths hash differently, since no code point is zero."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


def ngrams_to_arrow(ngrams: np.ndarray) -> pa.Array:
    """Convert rows of code points to an Arrow binary array."""
    ngram_type = pa.binary(ngrams.shape[1] * CODE_POINT_DTYPE.itemsize)
    return pa.Array.from_buffers(
        ngram_type, len(ngrams), [None, pa.py_buffer(ngrams.tobytes())]
    ).cast(pa.binary())


def compute_ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Compute the probability of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), UNSEEN_PROBABILITY)
    for start in reversed(range(ngrams.shape[1])):
        hashes, first_indices, ngram_indices = np.unique(
            hash_ngrams(ngrams[:, start:]), return_index=True, return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            hash_ngrams(ngrams[first_indices, start:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs.get(context_hashes, 1.0)[context_indices][
                ngram_indices
            ]
            model_probs += model.shares.get(hashes, 0.0)[ngram_indices]
    return probs


def contains_letters(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts], bool)


def count_ngrams(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and their counts for each block of ``texts``."""
    for block in _iter_ngram_blocks(_encode_texts(texts, order)[0], order):
        not_padding = _is_not_padding(block.distinct)
        yield block.distinct[not_padding], np.bincount(block.numbers)[not_padding]


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (rows) under each model (columns), and each text's character count."""
    code_points, text_starts = _encode_texts(texts, order)
    bits = np.zeros((len(texts), len(models)))
    block_offset = 0
    for block in _iter_ngram_blocks(code_points, order):
        costs = -np.log2(
            compute_ngram_probabilities(models, block.distinct)
        ) * _is_not_padding(block.distinct)
        _accumulate_bits(bits, costs, block, text_starts - block_offset)
        block_offset += len(block.numbers)
    char_counts = np.diff(text_starts, append=len(code_points)) - order
    return (bits / np.maximum(char_counts, 1)[:, None]).round(9), char_counts


def score_known_ngrams(
    known_costs: NgramCosts, texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's total bits for known n-grams, character count, and unknown n-grams (``gram``, ``times``)."""
    code_points, text_starts = _encode_texts(texts, order)
    bits = np.zeros((len(texts), known_costs.bits.shape[1]))
    block_offset = 0
    text_index_chunks = []
    unknown_chunks = []
    for block in _iter_ngram_blocks(code_points, order):
        hashes = hash_ngrams(block.distinct)
        costs = np.zeros((bits.shape[1], len(block.distinct)))
        indices = np.searchsorted(known_costs.keys, hashes)
        is_known = np.searchsorted(known_costs.keys, hashes, "right") > indices
        costs[:, is_known] = known_costs.bits[indices[is_known]].T
        _accumulate_bits(bits, costs, block, text_starts - block_offset)

        unknown_positions = np.flatnonzero(
            (_is_not_padding(block.distinct) & ~is_known)[block.numbers]
        )
        text_indices = (
            np.searchsorted(text_starts, block_offset + unknown_positions, "right") - 1
        )
        pair_keys, counts = np.unique(
            text_indices * len(hashes) + block.numbers[unknown_positions],
            return_counts=True,
        )
        text_index_chunks.append(pair_keys // len(hashes))
        ngrams = ngrams_to_arrow(block.distinct[pair_keys % len(hashes)])
        unknown_chunks.append(
            pa.StructArray.from_arrays([ngrams, counts], ["gram", "times"])
        )
        block_offset += len(block.numbers)
    offsets = np.searchsorted(
        np.concatenate(text_index_chunks), np.arange(len(texts) + 1)
    ).astype(np.int32)
    return (
        bits,
        np.diff(text_starts, append=len(code_points)) - order,
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(unknown_chunks)),
    )


def _accumulate_bits(
    bits: np.ndarray, costs: np.ndarray, block: NgramBlock, text_starts: np.ndarray
) -> None:
    """Add a block's n-gram ``costs`` to each text's ``bits`` in place. ``text_starts`` are relative to the block."""
    text_slice = slice(
        np.searchsorted(text_starts, 0, "right") - 1,
        np.searchsorted(text_starts, len(block.numbers)),
    )
    for model_index, model_costs in enumerate(costs):
        bits[text_slice, model_index] += np.add.reduceat(
            model_costs[block.numbers], np.maximum(text_starts[text_slice], 0)
        )


def _encode_texts(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as one code point array, along with each text's start offset.

    Words are lower-cased and followed by a single space. Each text is left-padded with ``order`` spaces.
    """
    joined = "".join(f"{' ' * order}{text} " for text in texts)
    code_points = _build_normalization_table().take(
        np.frombuffer(joined.encode("utf-32-le"), CODE_POINT_DTYPE)
    )
    text_starts = np.cumsum([0, *(order + len(text) + 1 for text in texts[:-1])])
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[text_starts[:, None] + np.arange(order)] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points[keep_indices], np.searchsorted(keep_indices, text_starts)


def _is_not_padding(ngrams: np.ndarray) -> np.ndarray:
    """Mask out n-grams ending in two spaces. These end in padding, which is context only and is not predicted."""
    return (ngrams[:, -1] != _SPACE) | (ngrams[:, -2] != _SPACE)


def _iter_ngram_blocks(code_points: np.ndarray, order: int) -> Iterator[NgramBlock]:
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    for start in range(0, len(windows), _POSITIONS_PER_BLOCK):
        ngrams = windows[start : start + _POSITIONS_PER_BLOCK]
        encoded = pa.array(hash_ngrams(ngrams)).dictionary_encode()
        dictionary_indices = encoded.indices.to_numpy().astype(np.intp)
        distinct_positions = np.empty(len(encoded.dictionary), np.intp)
        distinct_positions[dictionary_indices] = np.arange(len(ngrams))
        yield NgramBlock(ngrams[distinct_positions], dictionary_indices)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lower-cases letters and combining marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, CODE_POINT_DTYPE)
    for code_point in range(0x40000):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
