"""Vectorised word splitting and 64-bit hashing of words and word n-grams over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chainkpi.llm.batches import lengths_to_offsets, concat_ranges, flatten_bytes

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word hashes and byte ranges in the concatenated texts. Text i has the words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, fold_case: bool = False) -> WordSpans:
    """Split texts on ASCII whitespace. `fold_case` lowercases ASCII letters only."""
    data, offsets = flatten_bytes(texts)
    if fold_case:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    return split_by_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_by_mask(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> WordSpans:
    """Return the spans of consecutive bytes where `mask` is true. Spans never cross text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask > is_continuation[:-1])
    ends = np.flatnonzero(mask > is_continuation[1:]) + 1
    return WordSpans(
        hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks, so that most words need only one step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.astype(np.uint64) * np.uint64(_HASH_BASE))

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], extra_chunk_counts) + 8 * concat_ranges(
        np.ones_like(extra_chunk_counts), extra_chunk_counts
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(
            positions, np.repeat(ends[long_spans], extra_chunk_counts) - positions
        ),
        lengths_to_offsets(extra_chunk_counts)[:-1],
    )
    return hashes


class RollingHash:
    """A polynomial rolling hash that hashes any contiguous range of word hashes in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
