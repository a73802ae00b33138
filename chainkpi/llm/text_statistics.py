"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from chainkpi.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    sliced_udf,
    make_struct_array,
    flatten_bytes,
)
from chainkpi.llm.words import RollingHash, WordSpans, mix64, split_by_mask, split_words

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:'\"()-",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "nonword_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
_SHORT_WORD_BYTES = 3
# Repeated words are counted within windows of this size. Over a full text, the ratio would grow with its length.
_WINDOW_WORDS = 100
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


def text_statistics(text: Column) -> Column:
    """Return a struct with a double field for each of `STATISTICS`. All are 0 for a null or empty text."""
    return sliced_udf(measure, ", ".join(f"{name} double" for name in STATISTICS))(text)


def measure(texts: pa.Array) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    words = split_words(texts, fold_case=True)
    lines = split_by_mask(data, offsets, (data != 0x0A) & (data != 0x0D))
    word_counts = np.diff(words.offsets)
    line_counts = np.diff(lines.offsets)
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigrams = RollingHash(words.hashes).hash(
        concat_ranges(words.offsets[:-1], trigram_counts), 3
    )
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    word_positions = concat_ranges(np.zeros_like(word_counts), word_counts)
    windowed_hashes = mix64(
        words.hashes + (word_positions // _WINDOW_WORDS).astype(np.uint64)
    )
    byte_shares = {
        name: _safe_divide(
            histograms[:, list(characters.encode())].sum(axis=1), np.diff(offsets)
        )
        for name, characters in _BYTE_CLASSES.items()
    }
    return make_struct_array(
        **byte_shares,
        words=word_counts.astype(float),
        mean_word_bytes=_mean_per_text(words.ends - words.starts, words),
        short_word_share=_mean_per_text(
            words.ends - words.starts <= _SHORT_WORD_BYTES, words
        ),
        nonword_share=_mean_per_text(
            ~_IS_LETTER[data[words.starts]] & ~_IS_LETTER[data[words.ends - 1]], words
        ),
        top_word_share=_safe_divide(
            _count_duplicates(words.hashes, word_counts)[1], word_counts
        ),
        doubled_word_share=_mean_per_text(
            (words.hashes == np.roll(words.hashes, 1)) & (word_positions > 0), words
        ),
        repeated_word_share=_safe_divide(
            _count_duplicates(windowed_hashes, word_counts)[0], word_counts
        ),
        repeated_trigram_share=_safe_divide(
            _count_duplicates(trigrams, trigram_counts)[0], trigram_counts
        ),
        words_per_line=_safe_divide(word_counts, line_counts),
        repeated_line_share=_safe_divide(
            _count_duplicates(lines.hashes, line_counts)[0], line_counts
        ),
        finished_line_share=_mean_per_text(
            np.isin(data[lines.ends - 1], list(b'.!?"')), lines
        ),
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _mean_per_text(values: np.ndarray, spans: WordSpans) -> np.ndarray:
    return _safe_divide(
        np.diff(lengths_to_offsets(values)[spans.offsets]), np.diff(spans.offsets)
    )


def _count_duplicates(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate hashes and highest hash frequency. Text i has ``counts[i]`` hashes."""
    text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
    run_bounds = run_offsets(
        np.sort((text_indices << 44) | (hashes >> 20).view(np.int64))
    )
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, text_indices[run_bounds[:-1]], np.diff(run_bounds))
    return (
        counts - np.bincount(text_indices[run_bounds[:-1]], minlength=len(counts)),
        max_frequencies,
    )
