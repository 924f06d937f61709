"""Language- and topic-independent text features for quality scoring."""

import string

import numpy as np
import pyarrow as pa

from squadlake.llm.arrays import (
    TokenisedTexts,
    mark_run_starts,
    flatten_bytes,
    split_words,
)

# Each byte class has a ratio feature. Control characters form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\r\n",
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_TABLE = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ]
)
# Each threshold has a smooth step feature that rises as a text's word count crosses it.
_LENGTH_THRESHOLDS = np.array([2, 5, 10, 20, 30, 50, 100, 300, 1000, 5000])
_NGRAM_SIZES = (1, 2, 3, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

N_FEATURES = (
    (len(_BYTE_CLASSES) + 1) + len(_LENGTH_THRESHOLDS) + 2 * len(_NGRAM_SIZES) + 2
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `N_FEATURES` values in [0, 1] per text, computed from that text alone."""
    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    words = split_words(texts)
    n_words = words.counts[:, None].astype(float)
    return np.column_stack(
        [
            np.sqrt(_compute_byte_class_ratios(data, n_bytes)),
            n_words**3 / (n_words**3 + _LENGTH_THRESHOLDS**3.0),
            words.counts / np.maximum(n_bytes, 1),
            *_compute_repetition_features(words),
        ]
    )


def _compute_byte_class_ratios(data: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(n_bytes)) * n_classes, n_bytes)
        + _BYTE_CLASS_TABLE[data]
    )
    counts = np.bincount(bin_indices, minlength=len(n_bytes) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(n_bytes, 1)[:, None]


def _compute_repetition_features(words: TokenisedTexts) -> list[np.ndarray]:
    """Return repetition counts per text, normalised by word count.

    The first feature counts consecutive duplicate words. Each n-gram size adds two more: the
    repeats of all n-grams, and the repeats of the most frequent one.
    """
    n_texts = len(words.counts)
    text_indices = words.owners
    repeats_previous = ~mark_run_starts(words.ids) & ~mark_run_starts(text_indices)
    counts = [np.bincount(text_indices[repeats_previous], minlength=n_texts)]
    word_ids = words.ids.astype(np.uint64)
    ngram_hashes = text_indices.astype(np.uint64)
    for n in range(1, max(_NGRAM_SIZES) + 1):
        last_words = word_ids[n - 1 :]
        ngram_hashes = ngram_hashes[: len(last_words)] * _HASH_MULTIPLIER + last_words
        if n in _NGRAM_SIZES:
            valid_starts = np.flatnonzero(
                text_indices[: len(ngram_hashes)] == text_indices[n - 1 :]
            )
            order = valid_starts[np.argsort(ngram_hashes[valid_starts])]
            run_starts = np.flatnonzero(mark_run_starts(ngram_hashes[order]))
            n_repeats = np.diff(run_starts, append=len(order)) - 1
            run_text_indices = text_indices[order[run_starts]]
            max_repeats = np.zeros(n_texts, np.int64)
            np.maximum.at(max_repeats, run_text_indices, n_repeats)
            counts += [np.bincount(run_text_indices, n_repeats, n_texts), max_repeats]
    return [count / np.maximum(words.counts, 1) for count in counts]
