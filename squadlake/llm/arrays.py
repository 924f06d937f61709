"""Array helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are runs of ASCII letters, digits and any characters beyond ASCII.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTE_TABLE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenisedTexts(NamedTuple):
    """The words of some texts: text i has ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """The words as numbers in another vocabulary, -1 where it lacks them."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Splits texts into words, with A-Z in lower case."""
    data, bounds = flatten_bytes(texts)
    raw = data.tobytes()
    inside = np.frombuffer(raw.translate(_WORD_BYTE_TABLE), bool)
    continues = np.zeros(len(raw) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[bounds] = False
    firsts = np.flatnonzero(inside & ~continues[:-1])
    lasts = np.flatnonzero(inside & ~continues[1:])
    letters = raw.translate(_LOWERCASE_TABLE, _SEPARATORS)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lasts - firsts + 1)),
        pa.py_buffer(letters),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(firsts), buffers
    ).dictionary_encode()
    return TokenisedTexts(
        words.indices.to_numpy(), np.searchsorted(firsts, bounds), words.dictionary
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds between the texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def slice_by_size(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cuts ``texts`` into slices of at most ``size`` bytes plus one text."""
    row_overhead = 64
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + row_overhead)[:-1]
    cuts = np.flatnonzero(np.diff(starts // size)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[start:stop]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Recuts batches sorted by ``key`` into tables of ``n_rows`` plus the rest of the last key."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held[key].to_numpy()
        while len(keys) > n_rows and keys[n_rows - 1] != keys[-1]:
            cut = int(np.searchsorted(keys, keys[n_rows - 1], side="right"))
            yield held[:cut]
            held, keys = held[cut:], keys[cut:]
    if held is not None and len(held):
        yield held
