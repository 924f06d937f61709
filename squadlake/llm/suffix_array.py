"""Word-level suffix array with binary search over one shard of documents."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from squadlake.llm.arrays import TokenisedTexts, mark_run_starts


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` words match, with their suffix array row ranges."""

    length: int
    suffixes: np.ndarray
    first_rows: np.ndarray
    stop_rows: np.ndarray


class SuffixArray:
    """Sorted suffixes of all texts. A unique sentinel ends each text, so no match spans texts."""

    def __init__(self, words: TokenisedTexts):
        self.words = words
        self._n_marks = len(words.counts)
        ids = words.ids.astype(np.int64) + self._n_marks
        self._symbols = np.insert(ids, words.bounds[1:], np.arange(self._n_marks))
        self._text_starts = words.bounds[:-1] + np.arange(self._n_marks)
        self._order = sort_suffixes(self._symbols)

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset at which each row's suffix starts."""
        positions = self._order[rows]
        text_indices = np.searchsorted(self._text_starts, positions, side="right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def search(
        self, queries: TokenisedTexts, min_prune_length: float = math.inf
    ) -> Iterator[SuffixMatches]:
        """Yield each query suffix's matching row range, narrowing word by word until none match.

        Once the match length reaches ``min_prune_length``, a suffix is pruned if all its matches
        are contained in those of the suffix that starts one word earlier.
        """
        ids = queries.ids_in(self.words.vocabulary)
        query_symbols = np.where(ids < 0, -1, ids + self._n_marks)
        query_ends = queries.bounds[1:][queries.owners]
        suffixes = np.flatnonzero(ids >= 0)
        start = np.zeros_like(suffixes)
        stop = np.full_like(suffixes, len(self._order))
        match_counts = np.zeros(len(ids), np.int64)
        length = 0
        while len(suffixes):
            symbols = query_symbols[suffixes + length]
            prev_match_counts = stop - start
            start = self._lower_bound(start, stop, length, symbols)
            stop = self._lower_bound(start, stop, length, symbols + 1)
            length += 1
            has_match = start < stop
            yield SuffixMatches(
                length, suffixes[has_match], start[has_match], stop[has_match]
            )
            can_extend = has_match & (suffixes + length < query_ends[suffixes])
            if length >= max(min_prune_length, 2):
                match_counts[suffixes] = stop - start
                can_extend &= match_counts[suffixes - 1] != prev_match_counts
                match_counts[suffixes] = 0
            suffixes = suffixes[can_extend]
            start = start[can_extend]
            stop = stop[can_extend]

    def _lower_bound(
        self, start: np.ndarray, stop: np.ndarray, depth: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the first row in each range whose symbol at ``depth`` is >= the target symbol."""
        low, high = start.copy(), stop.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self._symbols[self._order[middle] + depth] < symbols[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    order = np.arange(len(symbols))
    ranks = np.empty_like(order)
    tied, keys, depth = order.copy(), symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        order[tied] = suffixes
        is_run_start = mark_run_starts(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + depth]
        depth *= 2
    return order
