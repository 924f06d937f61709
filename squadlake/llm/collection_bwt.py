"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for string collections.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). A *row* is a suffix, in sorted order. Its BWT entry is
the preceding symbol, and its LCP entry is the length of its longest common prefix with the previous
row. After step j the rows are all suffixes of up to j symbols. The next step inserts one longer
suffix per string: one sequential scan of the two files computes the insert positions and the LCP
values with the adjacent rows, and a second scan merges the new rows into the next pair of files.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from squadlake.llm.arrays import lengths_to_offsets

_Block = tuple[np.ndarray, np.ndarray]


class CollectionIndex(NamedTuple):
    """Each row's preceding symbol (0 if none), LCP and offset in the concatenated strings."""

    bwt: np.ndarray
    lcp: np.ndarray
    suffixes: np.ndarray


def build_index(
    symbols: np.ndarray,
    lengths: np.ndarray,
    filesystem: FileSystem,
    block_rows: int = 1 << 18,
) -> CollectionIndex:
    """Build the BWT, LCP array and suffix array for a collection of strings.

    ``symbols`` holds the concatenated strings as nonzero unsigned integers, and ``lengths`` holds
    their lengths. Each string ends in a unique sentinel that sorts before every symbol, so common
    prefixes never cross a string boundary. Intermediate files are written to ``filesystem`` and
    read ``block_rows`` rows at a time.
    """
    ends = lengths_to_offsets(lengths)[1:]
    padded = np.append(symbols, np.zeros(1, symbols.dtype))
    n_symbols = int(padded.max()) + 1

    def get_symbol_column(string_ids: np.ndarray, step: int) -> np.ndarray:
        return padded[
            np.where(lengths[string_ids] > step, ends[string_ids] - step - 1, -1)
        ]

    lcp_type = np.promote_types(np.int16, np.min_scalar_type(-2 - lengths.max()))
    files = _IndexFiles(filesystem, symbols.dtype, lcp_type, block_rows)
    string_ids = rows = np.arange(len(lengths))
    files.replace(
        [(get_symbol_column(string_ids, 0), np.zeros(len(lengths), lcp_type))]
    )
    for step in range(lengths.max()):
        is_active = lengths[string_ids] > step
        string_ids, rows = string_ids[is_active], rows[is_active]
        scan = _ExtensionScan(rows, n_symbols, lcp_type)
        for block in files.blocks():
            scan.read(*block)
        first_symbols = get_symbol_column(string_ids, step)
        order = np.argsort(first_symbols, kind="stable")
        rows = (
            len(lengths)
            + lengths_to_offsets(scan.counts[1:])[first_symbols - 1]
            + scan.ranks
        )[order]
        string_ids = string_ids[order]
        entries = (
            get_symbol_column(string_ids, step + 1),
            scan.above[order],
            scan.below[order],
        )
        files.replace(_merge_blocks(files.blocks(), files.n_rows, rows, *entries))

    bwt, lcp = map(np.concatenate, zip(*files.blocks()))
    return CollectionIndex(bwt, lcp, _recover_suffix_array(bwt, ends))


class _IndexFiles:
    """Block reader and writer for the current step's BWT and LCP files."""

    def __init__(
        self,
        filesystem: FileSystem,
        bwt_type: np.dtype,
        lcp_type: np.dtype,
        block_rows: int,
    ):
        self._folder = filesystem
        self._block_rows = block_rows
        self._bwt_type = bwt_type
        self._lcp_type = lcp_type
        self._step = self.n_rows = 0

    def blocks(self) -> Iterator[_Block]:
        open_input = self._folder.open_input_stream
        with open_input(f"bwt-{self._step}") as bwt, open_input(
            f"lcp-{self._step}"
        ) as lcp:
            for _ in range(0, self.n_rows, self._block_rows):
                yield self._read(bwt, self._bwt_type), self._read(lcp, self._lcp_type)

    def replace(self, blocks: Iterable[_Block]) -> None:
        open_output = self._folder.open_output_stream
        n_rows = 0
        with open_output(f"bwt-{self._step + 1}") as bwt, open_output(
            f"lcp-{self._step + 1}"
        ) as lcp:
            for symbols, prefix_lengths in blocks:
                bwt.write(symbols)
                lcp.write(prefix_lengths)
                n_rows += len(symbols)
        if self._step:
            self._folder.delete_file(f"bwt-{self._step}")
            self._folder.delete_file(f"lcp-{self._step}")
        self._step, self.n_rows = self._step + 1, n_rows

    def _read(self, stream, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            stream.read_buffer(self._block_rows * dtype.itemsize), dtype
        )


class _ExtensionScan:
    """Single-pass scan for the ranks and LCPs of sorted ``rows`` with their BWT symbols prepended.

    ``ranks`` counts the earlier rows with the same symbol. Once extended, the nearest such rows on
    either side become the new row's neighbours. Its LCP with each is the minimum LCP in between
    plus one, stored in ``above`` and ``below``, or 0 if there is no such row.
    """

    def __init__(self, rows: np.ndarray, n_symbols: int, lcp_type: np.dtype):
        self.counts = np.zeros(n_symbols, np.int64)
        self.ranks = np.zeros(len(rows), np.int64)
        self.above, self.below = np.zeros((2, len(rows)), lcp_type)
        self._rows, self._n_read = rows, 0
        self._unbounded = np.array([np.iinfo(lcp_type).max], lcp_type)
        # Per-symbol state carried across blocks: the minimum LCP since the symbol's last
        # occurrence, and the index of that occurrence in `rows` (-1 if absent).
        self._least_since = np.full(n_symbols, -1, lcp_type)
        self._waiting = np.full(n_symbols, -1)

    def read(self, bwt: np.ndarray, lcp: np.ndarray) -> None:
        active_indices = np.arange(
            *np.searchsorted(self._rows, [self._n_read, self._n_read + len(bwt)])
        )
        rows = self._rows[active_indices] - self._n_read
        symbols = bwt[rows]
        lcp = np.append(lcp, self._unbounded)

        by_symbol = np.argsort(bwt, kind="stable")
        alphabet = np.arange(len(self.counts), dtype=bwt.dtype)
        stops = np.searchsorted(bwt, alphabet, side="right", sorter=by_symbol)
        starts = np.append(0, stops[:-1])
        is_active = np.zeros(len(bwt), bool)
        is_active[rows] = True
        positions = np.empty_like(rows)
        positions[np.argsort(symbols, kind="stable")] = np.flatnonzero(
            is_active.take(by_symbol)
        )
        self.ranks[active_indices] = self.counts[symbols] + positions - starts[symbols]

        is_first = positions == starts[symbols]
        is_last = positions + 1 == stops[symbols]
        lcp_above = _compute_range_minima(
            lcp, np.where(is_first, -1, by_symbol[positions - 1]), rows
        )
        self.above[active_indices] = 1 + np.where(
            is_first, np.minimum(lcp_above, self._least_since[symbols]), lcp_above
        )
        self.below[active_indices[~is_last]] = 1 + _compute_range_minima(
            lcp, rows[~is_last], by_symbol[positions[~is_last] + 1]
        )

        block_symbols = np.flatnonzero(starts < stops)
        pending_symbols = block_symbols[self._waiting[block_symbols] >= 0]
        leading_min_lcp = _compute_range_minima(
            lcp, np.full(len(pending_symbols), -1), by_symbol[starts[pending_symbols]]
        )
        self.below[self._waiting[pending_symbols]] = 1 + np.minimum(
            self._least_since[pending_symbols], leading_min_lcp
        )

        self._waiting[block_symbols] = -1
        self._waiting[symbols[is_last]] = active_indices[is_last]
        self._least_since = np.minimum(self._least_since, lcp.min())
        block_end = np.full(len(block_symbols), len(bwt) - 1)
        self._least_since[block_symbols] = _compute_range_minima(
            lcp, by_symbol[stops[block_symbols] - 1], block_end
        )
        self.counts += stops - starts
        self._n_read += len(bwt)


def _compute_range_minima(
    lcp: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each row range, with exclusive lower and inclusive upper bounds."""
    # In reverse order the gaps between ranges are empty, so reduceat does not scan them.
    edges = np.column_stack([lower_bounds[::-1], upper_bounds[::-1]]).ravel() + 1
    return np.minimum.reduceat(lcp, edges)[::2][::-1]


def _merge_blocks(
    blocks: Iterable[_Block],
    n_old_rows: int,
    rows: np.ndarray,
    symbols: np.ndarray,
    lcp_above: np.ndarray,
    lcp_below: np.ndarray,
) -> Iterator[_Block]:
    """Yield merged blocks, inserting each new row into the block of the next existing row."""
    next_old_rows = np.minimum(rows - np.arange(len(rows)), n_old_rows - 1)
    n_read = 0
    for old_bwt, old_lcp in blocks:
        start, stop = np.searchsorted(next_old_rows, [n_read, n_read + len(old_bwt)])
        new_rows = rows[start:stop] - n_read - start
        is_old = np.ones(len(old_bwt) + len(new_rows), bool)
        is_old[new_rows] = False
        bwt = np.empty(len(is_old), old_bwt.dtype)
        lcp = np.empty(len(is_old) + 1, old_lcp.dtype)
        bwt[is_old], bwt[new_rows] = old_bwt, symbols[start:stop]
        lcp[:-1][is_old], lcp[new_rows + 1], lcp[new_rows] = (
            old_lcp,
            lcp_below[start:stop],
            lcp_above[start:stop],
        )
        yield bwt, lcp[:-1]
        n_read += len(old_bwt)


def _recover_suffix_array(bwt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover the suffix array by traversing each string backwards with the LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    suffixes = np.empty(len(bwt), np.int64)
    rows, positions = np.arange(len(ends)), ends
    while len(rows):
        suffixes[rows] = positions
        has_predecessor = bwt[rows] > 0
        rows = lf_mapping[rows[has_predecessor]]
        positions = positions[has_predecessor] - 1
    return suffixes
