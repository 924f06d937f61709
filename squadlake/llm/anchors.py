"""Split texts into overlapping chunks so that identical windows map to chunks with the same anchor.

A window's *anchor* is its minimizer: the substring with the smallest hash among its ``reach``
substrings of length ``window - reach + 1``. It depends only on the window's bytes, and adjacent
windows usually share it. A *chunk* is a maximal run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator

import numpy as np

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15


class AnchorChunker:
    def __init__(self, window: int, reach: int):
        self.window, self.reach = window, reach
        n_bytes = _WINDOWS_PER_BATCH + window
        self._powers = np.cumprod(np.full(n_bytes + 1, _ROLLING_HASH_BASE, np.uint64))[
            1:
        ]
        self._inverse_powers = np.cumprod(
            np.full(n_bytes, pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(n_bytes, dtype=np.uint64)
        self._place_bits = np.uint64((1 << n_bytes.bit_length()) - 1)

    def pieces(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield arrays with one column per chunk and the rows start, stop, anchor_at and anchor.

        Each window belongs to exactly one chunk. ``anchor_at`` is the anchor's offset from the
        start of the chunk, and ``anchor`` is its hash.
        """
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH):
            hashes = self._hashes(
                data[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
            )
            minimizers = self._sliding_minimum(
                hashes & ~self._place_bits | self._places[: len(hashes)]
            )
            boundaries = np.concatenate(
                [
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                ]
            )
            starts = boundaries[:-1]
            stops = boundaries[1:] + self.window - 1
            anchor_positions = (minimizers[starts] & self._place_bits).view(np.int64)
            anchor_hashes = hashes[anchor_positions].view(np.int64)
            yield np.array(
                [
                    starts + offset,
                    stops + offset,
                    anchor_positions - starts,
                    anchor_hashes,
                ]
            )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of every anchor-length substring."""
        anchor_length = self.window - self.reach + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * self._inverse_powers[: len(prefix_sums) - anchor_length]

    def _sliding_minimum(self, values: np.ndarray) -> np.ndarray:
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            values = np.minimum(values[:-step], values[step:])
            width += step
        return values
