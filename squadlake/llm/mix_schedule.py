"""Assigns a source block to each slot of a data mix.

A shard's slots depend only on the seed and a few values per source, so each task computes them
independently.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from squadlake.llm.arrays import concat_ranges

SLOT_SCHEMA = "shard long, slot long, stream long, epoch long, block long, length long"
_FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, cap: float
) -> np.ndarray:
    """Allocates ``total`` by weight, redistributing any excess over ``cap`` times a size."""
    limits = cap * sizes.astype(float)
    targets = np.zeros(len(sizes))
    active = weights > 0
    while active.any():
        targets[active] = (
            max(total - targets[~active].sum(), 0)
            * weights[active]
            / weights[active].sum()
        )
        over_limit = active & (targets > limits)
        if not over_limit.any():
            break
        targets[over_limit] = limits[over_limit]
        active &= ~over_limit
    return targets


class MixSchedule(NamedTuple):
    """A schedule that samples ``quotas`` tokens from streams of ``sizes`` tokens, one per source.

    Streams are read in epochs. Each epoch visits the full blocks in its own shuffled order and ends
    with the trailing partial block. The last sampled block is truncated to the quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def n_draws(self) -> np.ndarray:
        """The number of blocks sampled from each stream."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._n_blocks(self.sizes) + self._n_blocks(remainder)

    @property
    def n_shards(self) -> int:
        return -(-int(self.n_draws.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        """Returns one shard's slot assignments as rows matching `SLOT_SCHEMA`."""
        prior_counts, counts = self._counts(shard)
        streams = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[streams]
        epochs, positions = np.divmod(
            concat_ranges(prior_counts, counts), self._n_blocks(sizes)
        )
        n_full_blocks = sizes // self.block_tokens
        keys = _splitmix64(
            _splitmix64(streams + (self.seed << 32)) + epochs.astype(np.uint64)
        )
        blocks = positions.copy()
        is_full = positions < n_full_blocks
        blocks[is_full] = permute(
            positions[is_full], n_full_blocks[is_full], keys[is_full]
        )
        remaining = (
            np.minimum(self.quotas[streams] - epochs * sizes, sizes)
            - positions * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(streams), shard),
                "slot": self._random(shard, shard + 1).permutation(len(streams)),
                "stream": streams,
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(remaining, self.block_tokens),
            }
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Returns per-stream block counts for all preceding shards combined and for this shard.

        Bisects the shard range down to a single shard, sampling counts for the left half and
        assigning the remainder to the right. Counts are random but sum exactly to the quotas.
        """
        counts = self.n_draws
        prior_counts = np.zeros_like(counts)
        start, stop = 0, self.n_shards
        while stop - start > 1:
            mid = (start + stop) // 2
            n_slots = (mid - start) * self.shard_blocks
            left_counts = _sample_capped_multinomial(
                self._random(start, stop), n_slots, counts
            )
            if shard < mid:
                counts, stop = left_counts, mid
            else:
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
                start = mid
        return prior_counts, counts

    def _random(self, start_shard: int, stop_shard: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, start_shard, stop_shard])

    def _n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        return -(-n_tokens // self.block_tokens)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Maps each index through a pseudorandom permutation of range(size) determined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = _splitmix64(key)
            left, right = right, left ^ (_splitmix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, capacities: np.ndarray
) -> np.ndarray:
    """Samples counts in proportion to ``capacities``, resampling any overflow."""
    counts = np.zeros_like(capacities)
    while n_unfilled := n_slots - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Applies one step of the SplitMix64 generator, using its standard constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
