"""Find pairs of 64-bit values within a given Hamming distance using a binary trie self-join.

Sorted values form an implicit trie: a node is the range of values that share a prefix, and it
splits into two children where the next bit changes from 0 to 1. The search traverses pairs of
nodes, tracking the Hamming distance between their prefixes, and prunes a pair as soon as that
distance exceeds the maximum.
"""

from collections.abc import Iterator

import numpy as np

from squadlake.llm.arrays import lengths_to_offsets, mark_run_starts

# Maximum number of node pairs expanded at once; the rest stay on the stack.
_PAIRS_PER_BATCH = 1 << 15


def find_close_pairs(
    trie_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs in the same trie within ``max_distance`` bits.

    ``trie_ids`` identifies each value's trie. Values in a trie must be contiguous, unsigned and
    sorted.
    """
    zeros_before = [
        lengths_to_offsets((values >> np.uint64(bit)) & np.uint64(1) == 0)
        for bit in range(64)
    ]
    starts = np.flatnonzero(mark_run_starts(trie_ids))
    stops = np.append(starts, len(values))[1:]
    stack = [(63, np.stack([starts, stops, starts, stops, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        a, a_stop, b, b_stop, _ = pairs
        # When neither node can branch further, compare the full values directly.
        is_leaf_pair = (
            (a_stop - a == 1) & (b_stop - b == 1) if bit >= 0 else np.ones(len(a), bool)
        )
        a, b = a[is_leaf_pair], b[is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (
                    bit - 1,
                    _expand_node_pairs(
                        pairs[:, ~is_leaf_pair], zeros_before[bit], max_distance
                    ),
                )
            )


def find_connected_components(
    trie_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each value with the smallest index reachable through close pairs in its trie."""
    roots = np.arange(len(values))
    for a, b in find_close_pairs(trie_ids, values, max_distance):
        while (needs_union := roots[a] != roots[b]).any():
            a = roots[a[needs_union]]
            b = roots[b[needs_union]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _expand_node_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    a, a_stop, b, b_stop, distances = pairs
    a_split = a + zeros_before[a_stop] - zeros_before[a]
    b_split = b + zeros_before[b_stop] - zeros_before[b]
    children = np.concatenate(
        [
            [a, a_split, b, b_split, distances],
            [a_split, a_stop, b_split, b_stop, distances],
            [a, a_split, b_split, b_stop, distances + 1],
            [a_split, a_stop, b, b_split, distances + 1],
        ],
        axis=1,
    )
    a, a_stop, b, b_stop, distances = children
    # A node paired with itself yields both the (0, 1) and (1, 0) child pairs; a <= b keeps one.
    return children[
        :, (distances <= max_distance) & (a < a_stop) & (b < b_stop) & (a <= b)
    ]
