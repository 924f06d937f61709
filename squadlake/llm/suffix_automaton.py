"""Generalised suffix automaton that recognises every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton over sequences of non-negative integer tokens.

    Each state represents the substrings that share the same end positions. ``ends[state]`` lists
    those positions as (sequence index, prefix length). ``wholes[state]`` lists the sequences that
    occur in full as a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        prefixes, state = [], 0
        for sequence_index, sequence in enumerate(sequences):
            for n_tokens, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, n_tokens)))
            # Append a sentinel that occurs in no text, so matches cannot span sequences.
            state = self._extend(state, -1 - sequence_index)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, end_position in prefixes:
            while state:
                self.ends[state].append(end_position)
                state = self._links[state]
        self.wholes: list[list[int]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            *_, (state, _) = self.matching_statistics(sequence)
            self.wholes[state].append(sequence_index)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self.wholes[state] += self.wholes[self._links[state]]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        """Append a token to the text ending at ``state`` and return the new end state."""
        new_state = self._add({}, 0, self._lengths[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            next_state = self._links[new_state] = self._moves[state][token]
            if self._lengths[next_state] > self._lengths[state] + 1:
                transitions = dict(self._moves[next_state])
                clone = self._add(
                    transitions, self._links[next_state], self._lengths[state] + 1
                )
                self._links[next_state] = self._links[new_state] = clone
                while state >= 0 and self._moves[state].get(token) == next_state:
                    self._moves[state][token] = clone
                    state = self._links[state]
        return new_state

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
