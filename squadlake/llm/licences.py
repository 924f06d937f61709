"""Detect licence names and notices in texts, in a single pass and without a shuffle.

All templates are compiled into one word-level suffix automaton. Streaming a text through it gives
the longest template match ending at each word. A name is detected when a match contains all of it.
Long matches that appear in the same order in both the text and a notice are chained, so a notice
is still detected when copyright holders, versions or a few words differ.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrays import TokenisedTexts, runs, split_words
from squadlake.llm.frames import map_texts, with_struct_fields
from squadlake.llm.licence_templates import DEFAULT_TEMPLATES, LicenceTemplate
from squadlake.llm.suffix_automaton import SuffixAutomaton

# A licence name is weaker evidence than the licence text.
NAME_MATCH_SCORE = 0.5
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "template": pa.int32(),
        "template_start": pa.int64(),
        "template_stop": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licences": pa.list_(_FINDING_TYPE)})


def with_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = DEFAULT_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 30,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add n_words, the detected ``licences``, their sorted ``labels`` and the highest ``score``.

    Each finding has its word span in the text (start, stop), its template index and word span in
    that template, a label and a score. Matches of at least ``min_match`` words are chained across
    gaps of up to ``max_gap`` words. A chain's score is the fraction of its notice that it covers,
    and must be at least ``min_coverage``. When chains overlap, only the best is kept. Every
    occurrence of a licence name is a finding with the score `NAME_MATCH_SCORE`.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Texts
    without findings, including null and empty texts, get empty lists and a score of 0.
    """
    scanner = _LicenceScanner(templates, min_match, max_gap, min_coverage)
    scanned_df = with_struct_fields(docs, map_texts(scanner.scan, "text", _RESULT_TYPE))
    licences = F.col("licences")
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(licences["label"])),
            "score": F.coalesce(F.array_max(licences["score"]), F.lit(0.0)),
        }
    )


class _MatchChain(NamedTuple):
    """A chain of matches from ``start`` to ``stop`` covering ``n_covered`` words of a template."""

    start: int
    stop: int
    template: int
    template_start: int
    template_stop: int
    n_covered: int


class _LicenceScanner:
    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        if min(words.counts, default=2) < 2 or min_match < 2:
            raise ValueError("Templates and matches need at least two words")
        self._templates = list(templates)
        self._lengths = words.counts.tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._vocabulary = words.vocabulary
        self._pairs = np.unique(self._word_pairs(words, words.ids)[1])
        self._automaton = SuffixAutomaton(
            [words.ids[start:stop].tolist() for start, stop in pairwise(words.bounds)]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        ids = words.ids_in(self._vocabulary)
        # A match cannot span a bigram that is in no template, so only scan runs of known bigrams.
        positions, bigrams = self._word_pairs(words, ids)
        is_known_bigram = np.zeros(len(ids), bool)
        is_known_bigram[positions[np.isin(bigrams, self._pairs)]] = True
        starts, ends = runs(is_known_bigram)
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        matches_by_text = defaultdict(list)
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            word_offset = start - int(words.bounds[text_index])
            matches_by_text[text_index] += self._matches(
                ids[start : end + 1].tolist(), word_offset
            )
        findings = {
            text_index: self._findings(matches)
            for text_index, matches in matches_by_text.items()
            if matches
        }
        counts = enumerate(words.counts.tolist())
        return pa.array(
            [(count, findings.get(text_index, [])) for text_index, count in counts],
            _RESULT_TYPE,
        )

    def _word_pairs(
        self, words: TokenisedTexts, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and integer ids of bigrams of template words within each text."""
        is_text_start = np.zeros(len(ids) + 1, bool)
        is_text_start[words.bounds] = True
        positions = np.flatnonzero(
            (ids[:-1] >= 0) & (ids[1:] >= 0) & ~is_text_start[1:-1]
        )
        return (
            positions,
            ids[positions].astype(np.int64) * len(self._vocabulary)
            + ids[positions + 1],
        )

    def _matches(self, tokens: list[int], word_offset: int) -> Iterator[_MatchChain]:
        """Yield full name matches and maximal notice matches of at least ``min_match`` words."""
        steps = pairwise([*self._automaton.matching_statistics(tokens), (0, 0)])
        for stop, ((state, length), (_, next_length)) in enumerate(
            steps, word_offset + 1
        ):
            for template_index in self._automaton.wholes[state]:
                n_words = self._lengths[template_index]
                if self._templates[template_index].is_name and n_words <= length:
                    yield _MatchChain(
                        stop - n_words, stop, template_index, 0, n_words, n_words
                    )
            if length >= max(next_length, self._min_match):
                for template_index, end in self._automaton.ends[state]:
                    if not self._templates[template_index].is_name:
                        yield _MatchChain(
                            stop - length,
                            stop,
                            template_index,
                            end - length,
                            end,
                            length,
                        )

    def _findings(self, matches: list[_MatchChain]) -> list[tuple]:
        scored = [
            (match, NAME_MATCH_SCORE)
            for match in matches
            if self._templates[match.template].is_name
        ]
        chains = defaultdict(list)
        for match in matches:
            if not self._templates[match.template].is_name:
                chains[match.template].append(
                    self._best_chain(match, chains[match.template])
                )

        def coverage(chain: _MatchChain) -> float:
            return chain.n_covered / self._lengths[chain.template]

        candidates = (
            chain
            for template_chains in chains.values()
            for chain in template_chains
            if coverage(chain) >= self._min_coverage
        )
        is_covered = np.zeros(matches[-1].stop, bool)
        for chain in sorted(candidates, key=lambda c: -c.n_covered * coverage(c)):
            if not is_covered[chain.start : chain.stop].any():
                is_covered[chain.start : chain.stop] = True
                scored.append((chain, coverage(chain)))
        return sorted(
            (*chain[:-1], self._templates[chain.template].label, score)
            for chain, score in scored
        )

    def _best_chain(
        self, match: _MatchChain, previous_chains: list[_MatchChain]
    ) -> _MatchChain:
        """Return the highest-coverage chain that ends with ``match``."""
        best = match
        for chain in reversed(previous_chains):
            if match.start - chain.stop > self._max_gap:
                break
            gain = min(
                match.n_covered,
                match.stop - chain.stop,
                match.template_stop - chain.template_stop,
            )
            within_max_gap = match.template_start - chain.template_stop <= self._max_gap
            if gain > 0 and within_max_gap and chain.n_covered + gain > best.n_covered:
                best = chain._replace(
                    stop=match.stop,
                    template_stop=match.template_stop,
                    n_covered=chain.n_covered + gain,
                )
        return best
