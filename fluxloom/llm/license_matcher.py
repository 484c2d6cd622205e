"""Find the spans of a single text that align with licence templates.

A span starts and ends with a template word, and patience alignment matches the words in between.
Its *score* is the reward for matched words minus a penalty for each inserted word and sentence
break. A span is accepted if it scores at least ``min_coverage`` of the template's maximum score.
This bounds the span length by the template length, so matching is linear in the text length.

The result is equivalent to aligning every window, but best-first search skips most alignments.
Candidate starts and complete spans share one heap, ordered by a lower bound on their cost, and are
discarded if they overlap a better match that has already been selected.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from fluxloom.llm.license_templates import FILLER_WORDS, LicenseTemplate
from fluxloom.llm.patience import Pair, align

# Reward per matched word, followed by the insertion penalties. Filler covers common notice wording,
# numbers and single letters. A word substituted for a missing one incurs no extra penalty.
_MATCHED = 24
_FILLER = 1
_OTHER_WORD = 8
_SENTENCE = 24

_WORD_PATTERN = re.compile(r"\w+")
# A blank line, or end punctuation that neither follows a single letter ("e.g.") nor precedes a number.
_SENTENCE_END_PATTERN = re.compile(r"""\n\s*\n|(?<!\b[^\W\d])[.!?]["')]*\s(?!\d)""")


class _CompiledTemplate:
    """A tokenized template with its precomputed acceptance thresholds."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license, self.terms, text, required = template
        self.words = _words(text)
        self.sentences = _sentence_numbers(text)
        if len(self.words) < 2:
            raise ValueError(f"a template of {self.license} has fewer than two words")
        self.bag = Counter(self.words)
        self.required = [_to_padded_phrase(_words(phrase)) for phrase in required]
        self.min_worth = ceil(min_coverage * _MATCHED * len(self.words) - 1e-9)
        self.n_needed = ceil(self.min_worth / _MATCHED)
        self.max_span = (
            len(self.words) + (_MATCHED * len(self.words) - self.min_worth) // _FILLER
        )

    def cost(self, n_matched: int, penalty: int = 0) -> int | None:
        """Return a match's ranking cost (lower is better), or None if its score is too low."""
        score = _MATCHED * n_matched - penalty
        return (
            _MATCHED * (len(self.words) - n_matched) - score
            if score >= self.min_worth
            else None
        )


class _CandidateSpan(NamedTuple):
    """A candidate match. ``cost`` is a lower bound until it has a ``closing`` and is aligned."""

    cost: int
    pattern: int
    opening: Pair
    closing: Pair | tuple[()] = ()
    n_matched: int = 0


class LicenseMatcher:
    """Matches templates against individual texts. The scan caches one instance per worker."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.patterns = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self._uses: dict[str, list[int]] = defaultdict(list)
        for index, pattern in enumerate(self.patterns):
            for word in pattern.words:
                self._uses[word].append(index)
        self.vocabulary = frozenset(self._uses)

    def find(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """Return the licence, terms, coverage, start and end of each match, in text order."""
        words = _words(text)
        # Prefilter: a template cannot match if too few of its words occur anywhere in the text.
        overlap_counts = Counter(
            index
            for word in self.vocabulary.intersection(words)
            for index in self._uses[word]
        )
        pattern_indices = [
            index
            for index, n in overlap_counts.items()
            if n >= self.patterns[index].n_needed
        ]
        if not pattern_indices:
            return []

        selected = sorted(
            _TextSearch(self, text, words).best(pattern_indices),
            key=lambda span: span.opening,
        )
        endpoints = {
            pair[0] for span in selected for pair in (span.opening, span.closing)
        }
        word_spans = {
            i: word.span()
            for i, word in enumerate(_WORD_PATTERN.finditer(text))
            if i in endpoints
        }
        matches = []
        for _, index, (first, _), (last, _), n_matched in selected:
            pattern = self.patterns[index]
            char_span = (word_spans[first][0], word_spans[last][1])
            matches.append(
                (
                    pattern.license,
                    pattern.terms,
                    n_matched / len(pattern.words),
                    *char_span,
                )
            )
        return matches


class _TextSearch:
    """Search state for one text, with a positional index of the template words it contains."""

    def __init__(self, matcher: LicenseMatcher, text: str, words: list[str]):
        self._patterns = matcher.patterns
        self._vocabulary = matcher.vocabulary
        self._words = words
        self._sentences = _sentence_numbers(text)
        self._places: dict[str, list[int]] = defaultdict(list)
        for position, word in enumerate(words):
            if word in self._vocabulary:
                self._places[word].append(position)

    def best(self, pattern_indices: list[int]) -> Iterator[_CandidateSpan]:
        """Yield accepted spans best first, skipping any that overlap an already selected span."""
        heap = [
            candidate
            for index in pattern_indices
            for candidate in self._openings(index)
        ]
        heapify(heap)
        covered = bytearray(len(self._words))
        while heap:
            candidate = heappop(heap)
            span = slice(
                candidate.opening[0], (candidate.closing or candidate.opening)[0] + 1
            )
            if 1 in covered[span]:
                continue
            if candidate.n_matched:
                covered[span] = b"\1" * (span.stop - span.start)
                yield candidate
                continue
            for refined in (
                self._aligned(candidate)
                if candidate.closing
                else self._closings(candidate)
            ):
                heappush(heap, refined)

    def _openings(self, index: int) -> Iterator[_CandidateSpan]:
        """Yield candidate starts: template prefix words with enough template words in range."""
        pattern = self._patterns[index]
        words = self._words
        positions = sorted(
            position for word in pattern.bag for position in self._places[word]
        )
        prefix = pattern.words[: len(pattern.words) - pattern.n_needed + 1]
        missing_counts = dict(pattern.bag)
        n_present = 0
        end = 0
        for first in positions:
            while end < len(positions) and positions[end] < first + pattern.max_span:
                n_present += missing_counts[words[positions[end]]] > 0
                missing_counts[words[positions[end]]] -= 1
                end += 1
            if n_present >= pattern.n_needed:
                for offset in (
                    i for i, word in enumerate(prefix) if word == words[first]
                ):
                    cost = pattern.cost(len(pattern.words) - offset)
                    yield _CandidateSpan(cost, index, (first, offset))
            missing_counts[words[first]] += 1
            n_present -= missing_counts[words[first]] > 0

    def _closings(self, candidate: _CandidateSpan) -> Iterator[_CandidateSpan]:
        pattern, (first, offset) = self._patterns[candidate.pattern], candidate.opening
        for end in range(offset + max(pattern.n_needed, 2) - 1, len(pattern.words)):
            positions = self._places[pattern.words[end]]
            window_end = first + pattern.max_span
            for last in positions[
                bisect_right(positions, first) : bisect_left(positions, window_end)
            ]:
                n_matched = min(last - first, end - offset) + 1
                cost = pattern.cost(n_matched, _FILLER * (last + 1 - first - n_matched))
                if cost is not None:
                    yield candidate._replace(cost=cost, closing=(last, end))

    def _aligned(self, candidate: _CandidateSpan) -> Iterator[_CandidateSpan]:
        """Align the candidate and yield it with its exact cost if it is accepted."""
        pattern = self._patterns[candidate.pattern]
        (first, offset), (last, end) = candidate.opening, candidate.closing
        words = self._words[first : last + 1]
        if not all(phrase in _to_padded_phrase(words) for phrase in pattern.required):
            return
        inner = align(words[1:-1], pattern.words[offset + 1 : end])
        pairs = [
            candidate.opening,
            *((first + 1 + i, offset + 1 + j) for i, j in inner),
            (last, end),
        ]
        penalty = sum(self._gap_price(pattern, *gap) for gap in pairwise(pairs))
        if (cost := pattern.cost(len(pairs), penalty)) is not None:
            yield candidate._replace(cost=cost, n_matched=len(pairs))

    def _gap_price(self, pattern: _CompiledTemplate, before: Pair, after: Pair) -> int:
        """Return the penalty for words and sentence breaks inserted between two matched words."""
        (i, j), (k, m) = before, after
        penalties = sorted(map(self._word_price, self._words[i + 1 : k]), reverse=True)
        n_breaks = self._sentences[k] - self._sentences[i]
        n_expected = pattern.sentences[m] - pattern.sentences[j]
        return sum(penalties[m - j - 1 :]) + _SENTENCE * max(n_breaks - n_expected, 0)

    def _word_price(self, word: str) -> int:
        is_boilerplate = word in self._vocabulary or word in FILLER_WORDS
        return (
            _FILLER
            if is_boilerplate or len(word) == 1 or word.isdecimal()
            else _OTHER_WORD
        )


def _words(text: str) -> list[str]:
    return (
        " ".join(_WORD_PATTERN.findall(text))
        .lower()
        .replace("licenc", "licens")
        .split()
    )


def _sentence_numbers(text: str) -> list[int]:
    sentences = enumerate(_SENTENCE_END_PATTERN.split(text))
    return [
        number
        for number, sentence in sentences
        for _ in _WORD_PATTERN.findall(sentence)
    ]


def _to_padded_phrase(words: list[str]) -> str:
    return f" {' '.join(words)} "
