"""Build a Boolean query over the trigrams that every match of a regular expression must contain.

The analysis follows R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8 bytes
with A-Z lowercased, so the same query works with and without ASCII case folding.
"""

from __future__ import annotations

from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Larger sets of alternatives are not selective enough to justify reading their posting lists.
MAX_ALTERNATIVES = 16


class Clause(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``parts``, each of which is a trigram or a nested clause."""

    needs_all: bool
    parts: tuple[Clause | bytes, ...]


ANY_TEXT = Clause(True, ())


class _PatternSummary(NamedTuple):
    """Summary of a subpattern: the set of strings it can match if that set is small, otherwise a trigram query."""

    exact: frozenset[bytes] | None
    query: Clause | bytes = ANY_TEXT

    def required(self) -> Clause | bytes:
        if self.exact is None:
            return self.query
        trigrams = (
            [text[i : i + 3] for i in range(len(text) - 2)]
            for text in sorted(self.exact)
        )
        return _any_of(map(_all_of, trigrams))


_EMPTY = _PatternSummary(frozenset([b""]))
_UNKNOWN = _PatternSummary(None)


def build_trigram_query(pattern: str) -> Clause | bytes:
    """Return a query that every matching text satisfies, or ANY_TEXT if the pattern requires no trigram."""
    return _summarize_sequence(_parser.parse(pattern)).required()


def _build_clause(needs_all: bool, parts: Iterable[Clause | bytes]) -> Clause | bytes:
    flattened: list[Clause | bytes] = []
    for part in parts:
        flattened += (
            part.parts
            if isinstance(part, Clause) and part.needs_all == needs_all
            else [part]
        )
    distinct = tuple(dict.fromkeys(flattened))
    return distinct[0] if len(distinct) == 1 else Clause(needs_all, distinct)


def _all_of(parts: Iterable[Clause | bytes]) -> Clause | bytes:
    return _build_clause(True, parts)


def _any_of(parts: Iterable[Clause | bytes]) -> Clause | bytes:
    parts = list(parts)
    return ANY_TEXT if ANY_TEXT in parts else _build_clause(False, parts)


def _summarize_sequence(nodes: Iterable[tuple]) -> _PatternSummary:
    return _summarize_concatenation(
        _summarize_node(opcode.name, argument) for opcode, argument in nodes
    )


def _summarize_concatenation(summaries: Iterable[_PatternSummary]) -> _PatternSummary:
    """Merge adjacent exact sets by Cartesian product, up to MAX_ALTERNATIVES, and AND the resulting segments."""
    segments, current = [], _EMPTY
    for summary in summaries:
        if summary.exact is None:
            segments += [current, summary]
            current = _EMPTY
        elif len(current.exact) * len(summary.exact) > MAX_ALTERNATIVES:
            segments.append(current)
            current = summary
        else:
            current = _PatternSummary(
                frozenset(
                    left + right for left in current.exact for right in summary.exact
                )
            )
    return (
        _PatternSummary(
            None, _all_of(segment.required() for segment in [*segments, current])
        )
        if segments
        else current
    )


def _summarize_alternation(branches: list[_PatternSummary]) -> _PatternSummary:
    if all(branch.exact is not None for branch in branches):
        union = frozenset().union(*(branch.exact for branch in branches))
        if len(union) <= MAX_ALTERNATIVES:
            return _PatternSummary(union)
    return _PatternSummary(None, _any_of(branch.required() for branch in branches))


def _summarize_repetition(
    min_repeats: int, max_repeats: int, body: _PatternSummary
) -> _PatternSummary:
    if (min_repeats, max_repeats) == (0, 1):
        return _summarize_alternation([_EMPTY, body])
    # Repetitions beyond the third add no new trigrams.
    copies = [body] * min(min_repeats, 3)
    return _summarize_concatenation(
        copies if len(copies) == max_repeats else [*copies, _UNKNOWN, *copies]
    )


def _summarize_node(opcode: str, argument) -> _PatternSummary:
    match opcode:
        case "LITERAL":
            return _PatternSummary(frozenset([chr(argument).encode().lower()]))
        case "RANGE" if argument[1] - argument[0] < MAX_ALTERNATIVES // 2:
            return _summarize_alternation(
                [
                    _summarize_node("LITERAL", code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN":
            return _summarize_alternation(
                [_summarize_node(member.name, value) for member, value in argument]
            )
        case "BRANCH":
            return _summarize_alternation(
                [_summarize_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _summarize_sequence(argument[-1])
        case "ATOMIC_GROUP":
            return _summarize_sequence(argument)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _summarize_repetition(
                argument[0], argument[1], _summarize_sequence(argument[2])
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY
        case _:
            return _UNKNOWN
