"""Extract the trigrams that a text must contain for a regular expression to match in it.

See Cox, "Regular expression matching with a trigram index" (2012). A query is a set of
alternatives, each a set of lowercase trigrams that must all be present. Unsupported syntax makes a
query less selective but never causes false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset({frozenset()})

_MAX_ALTERNATIVES = 64
_MAX_CLASS_SIZE = 8


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a Java regex, or ``MATCH_ALL`` if no trigram is required."""
    try:
        # Python warns about nested classes and intersections, which Java interprets differently.
        with warnings.catch_warnings(action="error"):
            tree = syntax.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    # Java also differs on the Unicode case and comments flags, \v, \0 and any nested class.
    if re.search(r"\(\?[a-z]*[ux]|\\[v0]|\[(?:\\.|[^]\\])*\[", pattern):
        return MATCH_ALL
    return _analyze_sequence(tree).to_query()


@dataclass(frozen=True)
class _MatchInfo:
    """A subpattern's matches: a small set of exact ``strings``, or a ``query`` they all satisfy."""

    strings: frozenset[str] | None = None
    query: Query = MATCH_ALL

    def to_query(self) -> Query:
        if self.strings is None:
            return self.query
        return _drop_redundant_alternatives(
            frozenset(text[i : i + 3] for i in range(len(text) - 2))
            for text in self.strings
        )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the nodes' exact strings, falling back to a query if unknown or too numerous."""
    strings, query, is_exact = frozenset({""}), MATCH_ALL, True
    for info in (_analyze_node(*node) for node in nodes):
        if (
            info.strings is not None
            and len(strings) * len(info.strings) <= _MAX_ALTERNATIVES
        ):
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in info.strings
            )
        else:
            query = _and_queries(
                _and_queries(query, _MatchInfo(strings).to_query()), info.query
            )
            strings, is_exact = info.strings or frozenset({""}), False
    tail_info = _MatchInfo(strings)
    return (
        tail_info
        if is_exact
        else _MatchInfo(query=_and_queries(query, tail_info.to_query()))
    )


def _analyze_node(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([value])
        case syntax.IN if all(op in (syntax.LITERAL, syntax.RANGE) for op, _ in value):
            bounds = [
                code if op == syntax.RANGE else (code, code) for op, code in value
            ]
            return _analyze_char_class(
                [code for low, high in bounds for code in range(low, high + 1)]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _analyze_sequence([])
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if max_count <= 3:
                return _merge_alternatives(
                    [
                        _analyze_sequence([*body] * count)
                        for count in range(min_count, max_count + 1)
                    ]
                )
            return _MatchInfo(
                query=_analyze_sequence([*body] * min(min_count, 3)).to_query()
            )
    return _MatchInfo()


def _analyze_char_class(code_points: list[int]) -> _MatchInfo:
    strings = frozenset(chr(code).lower() for code in code_points)
    is_supported = max(code_points) < 128 and len(strings) <= _MAX_CLASS_SIZE
    return _MatchInfo(strings) if is_supported else _MatchInfo()


def _merge_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(branch.strings is not None for branch in branches):
        return _MatchInfo(frozenset().union(*(branch.strings for branch in branches)))
    return _MatchInfo(
        query=_drop_redundant_alternatives(
            clause for branch in branches for clause in branch.to_query()
        )
    )


def _and_queries(left: Query, right: Query) -> Query:
    if MATCH_ALL in (left, right):
        return right if left == MATCH_ALL else left
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return max(left, right, key=lambda query: min(map(len, query)))
    return _drop_redundant_alternatives(a | b for a in left for b in right)


def _drop_redundant_alternatives(alternatives: Iterable[frozenset[str]]) -> Query:
    """Drop alternatives that are strict supersets of another alternative."""
    distinct = set(alternatives)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )
