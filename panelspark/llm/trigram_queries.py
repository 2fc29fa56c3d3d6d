"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are
lowercased printable ASCII. Unsupported syntax makes the query less selective, so there are no false
negatives.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from re import _parser as syntax
from typing import NamedTuple

_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 6
_PRINTABLE_ASCII = range(0x20, 0x7F)
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class TrigramQuery(NamedTuple):
    """A conjunction (``all``) or disjunction (``any``) of trigrams and subqueries."""

    needs: str
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = TrigramQuery("all", frozenset())

# Analysis result for a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = set[str] | TrigramQuery


def _combine_terms(operator: str, terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    if operator == "any" and MATCH_ALL in terms:
        return MATCH_ALL
    terms -= {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(operator, terms)


def _to_query(info: _MatchInfo) -> TrigramQuery:
    if isinstance(info, TrigramQuery):
        return info
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in info
    )
    return _combine_terms(
        "any", (TrigramQuery("all", trigrams) for trigrams in trigram_sets)
    )


def _analyse_nodes(nodes: Iterable[tuple]) -> Iterator[_MatchInfo]:
    """Yield match info per node, expanding repeats to up to 3 required copies and a wildcard."""
    for opcode, value in nodes:
        if opcode not in _REPEAT_OPCODES:
            yield _analyse_node(opcode, value)
        elif value[:2] == (0, 1):
            yield _merge_alternatives([{""}, _analyse_sequence(value[2])])
        else:
            yield from [_analyse_sequence(value[2])] * min(value[0], 3)
            yield MATCH_ALL


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    exact_strings, conjuncts = {""}, []
    for info in _analyse_nodes(nodes):
        if isinstance(info, TrigramQuery):
            conjuncts += [exact_strings, info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _combine_terms("all", map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_char_class(members: Iterable[tuple]) -> _MatchInfo:
    codes = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        codes.update(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
    if len(codes) > _MAX_CHAR_CLASS_SIZE or not codes.issubset(_PRINTABLE_ASCII):
        return MATCH_ALL
    return {chr(code).lower() for code in codes}


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(info, TrigramQuery) for info in alternatives):
        return _combine_terms("any", map(_to_query, alternatives))
    return set().union(*alternatives)


def _analyse_node(opcode, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a Java regex, or return :data:`MATCH_ALL` if no trigram is required.

    The pattern is parsed by Python's parser, so Java-only syntax also returns :data:`MATCH_ALL`.
    """
    with warnings.catch_warnings(action="error"):
        try:
            return _to_query(_analyse_sequence(syntax.parse(pattern.encode())))
        except (re.error, Warning):
            return MATCH_ALL
