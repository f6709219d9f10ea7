"""Build a trigram prefilter for a regular expression.

A query is in conjunctive normal form: all clauses must hold, and a clause holds if the text contains any
of its lowercase ASCII trigrams. False positives are possible but false negatives are not, because
unsupported parts of a pattern add no constraints. The empty query matches every text.
"""

from __future__ import annotations

import re
import warnings
from itertools import product
from math import prod
from re import _parser as syntax

Clause = frozenset[str]
Query = frozenset[Clause]

# Limits on literal expansion and on the cross product of clauses across alternatives.
MAX_LITERALS = 16
MAX_CLAUSES = 16

# Spark uses Java regex syntax. Python accepts these constructs but interprets them differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\\v|\\0|&&|\[[^\]]*\[|\(\?[a-z-]*[ux]")

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies after ASCII lowercasing."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return Query()
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_to_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return Query()


def _build_or_query(alternatives: list[Query]) -> Query:
    """OR queries together by merging one clause from each. Uses round-robin if the cross product is too large."""
    clause_lists = [sorted(query, key=sorted) for query in alternatives]
    if prod(map(len, clause_lists)) <= MAX_CLAUSES:
        combinations = product(*clause_lists)
    else:
        combinations = (
            [clauses[i % len(clauses)] for clauses in clause_lists]
            for i in range(max(map(len, clause_lists)))
        )
    return Query(Clause().union(*combination) for combination in combinations)


def _build_literal_query(literals: set[str]) -> Query:
    return _build_or_query(
        [
            Query(Clause([text[i : i + 3]]) for i in range(len(text) - 2))
            for text in sorted(literals)
        ]
    )


def _concat_literals(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_LITERALS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_sequence_literals(nodes) -> set[str] | None:
    literals = {""}
    for node in nodes:
        literals = _concat_literals(literals, _expand_node_literals(*node))
    return literals


def _expand_node_literals(opcode, value) -> set[str] | None:
    """Return every string a node can match, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence_literals(value[-1])
    if opcode is syntax.IN:
        alternatives = [_expand_node_literals(*member) for member in value]
    elif opcode is syntax.BRANCH:
        alternatives = [_expand_sequence_literals(branch) for branch in value[1]]
    elif opcode in _REPEAT_OPCODES and value[1] <= 8:
        alternatives = [
            _expand_sequence_literals(list(value[2]) * repeats)
            for repeats in range(value[0], value[1] + 1)
        ]
    else:
        return None
    return (
        None
        if None in alternatives
        else _concat_literals({""}, set().union(*alternatives))
    )


def _node_to_query(opcode, value) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_to_query(value[-1])
    if opcode is syntax.BRANCH:
        return _build_or_query([_sequence_to_query(branch) for branch in value[1]])
    if opcode in _REPEAT_OPCODES and value[0] > 0:
        return _sequence_to_query(value[2])
    return Query()


def _sequence_to_query(nodes) -> Query:
    """Build a query for ``nodes``, expanding runs with few possible literals so trigrams can span node boundaries."""
    clauses, run_literals = set(), {""}
    for node in nodes:
        literals = _expand_node_literals(*node)
        extended = _concat_literals(run_literals, literals)
        if extended is None:
            clauses |= _build_literal_query(run_literals) | _node_to_query(*node)
        run_literals = extended or literals or {""}
    clauses |= _build_literal_query(run_literals)
    return Query(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
