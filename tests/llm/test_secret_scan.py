"""All credentials in this module are fake test values."""

import hashlib
import re
from random import Random

import pytest
from farelake.llm.trigram_query import build_trigram_query
from tests.llm.corpora import ascii_lower, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def report_by_brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
        for rule_index, (rule_name, pattern, group, min_length) in enumerate(
            PLAIN_RULES
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def matches_trigram_query(query, text):
    return all(
        any(trigram in ascii_lower(text) for trigram in clause) for clause in query
    )


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z]+", ["aki", "kia"]),
        ("ab[cd]e", ["abc abd", "abc bde", "abd bce", "bce bde"]),
        ("(one|two).*end", ["end", "one two"]),
        ("(one)?x|two", []),
        (r"abc\p{L}", []),
        ("[a-z&&[^b]]abc", []),
    ],
)
def test_trigram_query_contains_required_trigrams(pattern, clauses):
    assert (
        sorted(" ".join(sorted(clause)) for clause in build_trigram_query(pattern))
        == clauses
    )


def test_trigram_query_has_no_false_negatives():
    rng = Random(2)

    def generate_regex(depth):
        atoms = [
            "a",
            "b",
            "C",
            "ab",
            "bca",
            "[ab]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            "(?!b)",
            "é",
        ]
        if depth:
            atoms += [
                f"({generate_regex(depth - 1)}|{generate_regex(depth - 1)})",
                f"(?i:{generate_regex(depth - 1)})",
            ] * 2
        quantifiers = ["", "", "", "", "", "?", "{1,3}", "{2}", "{0,9}"]
        return "".join(
            f"(?:{atom}){rng.choice(quantifiers)}"
            for atom in rng.choices(atoms, k=rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("aabbcCé ", k=12)) for _ in range(300)]
    n_excluded = 0
    for pattern in (generate_regex(1) for _ in range(1500)):
        query = build_trigram_query(pattern)
        excluded = [text for text in texts if not matches_trigram_query(query, text)]
        assert not any(re.search(pattern, text) for text in excluded), pattern
        n_excluded += len(excluded)
    assert n_excluded > 50_000
