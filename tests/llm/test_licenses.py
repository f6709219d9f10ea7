import re

import pytest

from farelake.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from farelake.llm.licenses import license_scan, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    get_valid_id_text_pairs,
    make_document_rows,
    prose,
    read_sample_rows,
    with_edge_case_rows,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def phrases_by_brute_force(doc_id, text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))
    patterns = [(phrase.text.split(), phrase.label) for phrase in PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for pattern, label in patterns
        if words[i : i + len(pattern)] == pattern
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_finds_all_exact_phrase_matches_without_false_positives(spark):
    rows = with_edge_case_rows(
        [
            "Under the MIT license",
            "CC-BY-NC cc by nc, cc_by_nc; see the Apache License,\nVersion 2.0 or under the mit license",
            "under the mit x the mit license, cc by, apache license version 20, cc by ncé",
            f"{prose(1, 40_000)} cc by nc " * 2,
            "cc by nc " * 3000,
        ]
    )
    scanned = scan_licenses(documents(spark, rows))
    assert_same_rows(
        scanned.select(*BASE_COLUMNS),
        {phrases_by_brute_force(*row) for row in get_valid_id_text_pairs(rows)},
    )
    assert scanned.filter("labels <> base_labels OR score <> int(n_base > 0)").isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        phrases_by_brute_force(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(license_scan(spark, sample_dir).select(*BASE_COLUMNS), expected)


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    words = NOTICES[0].text.split()
    edited = [
        *words[:10],
        "kind",
        "old",
        *words[10:25],
        *words[26:40],
        "alter,",
        *words[41:],
    ]
    fragmented = f" {prose(2, 30)} ".join(
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    )
    texts = [
        f"{prose(1, 20)} {' '.join(edited)} {prose(3, 20)}",
        fragmented,
        " ".join(words[:20]),
    ]
    matched_row, *unmatched_rows = sorted(
        scan_licenses(documents(spark, make_document_rows(texts))).collect()
    )
    [span] = matched_row.spans
    assert (span.label, span.start_word, span.end_word) == (
        "mit",
        20,
        matched_row.n_words - 20,
    )
    assert (
        matched_row.labels == "mit"
        and matched_row.n_base == 0
        and 0.9 < matched_row.score < 1
    )
    assert [(row.labels, row.score) for row in unmatched_rows] == [("", 0.0)] * 2


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])
