import re
from itertools import combinations
from random import Random

from farelake.llm import decontamination
from farelake.llm.decontamination import SEED_MASKS, OverlapThresholds
from farelake.storage.scratch import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_valid_id_text_pairs,
    make_document_rows,
    prose,
    replace_words,
    read_sample_rows,
    with_edge_case_rows,
)

BENCHMARK_ITEM = prose(100, 40)


def create_benchmark_df(spark, *items):
    return create_literal_df(spark, items, {"item_id": "bigint", "text": "string"})


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_seed_masks_tolerate_any_two_substitutions_per_window():
    thresholds = OverlapThresholds()
    mask_placements = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(thresholds.window - len(mask) + 1)
    ]
    for substituted in combinations(range(thresholds.window), thresholds.substitutions):
        assert any(positions.isdisjoint(substituted) for positions in mask_placements)


def test_seed_masks_match_any_item_that_meets_overlap_threshold():
    thresholds = OverlapThresholds()
    masks = [int(mask, 2) for mask in SEED_MASKS]
    num_states = 2 ** max(map(len, SEED_MASKS))
    # Map each state (a bitmask of recent word matches) to the maximum match count reachable without a seed hit.
    max_matches = {0: 0}
    for length in range(1, 501):
        transitions = sorted(
            (matches + bit, (2 * state + bit) % num_states)
            for state, matches in max_matches.items()
            for bit in (0, 1)
        )
        max_matches = {
            state: matches
            for matches, state in transitions
            if all(state & mask != mask for mask in masks)
        }
        assert max(max_matches.values()) < max(
            thresholds.min_words, round(thresholds.item_share * length, 6)
        )


def test_flags_for_passages_with_substitutions_match_brute_force(spark):
    rng = Random(1)
    item_words = tokenize(BENCHMARK_ITEM)
    passages = [
        " ".join(item_words[start : start + 15])
        for start in rng.choices(range(25), k=150)
    ]
    edited = [
        replace_words(text, rng.sample(range(15), rng.randrange(6)))
        for text in passages
    ]
    texts = [
        f"{prose(n, n % 4)} {text} {prose(-n, n % 3)}" for n, text in enumerate(edited)
    ]

    def has_matching_window(doc_words):
        windows = [
            [words[i : i + 13] for i in range(len(words) - 12)]
            for words in (item_words, ["", "", *doc_words, "", ""])
        ]
        return any(
            sum(a == b for a, b in zip(item_window, doc_window)) >= 11
            for item_window in windows[0]
            for doc_window in windows[1]
        )

    expected = [
        (n, has_matching_window(tokenize(text))) for n, text in enumerate(texts)
    ]
    flagged = decontamination.flag_contaminated(
        documents(spark, make_document_rows(texts)),
        create_benchmark_df(spark, (1, BENCHMARK_ITEM)),
    )
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)
    assert 40 < sum(flag for _, flag in expected) < 110


def test_handles_edge_case_documents_and_items_without_broadcast_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    short_item = prose(101, 8)
    rows = with_edge_case_rows(
        [
            f"{prose(1, 50_000)} {BENCHMARK_ITEM}",
            BENCHMARK_ITEM.upper().replace(" ", ",\n"),
            replace_words(BENCHMARK_ITEM, range(9, 40, 4)),
            f"{prose(2)} {short_item}",
            prose(3),
        ]
    )
    items = create_benchmark_df(
        session,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, short_item),
        (3, None),
        (4, ""),
        (5, "one two"),
    )
    docs = documents(session, rows)
    expected_counts = {0: 2, 1: 2, 2: 2, 3: 1}
    flagged = decontamination.flag_contaminated(docs, items).select("doc_id", "n_items")
    assert_same_rows(
        flagged,
        {
            (doc_id, expected_counts.get(doc_id, 0))
            for doc_id, _ in get_valid_id_text_pairs(rows)
        },
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs, items), docs.filter("doc_id > 3")
    )


def test_detects_item_with_every_fourth_word_replaced(spark):
    items = [BENCHMARK_ITEM, prose(102, 11)]
    edited = [
        replace_words(item, range(start, 40, 4)) for item in items for start in range(4)
    ]
    docs = documents(
        spark, make_document_rows([f"{prose(1)} {text} {prose(2)}" for text in edited])
    )
    flagged = decontamination.flag_contaminated(
        docs, create_benchmark_df(spark, *enumerate(items))
    )
    assert_same_rows(
        flagged.select("doc_id", "n_items"), [(doc_id, 1) for doc_id in range(8)]
    )


def test_overlap_reports_word_offsets(spark):
    docs = documents(
        spark,
        make_document_rows([f"{prose(1, 7)} {replace_words(BENCHMARK_ITEM, [0, 20])}"]),
    )
    [overlap] = decontamination.find_benchmark_overlaps(
        docs, create_benchmark_df(spark, (9, BENCHMARK_ITEM))
    ).collect()
    assert (
        overlap.item_id,
        overlap.start_word,
        overlap.end_word,
        overlap.matched_words,
    ) == (9, 8, 47, 38)
    assert (
        decontamination.drop_contaminated(docs, create_benchmark_df(spark)).count() == 1
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(tokenize(text))
        for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: " ".join(tokenize(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flagged = decontamination.benchmark_decontamination(spark, sample_dir)
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)
