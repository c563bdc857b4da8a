"""Tests for suffix array search and benchmark decontamination against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bordereau.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from bordereau.llm.suffix_array import SuffixArray
from tests.books import to_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ALPHANUMERIC,
    BENCHMARK,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.plans import explain

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=40).map(
    lambda seq: [*seq, 0]
)


def common_prefix_length(left, right):
    pairs = enumerate(zip([*left, 0], [*right, 0], strict=False))
    return next(i for i, (a, b) in pairs if a != b or not a)


@settings(deadline=None, max_examples=200, database=None)
@given(SYMBOLS, SYMBOLS)
def test_suffix_array_search_finds_match_length_at_every_position(symbols, patterns):
    index = SuffixArray(np.array(symbols))
    match_lengths = np.zeros((len(patterns), len(symbols)), int)
    for start, length, low, high in zip(*index.search(np.array(patterns)), strict=True):
        match_lengths[start, index.order[low:high]] = length
    assert match_lengths.tolist() == [
        [
            common_prefix_length(patterns[start:], symbols[i:])
            for i in range(len(symbols))
        ]
        for start in range(len(patterns))
    ]


def find_all_matches(texts, items, window):
    """Yield (item_id, item_pos, length, doc_id, doc_pos) for every match, by brute force.

    A match must span at least `window` words, or the whole item if it is shorter.
    """
    for item_id, item in items:
        item_words = split_words(item, ALPHANUMERIC)
        for doc_id, text in enumerate(texts):
            doc_words = split_words(text, ALPHANUMERIC)
            for item_pos, doc_pos in np.ndindex(len(item_words), len(doc_words)):
                length = common_prefix_length(
                    item_words[item_pos:], doc_words[doc_pos:]
                )
                if length >= min(window, len(item_words)):
                    yield (
                        "" if item_id is None else str(item_id)
                    ), item_pos, length, doc_id, doc_pos


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)
    texts = [random_text(seed, rng.randrange(40), vocabulary=3) for seed in range(40)]
    texts += [None, "", "...", "Über,W1;w2", "über w1 w2", texts[0]]
    items = [
        (i % 11, random_text(-i, rng.randrange(3, 12), vocabulary=3))
        for i in range(1, 14)
    ]
    items += [(None, "Über w1"), (20, None), (21, "?"), items[0]]
    matches = list(find_all_matches(texts, items, window=5))
    inputs = documents(spark, texts), to_frame(spark, items, BENCHMARK), 5, block_bytes

    actual = find_contamination(*inputs).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        hits = [
            (item, n, pos)
            for item, _, n, doc_id, pos in matches
            if doc_id == row.doc_id
        ]
        assert row.n_words == len(split_words(texts[row.doc_id], ALPHANUMERIC))
        assert row.hit_words == sorted(
            {pos + offset for _, n, pos in hits for offset in range(n)}
        )
        assert row.item_ids == sorted({item for item, _, _ in hits})
        assert row.longest_match == max((n for _, n, _ in hits), default=0)

    sorted_matches = sorted(matches, key=lambda match: (match[2], -match[3], -match[4]))
    longest_by_item_pos = {match[:2]: match for match in sorted_matches}
    assert_same_rows(longest_matches(*inputs).collect(), longest_by_item_pos.values())


def test_removes_contaminated_documents_and_preserves_clean_ones(spark):
    item = random_text(1, 30)
    nine_words, ten_words = (" ".join(item.split()[5:end]) for end in (14, 15))
    clean = [(1, nine_words), (1, nine_words), (None, None), (2, "")]
    contaminated = [
        (1, ten_words.upper()),
        (3, f"{random_text(2, 400_000)} {ten_words}"),
    ]
    docs = with_clashing_columns(
        documents(spark, clean + contaminated), "found", "longest_match"
    )
    result_df = remove_contaminated(docs, to_frame(spark, [(1, item)], BENCHMARK))
    assert result_df.columns == docs.columns
    assert_same_rows(result_df.select("doc_id", "text").collect(), clean)


@pytest.mark.parametrize("block_bytes", [10**6, 4])
def test_reports_every_row_with_duplicate_or_null_id(spark, block_bytes):
    rows = [
        (1, "a b x c d"),
        (1, "a b x c d"),
        (1, "clean"),
        (None, "x c d"),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "digest", "more")
    benchmark = to_frame(spark, [(9, "a b"), (10, "c d")], BENCHMARK)
    result_df = find_contamination(docs, benchmark, block_bytes=block_bytes)
    exprs = (
        "doc_id",
        "n_words",
        "CAST(hit_words AS STRING)",
        "array_join(item_ids, ',')",
    )
    expected = [(1, 5, "[0, 1, 3, 4]", "10,9")] * 2
    expected += [(1, 1, "[]", ""), (None, 3, "[1, 2]", "10"), (None, 0, "[]", "")]
    assert_same_rows(result_df.selectExpr(*exprs).collect(), expected)


def test_single_block_is_searched_once_without_shuffle(spark):
    docs = documents(spark, ["a b"])
    benchmark = to_frame(spark, [(1, "a b")], BENCHMARK)
    plan = explain(find_contamination(docs, benchmark), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    benchmark = to_frame(spark, [(1, "a b")], BENCHMARK)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 1
    assert find_contamination(docs.limit(0), benchmark).collect() == []
