"""Tests for near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bordereau.llm.minhash import SimilarityConfig
from bordereau.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SPACED,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)


def shingles(text, size=5):
    words = split_words(text, SPACED)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(texts):
    sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [(i, len(sets[i]), label, i == label) for i, label in enumerate(labels)]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts():
    chain_words = random_text(1, 400).split()
    shared_prefix = random_text(2, 100)
    texts = [
        None,
        "",
        " \t",
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "x x x x x x x",
        "x x x x x",
    ]
    # Subsets of 80 and 79 out of 100 shingles: at and just below the Jaccard threshold.
    texts += [
        random_text(3, 104),
        random_text(3, 84),
        random_text(4, 104),
        random_text(4, 83),
    ]
    # A transitive chain with disjoint ends, many variants near the threshold, and a shared prefix.
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        apply_random_edits(random_text(5, 200), 1 + seed % 6, seed)
        for seed in range(90)
    ]
    texts += [
        f"{shared_prefix} {random_text(100 + seed, 8 + seed)}" for seed in range(50)
    ]
    texts += [random_text(6, 50)] * 60
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_members", [256, 3])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_members):
    texts = make_edge_case_texts()
    result_df = find_near_duplicates(documents(spark, texts), tile_members=tile_members)
    assert_same_rows(result_df.collect(), brute_force_clusters(texts))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = random_text(1, 150_000)
    retained = [(1, long_text), (3, "twice"), (4, None), (5, None), (None, "twice")]
    retained.append((6, long_text[:9999]))
    dropped = [(2, apply_random_edits(long_text, 1000, 0)), (3, "twice"), (7, "TWICE")]
    docs = with_clashing_columns(
        documents(spark, retained + dropped), "kept", "signature", "a.b"
    )
    result_df = drop_near_duplicates(
        docs["lang", "text", "doc_id", "kept", "signature", "`a.b`"]
    )
    assert result_df.columns == ["lang", "text", "doc_id", "kept", "signature", "a.b"]
    expected = [(*row, "kept") for row in retained]
    assert_same_rows(result_df.select("doc_id", "text", "kept").collect(), expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    config, errors = SimilarityConfig(), []
    for seed in range(60):
        pair = [
            random_text(seed, 500),
            apply_random_edits(random_text(seed, 500), 1 + seed % 10, seed),
        ]
        a, b = np.array(config.signatures(pa.array(pair)).field("sketch").to_pylist())
        estimate = config.estimate(np.bitwise_count((a ^ b).view(np.uint64)).sum())
        shingles_a, shingles_b = map(shingles, pair)
        errors.append(
            estimate - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
        assert estimate >= config.least_estimate()
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035
    assert 0.5 < config.least_estimate() < 0.8


@pytest.mark.parametrize(
    "changes", [{"threshold": 0}, {"sketch_bits": 100}, {"shingle_words": 0}]
)
def test_rejects_invalid_similarity_config(changes):
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(**changes)
