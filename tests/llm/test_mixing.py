"""Tests for source mixing against hand-computed targets."""

from collections import Counter

import pytest

from bordereau.llm.mixing import named_weights, plan_mixture, cyclic_weights
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, with_clashing_columns


def corpus(spark, doc_counts_by_source):
    sources = Counter(doc_counts_by_source).elements()
    return documents(
        spark, [(i, "w " * 10, "en", source) for i, source in enumerate(sources)]
    )


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    # Of 10,000 words, B is capped at 300, then null at 5,700; a and é split the remaining 4,000.
    docs = corpus(spark, {"B": 10, "a": 400, "é": 400, None: 190})
    mixture = plan_mixture(docs, cyclic_weights([5, 2, 1]))
    targets = {"B": 300, "a": 8000 / 3, "é": 4000 / 3, None: 5700}
    assert dict(mixture.rates.select("source", "target").collect()) == pytest.approx(
        targets
    )

    report_rows = mixture.account().collect()
    sampled_words = Counter()
    for row in report_rows:
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.02)
    copy_counts = Counter(
        row.doc_id for row in mixture.apply(docs.repartition(3)).collect()
    )
    assert copy_counts == {row.doc_id: row.copies for row in report_rows if row.copies}


def test_single_seed_samples_at_fractional_rate(spark):
    docs = corpus(spark, {"kept": 4000, "unlisted": 1000})
    mixture = plan_mixture(
        docs, named_weights({"kept": 1}), budget_share=0.24, seeds=[7]
    )
    ((source, count),) = mixture.apply(docs).groupBy("source").count().collect()
    assert (source, count) == ("kept", pytest.approx(1200, abs=100))


def test_edge_case_rows_are_sampled_at_their_source_rate(spark):
    edge_cases = [
        (1, None),
        (None, ""),
        (2, "a b\tc"),
        (2, "a b\tc"),
        (3, "w " * 300_000),
    ]
    rows = [(*row, None, "full") for row in edge_cases] + [(4, " ", None, "wordless")]
    docs = with_clashing_columns(
        documents(spark, rows), "rate", "size", "_plan", "_copy", "plan"
    )
    mixture = plan_mixture(docs, named_weights({}, others=1), budget_share=2)
    assert (
        dict(mixture.rates.select("source", "source_size").collect())["full"] == 300_004
    )
    assert_same_rows(
        mixture.apply(docs).collect(), docs.filter("source = 'full'").collect() * 2
    )


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    assert plan_mixture(docs, cyclic_weights([1])).apply(docs).collect() == []
