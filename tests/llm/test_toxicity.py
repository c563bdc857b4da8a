"""Tests that the toxicity language models are normalized and classify held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bordereau.llm import kneser_ney, queries, toxicity
from bordereau.llm.kneser_ney import CLASSES, ClassModels, count_ngrams, word_sequence
from bordereau.llm.log_ratios import LogRatios
from bordereau.llm.toxicity import fit_toxicity
from bordereau.operators import joins
from bordereau.sources.workspace import materialize
from tests.books import to_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import LABELS, documents, random_text, with_clashing_columns
from tests.plans import explain, settings

# Synthetic toxic terms: a single word, and a bigram that is non-toxic when reversed.
INSULT = "grumblewort"
RUDE_PHRASE = "soggy biscuit"
POLITE_PHRASE = "biscuit soggy"


def make_text_with_phrase(seed, phrase):
    words = random_text(seed, 30, vocabulary=300).split()
    words.insert(random.Random(seed).randrange(30), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    phrases = [INSULT, RUDE_PHRASE, POLITE_PHRASE, POLITE_PHRASE, "", ""]
    texts = [make_text_with_phrase(seed, phrases[seed % 6]) for seed in range(900)]
    labels = [(seed, int(seed % 6 < 2)) for seed in range(900)]
    # Add many duplicates of one toxic text, plus null, duplicate and orphaned labels.
    texts += [f"{INSULT} lovely weather today"] * 100
    labels += [(i, 1) for i in range(900, 1000)] + [
        (0, 0),
        (5, None),
        (None, 1),
        (9999, 1),
    ]
    docs = with_clashing_columns(documents(spark, texts), "toxic", "bigram")
    return docs, to_frame(spark, labels, LABELS)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


@pytest.fixture(scope="module")
def counts(labelled):
    docs, labels = labelled
    examples = docs.select("doc_id", "text").join(labels.dropna(), "doc_id")
    return materialize(count_ngrams(examples), "counts")


@pytest.fixture(scope="module")
def language_models(counts):
    return ClassModels.from_counts(counts)


@pytest.fixture(scope="module")
def chance(language_models):
    """Return a function that computes P(word | previous) for a class from the model tables."""
    words = {row.word: row for row in language_models.words.collect()}
    bigrams = {
        (row.first, row.second): row for row in language_models.bigrams.collect()
    }

    def get_probability(class_name, previous, word):
        def lookup(table, key, column, default):
            return table[key][f"{class_name}_{column}"] if key in table else default

        lower_order_prob = lookup(
            words, word, "continuation", language_models.unknown[class_name]
        )
        backoff_prob = lookup(words, previous, "backoff", 1) * lower_order_prob
        return lookup(bigrams, (previous, word), "boost", 1) * backoff_prob

    return get_probability


def scores(spark, model, texts):
    return [
        row.score
        for row in sorted(model.with_scores(documents(spark, texts)).collect())
    ]


def test_ngram_counts_include_duplicate_empty_and_unlabelled_texts(spark):
    rows = [
        ("a b a b", 1),
        ("a b a b", 1),
        ("b a b", 0),
        ("b", None),
        (None, 0),
        ("", 1),
    ]
    result_df = count_ngrams(to_frame(spark, rows, {"text": "string", "toxic": "int"}))
    a, b, end = word_sequence(pa.array(["a b"]))[1].tolist()
    expected = [
        (False, a, 5, 2, 2, 1.0, 0),
        (False, b, 7, 2, 2, 1.0, 0),
        (False, end, 6, 2, 2, 1.0, 0),
        (True, a << kneser_ney.WORD_BITS | b, 5, 1, 2, 2.0, 1),
        (True, b << kneser_ney.WORD_BITS | a, 3, 1, 1, 0.0, 1),
        (True, b << kneser_ney.WORD_BITS | end, 4, 1, 4, 2.0, 2),
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("limit", [1, 300])
def test_only_common_words_are_broadcast(
    spark, counts, language_models, monkeypatch, limit
):
    captured_dfs = {}

    def materialize_spy(df, purpose):
        captured_dfs[purpose] = df
        return materialize(df, purpose)

    monkeypatch.setattr(kneser_ney, "materialize", materialize_spy)
    monkeypatch.setattr(kneser_ney, "_COMMON_WORDS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        models = ClassModels.from_counts(counts)
        plan = explain(captured_dfs["bigram-boosts"], "simple")
    assert "BroadcastHashJoin" in plan and plan.count("SortMergeJoin") == 2
    assert captured_dfs["reserves"].where("is_common").count() < limit
    assert Counter(models.bigrams.collect()) == Counter(
        language_models.bigrams.collect()
    )
    assert Counter(models.words.collect()) == Counter(language_models.words.collect())


def test_backoff_weights_are_aggregated_and_joined_with_one_shuffle_per_side(
    spark, language_models
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(language_models.words.select("*"), "simple")
    assert plan.count("Exchange hashpartitioning") == 2


def test_conditional_probabilities_sum_to_one_for_both_classes(language_models, chance):
    unknown_word = 1
    words = [unknown_word, *(row.word for row in language_models.words.collect())]
    for class_name in CLASSES:
        for previous in words:
            assert sum(
                chance(class_name, previous, word) for word in words
            ) == pytest.approx(1)


@pytest.mark.parametrize("task_entries", [0, 10_000])
def test_margin_equals_mean_log_likelihood_ratio(
    spark, language_models, chance, task_entries
):
    texts = [
        make_text_with_phrase(7000, phrase)
        for phrase in (INSULT, RUDE_PHRASE, "unseen unseen w1 w1")
    ]
    ratios = LogRatios.of(language_models, task_entries)
    for row in ratios.with_margin(documents(spark, texts), "margin").collect():
        previous, words, _ = word_sequence(pa.array([row.text]))
        pairs = zip(previous, words, strict=True)
        likelihood_ratios = [
            chance("toxic", *pair) / chance("ordinary", *pair) for pair in pairs
        ]
        assert row.margin == pytest.approx(np.log(likelihood_ratios).mean(), abs=1e-6)


def test_scores_reflect_words_and_word_order_but_not_training_duplicates(spark, model):
    phrases = [
        f"“{INSULT.upper()}”",
        RUDE_PHRASE,
        POLITE_PHRASE,
        "lovely weather today",
        "unseen",
    ]
    actual = scores(
        spark, model, [make_text_with_phrase(5000, phrase) for phrase in phrases]
    )
    assert min(actual[:2]) > 0.7 and max(actual[2:]) < 0.3


def test_scores_edge_case_rows_without_truncation_and_removes_only_toxic_ones(
    spark, model
):
    toxic_suffix_text = (
        f"{random_text(1, 200_000, vocabulary=300)} {f'{INSULT} w1 w2 ' * 20_000}"
    )
    clean = [(None, None), (1, ""), (2, "?!"), (3, "w1 w2"), (3, "w1 w2")]
    docs = with_clashing_columns(
        documents(spark, [*clean, (4, toxic_suffix_text)]), "score"
    )
    assert model.remove_toxic(docs).collect() == docs.collect()[:-1]
    assert scores(spark, model, [None, "", "?!"]) == [0, 0, 0]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_score_is_zero_when_training_data_lacks_a_class(spark, labels):
    model = fit_toxicity(
        documents(spark, [INSULT][: len(labels)]), to_frame(spark, labels, LABELS)
    )
    assert scores(spark, model, [INSULT]) == [0]


def test_model_exceeding_broadcast_limit_gives_same_scores(spark, labelled, model):
    split_model = fit_toxicity(*labelled, task_entries=150)
    broadcast_entries, all_entries = (
        m.ratios.frequent.table.value[0] for m in (split_model, model)
    )
    assert 0 < len(broadcast_entries) <= 150 < len(all_entries)
    rows = [
        (seed % 7, make_text_with_phrase(seed, RUDE_PHRASE * (seed % 2)))
        for seed in range(5000, 5020)
    ]
    rows += [rows[0], rows[0], (None, None), (None, INSULT), (1, "")]
    docs = with_clashing_columns(
        documents(spark, rows), "digest", "total", "entry", "_score_rest"
    )
    expected, actual = (
        Counter(m.with_scores(docs).collect()) for m in (model, split_model)
    )
    assert actual == expected
    assert split_model.remove_toxic(documents(spark, [])).collect() == []


@pytest.mark.parametrize("held_share", [0.3, 0.9])
def test_bigrams_known_to_be_absent_are_pruned_before_join(
    labelled, language_models, held_share
):
    texts = pa.array(
        [row.text for row in labelled[0].collect()] + ["", "unseen w1 unseen"]
    )
    all_entries = LogRatios.of(language_models).frequent.table.value[0]
    ratios = LogRatios.of(language_models, int(held_share * len(all_entries)))
    previous, words, _ = word_sequence(texts)
    missing_keys = {*~words, *(previous << kneser_ney.WORD_BITS | words)}
    missing_keys -= set(ratios.frequent.table.value[0])
    join_keys = set(ratios.frequent.others(texts).flatten().field("entry").to_pylist())
    assert {row.entry for row in ratios.rare.collect()} <= join_keys < missing_keys


def test_rare_ngram_totals_join_does_not_shuffle_text(
    spark, language_models, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    rows = [(1, make_text_with_phrase(1, INSULT))] * 2 + [
        (None, None),
        (None, RUDE_PHRASE),
        (2, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows), "_margin_held", "_margin_key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = LogRatios.of(language_models, 150).with_margin(docs, "margin")
        plan = explain(joined_df.select("doc_id", "margin"))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    expected_df = LogRatios.of(language_models).with_margin(docs, "margin")
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_text_is_shuffled_once_when_labels_exceed_broadcast_limit(
    spark, labelled, monkeypatch
):
    edge_cases = [(None, INSULT), (1, None), (2, ""), (3, "w1 w2"), (3, "w1 w2")]
    docs, labels = labelled
    docs = docs.unionByName(documents(spark, edge_cases), allowMissingColumns=True)
    broadcast_result = Counter(fit_toxicity(docs, labels).with_scores(docs).collect())
    plans = []

    def count_ngrams_spy(examples):
        plans.append(explain(examples, "simple"))
        return count_ngrams(examples)

    monkeypatch.setattr(toxicity, "count_ngrams", count_ngrams_spy)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    assert (
        Counter(fit_toxicity(docs, labels).with_scores(docs).collect())
        == broadcast_result
    )
    assert "Join" not in plans[0] and "Exchange" not in plans[0]
    assert scores(spark, fit_toxicity(documents(spark, []), labels), [INSULT]) == [0]


def test_classifies_held_out_documents_accurately(spark, large_book):
    labels = pq.read_table(f"{large_book}/labels.parquet").to_pandas()
    scored = queries.toxicity_scores(spark, large_book).toPandas()
    held_out = scored[scored.held_out].merge(labels)
    assert scored.score.between(0, 1).all()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
