"""Kneser-Ney bigram models for the toxic and ordinary classes, with shared backoff counts.

For class ``c``, where ``n`` is the bigram count pooled over both classes and ``D`` the discount::

    P_c(w | v) = (share_c(v, w) * (n(v, w) - D) + share_c(v) * reserve(v) * P_c(w)) / total_c(v)
    P_c(w)     = share_c(w) * (number of distinct words preceding w - D + smoothing) / total_c

``reserve(v)`` is the mass that discounting and pruning remove from bigrams starting with ``v``.
``smoothing`` redistributes the unigram discounts uniformly over all words and the unknown word.

Independently counted models would differ on every rare n-gram due to sampling noise, especially
with imbalanced classes. Instead, counts are pooled and each class is assigned a ``share`` of them.
A rare bigram's share backs off to that of its words, and a rare word's to the class prior. Only a
word's first occurrence in a text counts as evidence, and only if its context is distinct, so
neither repetition within a text nor duplicate texts can bias a share.

Counts and models are Spark tables, so they scale to any amount of labelled text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.sql import literal, named, total
from bordereau.llm.ragged import lengths_to_offsets, segment_ids
from bordereau.llm.texts import ALPHANUMERIC_WORD, Words, map_texts
from bordereau.operators.rows import add_columns, summarize, union_all
from bordereau.sources.workspace import materialize

DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")

# Bit width of a word hash. A bigram key concatenates the hashes of its two words.
WORD_BITS = 31
_BOUNDARY_TOKEN = 0

# Bigrams below this count are pruned and covered by the backoff counts.
_MIN_BIGRAM_COUNT = 3
# Width of the bitmap that tracks which words precede a bigram.
_CONTEXT_BITS = 31
# Prior log-odds against an n-gram having its own class share: about 1000:1.
_EVIDENCE_THRESHOLD = 7.0
# Any two corpora differ slightly in topic and language. Saturating the evidence at this many
# observations prevents those differences from biasing the shares of frequent words.
_MAX_OBSERVATIONS = 30
# A word is common if its relative frequency exceeds 1 / _COMMON_WORDS. The number of common words
# therefore stays below this value regardless of corpus size.
_COMMON_WORDS = 250_000

# Non-ASCII punctuation and spaces: the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_OCCURRENCES_SCHEMA = "array<struct<bigram: bigint, context: int>>"
_DISCOUNTED_COUNT = f"(seen - {literal(DISCOUNT)})"
_CONTINUATION_COLUMNS = [f"{name}_continuation" for name in CLASSES]
# SQL templates that derive each class's share from the toxic share.
_CLASS_SHARE_TEMPLATES = {"ordinary": "(1D - {})", "toxic": "{}"}


def word_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return previous token IDs, token IDs and text offsets. A boundary token ends each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = Words.of(normalized, ALPHANUMERIC_WORD)
    word_ids = np.maximum(
        words.hashes() >> (64 - WORD_BITS), _BOUNDARY_TOKEN + 1
    ).astype(np.int64)
    token_ids = np.insert(word_ids, words.bounds[1:], _BOUNDARY_TOKEN)
    return np.roll(token_ids, 1), token_ids, lengths_to_offsets(words.counts + 1)


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Count unigrams and bigrams in a DataFrame with ``text`` and ``toxic`` columns.

    ``entry`` is a bigram key if ``is_bigram``, otherwise a word hash. ``seen`` is its total count,
    ``sightings`` counts the observations used as evidence, and ``toxic`` is their toxic portion.
    Distinct preceding words are counted in ``continuations`` for a word, and approximated in
    ``contexts`` for a bigram.
    """
    occurrences = map_texts(
        F.col("text"), _extract_bigram_occurrences, _OCCURRENCES_SCHEMA
    )
    # Each occurrence increments exactly one count. Most bigrams occur once per task, so their other
    # counts are zeros, which add little to the shuffle size.
    occurrence_counts = summarize(
        examples.select("toxic", F.inline_outer(occurrences)),
        ["bigram"],
        contexts="bit_count(bit_or(context))",
        repeats="count_if(context = 0)",
        ordinary="count_if(context > 0 AND NOT toxic <=> 1)",
        toxic="count_if(context > 0 AND toxic = 1)",
    )
    bigrams = add_columns(
        occurrence_counts,
        sightings="ordinary + toxic",
        seen="ordinary + toxic + repeats",
    )
    # Encode unigrams as negative entries so that both n-gram orders share one grouping key.
    word_key = f"~(bigram % {1 << WORD_BITS})"
    entry_expr = f"explode(if(seen < {_MIN_BIGRAM_COUNT}, array({word_key}), array({word_key}, bigram)))"
    # Sum shares in fixed point (millionths) so that the model is independent of summation order.
    counts = summarize(
        add_columns(bigrams, entry=entry_expr),
        ["entry"],
        words_before="sum(if(entry < 0, 1, contexts))",
        seen="sum(seen)",
        sightings="sum(if(entry < 0, least(sightings, 1), sightings))",
        toxic="sum(1000000 * toxic DIV if(entry < 0, greatest(sightings, 1), 1)) / 1e6",
    )
    return counts.selectExpr(
        "entry >= 0 AS is_bigram",
        "if(entry < 0, ~entry, entry) AS entry",
        "seen",
        "if(entry < 0, words_before, 1) AS continuations",
        "sightings",
        "toxic",
        "CAST(if(entry < 0, 0, words_before) AS INT) AS contexts",
    )


@dataclass(frozen=True)
class ClassModels:
    """Both language models, stored as tables with columns prefixed by class name.

    ``words`` holds each ``word`` with its ``_continuation`` probability and ``_backoff`` weight.
    ``unknown`` is the continuation probability of an out-of-vocabulary word. P(w | v) is the
    continuation probability of w times the backoff weight of v, multiplied by ``_boost`` if
    ``bigrams`` contains the pair as ``first`` and ``second``.

    A bigram's ``worth`` is the number of lookups it resolves: the greater of its own count and its
    portion of the misses that can be ruled out by knowing all bigrams with the same first word. A
    word's ``least_worth`` is the minimum over the bigrams it starts, or null if there are none.
    """

    words: DataFrame
    bigrams: DataFrame
    unknown: Mapping[str, float]

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "ClassModels":
        """Estimate the models from the materialized output of :func:`count_ngrams`."""
        words = counts.where("NOT is_bigram").withColumnRenamed("entry", "word")
        vocab_size, num_tokens, log_odds, text_log_odds = words.selectExpr(
            "count(*)",
            total("seen"),
            _prior_log_odds("true"),
            _prior_log_odds(f"word = {_BOUNDARY_TOKEN}"),
        ).first()
        # A frequent word is observed once per text, so its share tracks the per-class text counts
        # rather than word counts. Any share between the two priors is within tolerance.
        tolerance = text_log_odds - log_odds
        smoothing = (DISCOUNT * vocab_size + 1) / (vocab_size + 1)
        words = _with_share(words, "sightings", literal(log_odds), tolerance)
        words = materialize(
            words.select("word", "seen", "continuations", "share"), "word-shares"
        )

        toxic_prior = 1 / (1 + math.exp(-log_odds))
        unknown = {
            "ordinary": smoothing * (1 - toxic_prior),
            "toxic": smoothing * toxic_prior,
        }
        mass_exprs = _per_class_columns(
            f"(continuations + {literal(smoothing - DISCOUNT)}) * {{share}}"
        )
        vocab_masses = words.selectExpr(
            *map(_fixed_point_sum, mass_exprs.values())
        ).first()
        masses = {
            name: mass + unknown[name]
            for name, mass in zip(CLASSES, vocab_masses, strict=True)
        }
        continuation_exprs = {
            f"{name}_continuation": f"CAST({mass_exprs[name]} / {literal(masses[name])} AS FLOAT)"
            for name in CLASSES
        }
        words = add_columns(words, **continuation_exprs)

        bigrams = _compute_bigram_stats(
            counts.where("is_bigram"), words, num_tokens, log_odds, tolerance
        )
        bigrams = materialize(bigrams, "bigram-boosts")
        unknown = {name: unknown[name] / masses[name] for name in CLASSES}
        return cls(_with_backoff(words, bigrams), bigrams, unknown)


def _extract_bigram_occurrences(texts: pa.Array) -> pa.Array:
    """Return each text's bigrams, each with a ``context`` bitmask for the preceding word.

    ``context`` is 0 if the bigram's second word has already occurred in the text.
    """
    prev_ids, token_ids, offsets = word_sequence(texts)
    context_ids = np.where(
        prev_ids == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, np.roll(prev_ids, 1)
    )
    is_repeat = pd.Index(
        segment_ids(np.diff(offsets)) << WORD_BITS | token_ids
    ).duplicated()
    fields = {
        "bigram": prev_ids << WORD_BITS | token_ids,
        "context": np.where(is_repeat, 0, 1 << context_ids % _CONTEXT_BITS).astype(
            np.int32
        ),
    }
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )


def _compute_bigram_stats(
    counts: DataFrame, words: DataFrame, written: int, log_odds: float, tolerance: float
) -> DataFrame:
    """Compute each bigram's toxic ``share``, boosts, and its first word's share and ``reserve``."""
    first_expr = f"entry DIV {1 << WORD_BITS}"
    second_expr = f"entry % {1 << WORD_BITS}"
    bigrams = add_columns(counts, first=first_expr, second=second_expr)
    words = words.where(f"seen >= {_MIN_BIGRAM_COUNT}")
    prefix_totals = summarize(
        bigrams, ["first AS word"], kept=f"sum({_DISCOUNTED_COUNT})", listed="count(*)"
    )
    words = words.join(prefix_totals, "word", "left").selectExpr(
        "word",
        "share",
        "seen - kept AS reserve",
        "listed",
        *_CONTINUATION_COLUMNS,
        f"seen > {written // _COMMON_WORDS} AS is_common",
    )
    joined_df = _join_word_stats(bigrams, materialize(words, "reserves"))
    log_odds_sum = " + ".join(
        f"ln({share} / (1D - {share}))" for share in ("first_share", "second_share")
    )
    shares_df = _with_share(
        joined_df, "contexts", f"{log_odds_sum} - {literal(log_odds)}", tolerance
    )
    template = f"CAST(1 + {_DISCOUNTED_COUNT} * {{share}} / ({{reserve}} * {{name}}_continuation) AS FLOAT)"
    boost_exprs = named(_per_class_columns(template, "_boost"))
    worth_expr = "greatest(seen, floor(reserve / listed)) AS worth"
    return shares_df.selectExpr(
        "first",
        "second",
        "seen",
        worth_expr,
        "share",
        "first_share",
        "reserve",
        *boost_exprs,
    )


def _join_word_stats(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    """Join each bigram to the statistics of its two words.

    Most bigrams consist of two common words and match in a broadcast join. Only the rest are
    shuffled.
    """

    def select_first_stats(df: DataFrame) -> DataFrame:
        prefixes_df = df.where("reserve IS NOT NULL")
        return prefixes_df.selectExpr(
            "word AS first", "share AS first_share", "reserve", "listed"
        )

    def select_second_stats(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "word AS second", "share AS second_share", *_CONTINUATION_COLUMNS
        )

    common_words = F.broadcast(words.where("is_common"))
    joined_df = bigrams.join(select_first_stats(common_words), "first", "left")
    joined_df = joined_df.join(select_second_stats(common_words), "second", "left")
    is_matched = F.expr("first_share IS NOT NULL AND second_share IS NOT NULL")
    fallback_df = joined_df.where(~is_matched).select(bigrams.columns)
    fallback_df = fallback_df.join(select_first_stats(words), "first").join(
        select_second_stats(words), "second"
    )
    return union_all([joined_df.where(is_matched), fallback_df])


def _with_backoff(words: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Add each word's backoff weights: the probability mass not assigned to its stored bigrams."""
    template = f"max({{reserve}}) / (max({{reserve}}) + {_fixed_point_sum(_DISCOUNTED_COUNT + ' * {share}')})"
    backoff_exprs = _per_class_columns(f"CAST({template} AS FLOAT)", "_backoff")
    backoff_df = summarize(
        bigrams, ["first AS word"], **backoff_exprs, least_worth="min(worth)"
    )
    # Most words are too rare to start a stored bigram, so they can skip the join.
    is_rare = F.col("seen") < _MIN_BIGRAM_COUNT
    joined_df = words.where(~is_rare).join(backoff_df, "word", "left")
    return union_all([joined_df, words.where(is_rare)]).fillna(1, list(backoff_exprs))


def _per_class_columns(template: str, suffix: str = "") -> dict[str, str]:
    """Render a SQL template per class, substituting ``{name}``, ``{share}`` and ``{reserve}``."""
    return {
        name
        + suffix: template.format(
            name=name,
            share=share_sql.format("share"),
            reserve=f"reserve * {share_sql.format('first_share')}",
        )
        for name, share_sql in _CLASS_SHARE_TEMPLATES.items()
    }


def _fixed_point_sum(amount: str) -> str:
    """Return SQL for a fixed-point sum, which is independent of summation order."""
    return f"CAST({total(f'CAST({amount} AS DECIMAL(28, 12))')} AS DOUBLE)"


def _prior_log_odds(condition: str) -> str:
    toxic, observations = (
        _fixed_point_sum(f"if({condition}, {col}, 0)") for col in ("toxic", "sightings")
    )
    return f"ln(({toxic} + 0.5) / ({observations} - {toxic} + 0.5))"


def _with_share(
    counts: DataFrame, contexts: str, log_odds: str, tolerance: float
) -> DataFrame:
    """Add the toxic ``share``, interpolating from prior to observed share as the evidence grows."""

    def sigmoid(expr: str) -> str:
        return f"1 / (1 + exp(-({expr})))"

    def clip(expr: str, low: str, high: str) -> str:
        return f"least(greatest({expr}, {low}), {high})"

    saturated_evidence = f"evidence / (1 + evidence / {_MAX_OBSERVATIONS})"
    column_exprs = {
        "evidence": f"CAST({contexts} AS DOUBLE)",
        "log_odds": clip(log_odds, "-12", "12"),
        "expected": sigmoid("log_odds"),
        "also_usual": sigmoid(f"log_odds + {literal(tolerance)}"),
        "observed": "toxic / greatest(sightings, 1)",
        "usual": clip(
            "observed", "least(expected, also_usual)", "greatest(expected, also_usual)"
        ),
        "own": clip(
            "(observed * evidence + expected / 2) / (evidence + 0.5)", "0.001", "0.999"
        ),
        "gain": "observed * ln(own / usual) + (1 - observed) * ln((1 - own) / (1 - usual))",
        "belief": sigmoid(f"gain * {saturated_evidence} - {_EVIDENCE_THRESHOLD}"),
        "share": "CAST(belief * own + (1 - belief) * expected AS FLOAT)",
    }
    return counts.selectExpr("*", *named(column_exprs)).select(*counts.columns, "share")
