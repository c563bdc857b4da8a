"""Compute log-likelihood ratios of texts under two backoff language models of any size.

The log ratio is the sum of a per-word constant, a weight for each in-vocabulary word, and a
correction for each stored bigram. The entries with the highest ``worth`` are broadcast and cover
most of any text without a shuffle. The remaining words and bigrams are joined to a table of the
other entries. Weights are fixed-point integers (millionths), so both paths give the same sum.

Many of a text's bigrams are not in the model. If the broadcast includes all stored bigrams that
start with a word, a task can detect these misses locally and exclude them from the join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.sql import literal
from bordereau.llm.frames import unique_column_name
from bordereau.llm.kneser_ney import WORD_BITS, ClassModels, word_sequence
from bordereau.llm.ragged import segment_ids, sums
from bordereau.llm.texts import map_texts, text_digest
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import summarize
from bordereau.sources.workspace import materialize

# Each entry takes 13 bytes, so the broadcast is at most 52 MB.
TASK_ENTRIES = 4_000_000

_FIXED_POINT_SCALE = 1_000_000
_TOTALS_SCHEMA = "struct<total: bigint, length: bigint>"
_ENTRY_COUNTS_SCHEMA = "array<struct<entry: bigint, uses: bigint>>"


@dataclass(frozen=True)
class TaskWeights:
    """A broadcast lookup table: entry index, weights and flags for words that start a rare bigram.

    The last weight (0) and the last flag are the defaults for entries missing from the index.
    """

    table: Broadcast

    @classmethod
    def of(cls, weights_df: DataFrame, has_rare_bigrams: bool) -> "TaskWeights":
        """Broadcast a bounded table of ``entry``, ``weight`` and ``starts_rare``."""
        table = weights_df.toArrow()
        starts_rare = np.append(table["starts_rare"], has_rare_bigrams)
        lookup = (
            pd.Index(table["entry"].to_numpy()),
            np.pad(table["weight"], (0, 1)),
            starts_rare,
        )
        return cls(weights_df.sparkSession.sparkContext.broadcast(lookup))

    def totals(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``total`` broadcast weight and ``length`` (words plus a boundary)."""
        entries, offsets = _extract_ngram_entries(texts)
        index, weights, _ = self.table.value
        entry_weights = weights[index.get_indexer(entries)]
        fields = {
            "total": sums(entry_weights, offsets),
            "length": np.diff(offsets) // 2,
        }
        return pa.record_batch(fields).to_struct_array()

    def others(self, texts: pa.Array) -> pa.Array:
        """Return, per text, each ``entry`` to look up in the rare table and its ``uses`` count."""
        entries, offsets = _extract_ngram_entries(texts)
        entries_pdf = pd.DataFrame(
            {"text": segment_ids(np.diff(offsets)), "entry": entries}
        )
        index, _, starts_rare = self.table.value
        word_indices, bigram_indices = index.get_indexer(entries).reshape(-1, 2).T
        needs_lookup = (bigram_indices < 0) & starts_rare[np.roll(word_indices, 1)]
        missing_pdf = entries_pdf[
            np.column_stack([word_indices < 0, needs_lookup]).ravel()
        ]
        counts = missing_pdf.groupby(["text", "entry"]).size().reset_index(name="uses")
        return pa.ListArray.from_arrays(
            np.searchsorted(counts["text"], np.arange(len(texts) + 1)).astype(np.int32),
            pa.record_batch(
                {"entry": counts["entry"], "uses": counts["uses"]}
            ).to_struct_array(),
        )


@dataclass(frozen=True)
class LogRatios:
    """Toxic-to-ordinary log-likelihood ratios. ``rare`` is None if every entry is broadcast."""

    per_word: float
    frequent: TaskWeights
    rare: DataFrame | None

    @classmethod
    def of(
        cls, models: ClassModels, max_broadcast_entries: int = TASK_ENTRIES
    ) -> "LogRatios":
        """Materialize all entry weights and broadcast at most ``max_broadcast_entries`` of them."""
        oov_log_ratio = math.log(models.unknown["toxic"] / models.unknown["ordinary"])
        weights_df = materialize(
            _compute_entry_weights(models, oov_log_ratio), "log-ratios"
        )
        cutoff = _find_frequency_cutoff(weights_df, max_broadcast_entries)
        starts_rare = f"coalesce(least_worth <= {cutoff}, false) AS starts_rare"
        frequent_df = weights_df.where(F.col("worth") > cutoff).selectExpr(
            "entry", "weight", starts_rare
        )
        rare_df = (
            weights_df.where(F.col("worth") <= cutoff).select("entry", "weight")
            if cutoff
            else None
        )
        has_rare_bigrams = (
            rare_df is not None and not rare_df.where("entry >= 0").isEmpty()
        )
        return cls(
            oov_log_ratio, TaskWeights.of(frequent_df, has_rare_bigrams), rare_df
        )

    def with_margin(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each text's per-word log-likelihood ratio, or null if the text has no words."""
        stats = map_texts(F.col("text"), self.frequent.totals, _TOTALS_SCHEMA)
        total = stats["total"]
        stats_col, key_col, rare_col = (
            unique_column_name(docs, f"{output_col}_{s}")
            for s in ("held", "key", "rest")
        )
        if self.rare is not None:
            rare_df = broadcast_if_small(
                self._rare_totals(docs).select(F.struct("*").alias(rare_col))
            )
            # Score texts before the join so that they are shuffled only if the caller selects them.
            docs = docs.withColumns({stats_col: stats, key_col: text_digest()})
            docs, stats = docs.join(
                rare_df, F.col(key_col) == F.col(rare_col)["digest"], "left"
            ), F.col(stats_col)
            total = stats["total"] + F.coalesce(F.col(rare_col)["total"], F.lit(0))
        margin = F.when(
            stats["length"] > 1,
            total / _FIXED_POINT_SCALE / stats["length"] + self.per_word,
        )
        return docs.withColumn(output_col, margin).drop(stats_col, key_col, rare_col)

    def _rare_totals(self, docs: DataFrame) -> DataFrame:
        """Return the ``total`` weight of rare entries for each distinct text that contains any."""
        candidates = map_texts(
            F.col("text"), self.frequent.others, _ENTRY_COUNTS_SCHEMA
        )
        candidates_df = docs.select(
            text_digest().alias("digest"), F.inline_outer(candidates)
        )
        matched_df = candidates_df.join(self.rare, "entry").distinct()
        return materialize(
            summarize(matched_df, ["digest"], total="sum(uses * weight)"), "rare-totals"
        )


def _compute_entry_weights(models: ClassModels, oov_log_ratio: float) -> DataFrame:
    """Return ``worth``, ``least_worth`` and ``weight`` per ``entry``. Unigram keys are negative.

    Every token in a text, including the boundary, is predicted once and used as context once, so a
    word's weight combines its continuation probability and its backoff weight.
    """
    words = models.words.selectExpr(
        "~word AS entry",
        "seen AS worth",
        "least_worth",
        f"""ln(toxic_continuation / ordinary_continuation) + ln(toxic_backoff / ordinary_backoff)
            - {literal(oov_log_ratio)} AS weight""",
    )
    bigrams = models.bigrams.selectExpr(
        f"shiftleft(first, {WORD_BITS}) + second AS entry",
        "worth",
        "NULL AS least_worth",
        "ln(toxic_boost / ordinary_boost) AS weight",
    )
    return words.union(bigrams).withColumn(
        "weight", F.rint(F.col("weight") * _FIXED_POINT_SCALE).cast("int")
    )


def _find_frequency_cutoff(weights_df: DataFrame, max_entries: int) -> int:
    """Return the lowest ``worth`` exceeded by at most ``max_entries`` entries, or 0 if all fit.

    A corpus of ``n`` words yields at most ``3 * sqrt(n)`` distinct ``worth`` values.
    """
    histogram = (
        weights_df.groupBy("worth").count().toArrow().sort_by([("worth", "descending")])
    )
    values, counts = (column.to_numpy() for column in histogram.columns)
    return int(values[np.cumsum(counts) > max_entries].max(initial=0))


def _extract_ngram_entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved keys for each token and the bigram it ends, plus the text offsets."""
    prev_ids, token_ids, offsets = word_sequence(texts)
    return (
        np.column_stack([~token_ids, prev_ids << WORD_BITS | token_ids]).ravel(),
        2 * offsets,
    )
