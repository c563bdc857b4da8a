"""Toxicity scores from class-conditional Kneser-Ney language models.

Spark counts the bigrams of every labelled document. A text's margin is the difference between its
toxic and non-toxic log-likelihoods per word. A logistic curve fitted to the margins of all labelled
documents maps it to a score from 0 to 1. The score depends only on the text.

Edge cases: a text without words scores 0. Null labels and labels with no matching document are
ignored. A document with several labels is toxic if any label is, and duplicate documents are each
counted. Unless both classes have examples, every text scores 0. Long texts are not truncated. Other
columns are not read and pass through unchanged, except for the output column.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.llm.fitting import sigmoid
from bordereau.llm.frames import unique_column_name
from bordereau.llm.kneser_ney import ClassModels, count_ngrams
from bordereau.llm.log_ratios import TASK_ENTRIES, LogRatios
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import summarize
from bordereau.sources.workspace import checkpoint, materialize, temporary_table

THRESHOLD = 0.7

_CALIBRATION_STEPS = 100
_MARGIN_UNIT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of the two language models, with logistic calibration of the margin."""

    ratios: LogRatios
    slope: float
    intercept: float

    def with_scores(self, docs: DataFrame, into: str = "score") -> DataFrame:
        """Add the probability that each text is toxic as column ``into``."""
        log_odds = _compress_margin(into) * self.slope + self.intercept
        score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
        return self.ratios.with_margin(docs, into).withColumn(into, score)

    def remove_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold."""
        score_col = unique_column_name(docs, "score")
        return (
            self.with_scores(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, task_entries: int = TASK_ENTRIES
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    ``task_entries`` limits the number of words and bigrams sent to the tasks. The rest are scored
    with a join, so the limit does not affect the scores.
    """
    doc_labels = summarize(
        labels.selectExpr("doc_id", "CAST(toxic AS INT)").filter("toxic IN (0, 1)"),
        ["doc_id"],
        toxic="max(toxic)",
    )
    examples = _join_labels(docs, materialize(doc_labels, "labels"))
    with temporary_table(count_ngrams(examples), "ngram-counts") as counts:
        ratios = LogRatios.of(ClassModels.from_counts(counts), task_entries)
    return ToxicityModel(ratios, *_calibrate(ratios, examples))


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the texts to their labels, for use in multiple passes.

    If the labels are too large to broadcast, the join shuffles every text, so it is checkpointed.
    A checkpoint also preserves the join's partitions; a table would give each task more to count.
    """
    hinted_labels = broadcast_if_small(labels)
    examples = docs.select("doc_id", "text").join(hinted_labels, "doc_id")
    is_broadcast = hinted_labels is not labels
    return examples if is_broadcast else checkpoint(examples)


def _compress_margin(margin: str) -> Column:
    """Scale the margin with asinh so that very short texts do not dominate the calibration."""
    return F.asinh(F.col(margin) / _MARGIN_UNIT)


def _calibrate(ratios: LogRatios, examples: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the margins; return the log-odds slope and intercept."""
    rounded = F.round(_compress_margin("margin"), 2).alias("margin")
    margins = ratios.with_margin(examples, "margin").select("toxic", rounded)
    bins = margins.groupBy("margin", "toxic").count().toArrow().drop_null()
    bins = bins.sort_by([("margin", "ascending"), ("toxic", "ascending")])
    margin, toxic, count = (column.to_numpy() for column in bins.columns)
    positives = count[toxic == 1].sum()
    negatives = count[toxic == 0].sum()
    if not (positives and negatives):
        return 0.0, -np.inf

    target = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([margin, np.ones_like(margin)])
    weights = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * count * probs * (1 - probs)) @ features + 1e-9 * np.eye(
            2
        )
        weights -= np.linalg.solve(hessian, features.T @ (count * (probs - target))) / 2
    return float(weights[0]), float(weights[1])
