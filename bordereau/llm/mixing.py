"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are aggregated per source and converted to a sampling rate. Each document is emitted
``floor(rate)`` times, plus once more if a hash of its id falls below the rate's fractional part.
Only the rates table is ever gathered in one place; the texts stay in the tasks that read them.

Edge cases: a null or empty text counts as zero words and is sampled at its source's rate. Null is
treated as a separate source. A source with no words or no positive weight has rate 0. Rows with the
same id, including null, are each counted and get the same random draw. Empty input gives empty
output. Other columns pass through.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bordereau.llm.frames import unique_column_name
from bordereau.llm.texts import NON_WHITESPACE_WORD
from bordereau.operators.joins import broadcast_if_small
from bordereau.sources.workspace import materialize


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Look up each source's weight, defaulting to ``others`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(others)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[position % len(weights)]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing sources.

    ``sizes`` holds each document's ``doc_id``, ``source`` and ``size`` in words. ``rates`` holds
    each ``source`` with its ``source_size``, ``target``, ``rate`` and sampling ``seed``.
    """

    sizes: DataFrame
    rates: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row as many times as the plan specifies."""
        plan_col = unique_column_name(docs, "plan")
        copy_col = unique_column_name(docs, "copy")
        repeats = F.array_repeat(F.lit(0), _num_copies(plan_col).cast("int"))
        return (
            self._with_plan(docs, plan_col)
            .withColumn(copy_col, F.explode(repeats))
            .drop(plan_col, copy_col)
        )

    def account(self) -> DataFrame:
        """Report each document's ``copies`` and words ``taken``, and its source size and target."""
        return self._with_plan(self.sizes, "plan").select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            (_num_copies("plan") * F.col("size")).alias("taken"),
            _num_copies("plan").alias("copies"),
            "source",
        )

    def _with_plan(self, df: DataFrame, plan_col: str) -> DataFrame:
        plans = broadcast_if_small(self.rates.select(F.struct("*").alias(plan_col)))
        return df.join(plans, F.col("source").eqNullSafe(F.col(f"{plan_col}.source")))


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> Mixture:
    """Allocate ``budget_share`` times the corpus word count across sources by ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``. Each target is capped at
    ``max_rate`` times its source's size; the excess goes to the other sources by weight.

    Sampling variance can leave a small source far from its target, so each source uses the seed
    from ``seeds`` that comes closest. A single seed gives plain independent draws.
    """
    if budget_share < 0 or max_rate <= 0 or not seeds:
        raise ValueError(
            "a mix needs a budget of 0 or more, a positive rate limit and a seed"
        )
    n_words = F.coalesce(
        F.regexp_count("text", F.lit(NON_WHITESPACE_WORD)), F.lit(0)
    ).cast("long")
    sizes = materialize(docs.select("doc_id", "source", n_words.alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = _compute_sampling_rates(
        sources.withColumn("weight", weight), budget_share, max_rate
    )
    unseeded = Mixture(sizes, materialize(rates, "rates"))
    seeded_rates = _select_best_seeds(unseeded._with_plan(sizes, "plan"), seeds)
    return Mixture(sizes, materialize(seeded_rates, "rates"))


def _compute_sampling_rates(
    sources: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Compute each source's target and sampling rate with closed-form water-filling.

    Sources reach their cap in ascending order of cap / weight. Capping each prefix of that order
    leaves some number of words per unit of weight for the remaining sources. The true water level
    is the maximum of those values.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, size * float(max_rate)).otherwise(0.0)
    running_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum(size).over(full_window) * float(budget_share)
    allocated = F.sum(cap).over(running_window) - cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level", F.try_divide(budget - allocated, remaining_weight)
    )
    target = F.least(cap, weight * F.max("level").over(full_window))
    targets = levels.select("source", "source_size", target.alias("target"))
    rate = F.least(F.col("target") / size, F.lit(float(max_rate)))
    return targets.withColumn("rate", F.when(size > 0, rate).otherwise(0.0))


def _select_best_seeds(sizes_with_plan: DataFrame, seeds: Sequence[int]) -> DataFrame:
    fraction = F.col("plan.rate") % 1
    trials = [
        F.struct(
            F.abs(
                F.sum(
                    F.col("size") * _bernoulli_draw(fraction, F.lit(seed).cast("long"))
                )
                - fraction * F.col("plan.source_size")
            ).alias("miss"),
            F.lit(seed).cast("long").alias("seed"),
        )
        for seed in seeds
    ]
    best = sizes_with_plan.groupBy("plan").agg(
        F.array_min(F.array(*trials))["seed"].alias("seed")
    )
    return best.select("plan.*", "seed")


def _num_copies(plan_col: str) -> Column:
    rate = F.col(f"{plan_col}.rate")
    return F.floor(rate) + _bernoulli_draw(rate % 1, F.col(f"{plan_col}.seed"))


def _bernoulli_draw(probability: Column, seed: Column) -> Column:
    """Return 1 with the given probability, else 0. Deterministic for a seed and ``doc_id``."""
    uniform = F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) / float(1 << 53)
    return (uniform < probability).cast("long")
