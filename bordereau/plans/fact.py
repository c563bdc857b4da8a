"""The end-to-end pipeline of layers, from raw feeds to the 43-column fact table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.sql import named
from bordereau.operators.rows import add_columns, union_all
from bordereau.plans.enrichment import (
    EARNED_PREMIUM,
    with_claim_columns,
    with_loss_size,
    with_policy_columns,
)
from bordereau.plans.flags import with_flags
from bordereau.plans.layouts import ULAE_COLUMNS
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import Feed
from bordereau.plans.submission import STAMP_COLUMNS, Submission, cross_join_submissions
from bordereau.plans.vocabulary import GL_LINES
from bordereau.sources.schemas import FACT

VIEW_NAMES = {
    "staged": "staged_transactions",
    "gl": "gl_transactions",
    "policies": "gl_policies",
    "claims": "gl_claims",
    "sol": "gl_loss_sizes",
    "flags": "gl_flagged",
}

# Staged columns that the quality flags need but that are not in the fact schema.
FLAG_DATES = ("acc_date", "rpt_date")

_STAGED_NAMES = {"st": "state", "class": "class_cd"}


def select_fact(flagged_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the fact columns aliased to their output names."""
    return flagged_df.selectExpr(
        *keep, *named({name: _STAGED_NAMES.get(name, name) for name in FACT})
    )


def fact_from_gl(
    gl_df: DataFrame,
    lookups: Lookups = STANDARD_LOOKUPS,
    ulae_carriers: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table from GL rows with submission metadata, valuing each at its ``eval_date``."""
    claims_df = with_claim_columns(
        with_policy_columns(gl_df, lookups), lookups, ulae_carriers
    )
    return select_fact(with_flags(with_loss_size(claims_df, lookups)), keep)


def revalue(fact_df: DataFrame, submissions: Sequence[Submission]) -> DataFrame:
    """Revalue each fact row once per submission. ``fact_df`` must include the ``FLAG_DATES``.

    Only the submission metadata, earned premium and quality flags depend on the evaluation date.
    """
    base_df = fact_df.drop(*STAMP_COLUMNS, "prem", "qc_flag").withColumnsRenamed(
        _STAGED_NAMES
    )
    return select_fact(
        with_flags(
            add_columns(
                cross_join_submissions(base_df, submissions), prem=EARNED_PREMIUM
            )
        )
    )


@dataclass(frozen=True)
class Layers:
    """The pipeline layers for one or more carrier feeds, each a lazy DataFrame."""

    feeds: Sequence[Feed]
    lookups: Lookups = STANDARD_LOOKUPS
    lines: Sequence[str] = GL_LINES

    def __post_init__(self) -> None:
        if not self.feeds:
            raise ValueError("a build needs at least one feed")

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the feeds belong to."""
        return self.feeds[0].rows.sparkSession

    @property
    def carriers(self) -> list[str]:
        """The carrier codes in this build."""
        return [feed.submission.carrier_code for feed in self.feeds]

    @property
    def ulae_carriers(self) -> list[str]:
        """The codes of carriers whose feeds report unallocated expense (ULAE)."""
        return [
            feed.submission.carrier_code
            for feed in self.feeds
            if ULAE_COLUMNS.keys() & feed.layout.mapping.keys()
        ]

    @cached_property
    def staged(self) -> DataFrame:
        """The union of all feeds, mapped to the staging schema."""
        return union_all([feed.staged() for feed in self.feeds])

    @cached_property
    def gl(self) -> DataFrame:
        """Staged rows filtered to the general-liability ``lines``."""
        return union_all([feed.staged_gl(self.lines) for feed in self.feeds])

    @cached_property
    def policies(self) -> DataFrame:
        """The ``gl`` layer with policy dimensions and earned premium."""
        return with_policy_columns(self.gl, self.lookups)

    @cached_property
    def claims(self) -> DataFrame:
        """The ``policies`` layer with claim amounts and status."""
        return with_claim_columns(self.policies, self.lookups, self.ulae_carriers)

    @cached_property
    def sol(self) -> DataFrame:
        """The ``claims`` layer with the size-of-loss band."""
        return with_loss_size(self.claims, self.lookups)

    @cached_property
    def flags(self) -> DataFrame:
        """The ``sol`` layer with data quality flags."""
        return with_flags(self.sol)

    @cached_property
    def fact(self) -> DataFrame:
        """The ``flags`` layer projected to the fact schema."""
        return select_fact(self.flags)

    def with_same_rows(self) -> list[list[str]]:
        """Group the six layers in order, splitting where a filter or lookup can change row counts."""
        lookups = self.lookups
        lookups_by_layer = {
            "policies": [lookups.subline, lookups.coverage, lookups.policy_bands],
            "claims": [lookups.claim_status],
            "sol": [lookups.loss_bands],
            "flags": [],
        }
        groups = [["staged"], ["gl"]]
        for layer, layer_lookups in lookups_by_layer.items():
            if not all(lookup.matches_once for lookup in layer_lookups):
                groups.append([])
            groups[-1].append(layer)
        return groups

    def expose(self, layer: str) -> DataFrame:
        """Register a layer as a temp view under its name in ``VIEW_NAMES``, and return it."""
        df = getattr(self, layer)
        df.createOrReplaceTempView(VIEW_NAMES[layer])
        return df

    def expose_all(self) -> None:
        """Register the six intermediate layers as temp views."""
        for layer in VIEW_NAMES:
            self.expose(layer)
