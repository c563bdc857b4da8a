"""Quarantine feed rows that would fail an error-level check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bordereau.functions.sql import concat_true_flags
from bordereau.operators.rows import (
    add_columns,
    split_codegen_method,
    filter_without_pushdown,
)
from bordereau.plans.enrichment import EARNED_PREMIUM
from bordereau.plans.flags import OVER_EARNED
from bordereau.plans.staging import IS_GL, Feed
from bordereau.plans.vocabulary import GL_LINES
from bordereau.quality.suite import STAGED_ROW_CHECKS

STAGING_QUARANTINE_RULES = {
    reason: check.selects for reason, check in STAGED_ROW_CHECKS.items()
}
FACT_QUARANTINE_RULES = {"EARNED_GT_WRITTEN": f"{IS_GL} AND {OVER_EARNED}"}


def screen_rows(staged: DataFrame) -> DataFrame:
    """Add earned premium (``prem``), quarantine ``reasons`` and an ``outcome`` to each row.

    The outcome is 'quarantined' if any reason applies, otherwise 'published' or 'not_gl'.
    """
    with_premium = add_columns(split_codegen_method(staged), prem=EARNED_PREMIUM)
    return add_columns(
        add_columns(
            with_premium,
            reasons=concat_true_flags(STAGING_QUARANTINE_RULES | FACT_QUARANTINE_RULES),
        ),
        outcome=f"if(reasons IS NOT NULL, 'quarantined', if({IS_GL}, 'published', 'not_gl'))",
    )


class ScreenedFeed(Feed):
    """A feed that filters out quarantined rows immediately after staging."""

    @classmethod
    def of(cls, feed: Feed) -> "ScreenedFeed":
        """Create a screened version of an existing feed."""
        return cls(feed.rows, feed.submission, feed.layout)

    def staged(self) -> DataFrame:
        """Return the valid staged rows for all lines of business."""
        return _filter_valid_rows(super().staged())

    def staged_gl(self, lines: Sequence[str] = GL_LINES) -> DataFrame:
        """Return the valid staged general-liability rows."""
        return _filter_valid_rows(super().staged_gl(lines))


def _filter_valid_rows(staged: DataFrame) -> DataFrame:
    return filter_without_pushdown(screen_rows(staged), "reasons IS NULL").drop(
        "prem", "reasons", "outcome"
    )
