"""Quarantine invalid rows for follow-up with the carrier, excluding personal data."""

from pyspark.sql import DataFrame

from bordereau.jobs.build import publish_fact
from bordereau.operators.rows import filter_without_pushdown
from bordereau.plans.fact import Layers
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import Feed, standardize
from bordereau.plans.submission import STAMP_COLUMNS
from bordereau.quality.screening import ScreenedFeed, screen_rows
from bordereau.sources.tables import replace_table


def build_with_quarantine(
    feed: Feed,
    fact_target: str,
    quarantine_target: str,
    lookups: Lookups = STANDARD_LOOKUPS,
) -> DataFrame:
    """Publish the fact table from valid rows and quarantine the rest with raw values and reasons.

    Returns every staged row with its ``outcome`` and ``reasons``.
    """
    raw_struct_expr = f"struct({', '.join(feed.layout.impersonal_columns)}) AS as_sent"
    screened_df = screen_rows(
        feed.submission.stamp(
            standardize(feed.rows, feed.layout, keep=[raw_struct_expr])
        )
    )
    rejected_df = filter_without_pushdown(screened_df, "reasons IS NOT NULL")
    replace_table(
        rejected_df.selectExpr(*STAMP_COLUMNS, "reasons", "as_sent.*"),
        quarantine_target,
    )
    publish_fact(Layers([ScreenedFeed.of(feed)], lookups), fact_target)
    return screened_df.drop("as_sent")
