"""Publish the fact and calendar tables."""

from collections.abc import Iterable
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from bordereau.operators.rows import constant_frame, union_all
from bordereau.plans.calendar import Calendar
from bordereau.plans.fact import FLAG_DATES, Layers, fact_from_gl, revalue
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import Feed, standardize_gl
from bordereau.plans.submission import Submission, cross_join_submissions
from bordereau.sources.fact_table import (
    sort_for_storage,
    read_fact,
    replace_fact,
    replace_submissions,
)
from bordereau.sources.tables import replace_table

# Limits memory use: a task keeps one file open per date, and each open file has its own buffers.
DATES_PER_TASK = 6


def publish_fact(layers: Layers, target: str) -> DataFrame:
    """Register the layers as views, overwrite the fact table without checks, and return it."""
    layers.expose_all()
    return replace_fact(layers.fact, target)


def publish_valuations(
    feed: Feed,
    eval_dates: Iterable[date],
    path: str,
    lookups: Lookups = STANDARD_LOOKUPS,
) -> DataFrame:
    """Value the feed at each date and write those submissions, leaving all others unchanged.

    The feed is read, enriched and sorted once per batch of up to ``DATES_PER_TASK`` dates. Rows are
    replicated per date only at write time, so a task holds one copy of each. Returns the whole
    stored table.
    """
    spark = feed.rows.sparkSession
    carrier = feed.submission.carrier_code
    submissions = [
        Submission(carrier, eval_date) for eval_date in dict.fromkeys(eval_dates)
    ]
    submissions_df = cross_join_submissions(spark.range(1), submissions)
    gl_df = feed.submission.stamp(standardize_gl(feed.rows, feed.layout))
    sorted_df = sort_for_storage(
        fact_from_gl(gl_df, lookups, Layers([feed]).ulae_carriers, FLAG_DATES)
    )
    batches = list(batched(submissions, DATES_PER_TASK))
    fact_df = union_all([revalue(sorted_df, batch) for batch in batches])
    replace_submissions(fact_df, path, submissions_df, open_files=len(batches[0]))
    return read_fact(spark, path)


def publish_calendar(spark: SparkSession, today: date | None, target: str) -> DataFrame:
    """Overwrite the calendar table with the days around ``today`` (empty if None) and return it."""
    empty_df = constant_frame(spark, {"date_day": "date"})
    days_df = Calendar.around(today).days(spark) if today else empty_df
    return replace_table(days_df, target)
