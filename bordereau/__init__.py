"""Insurance premium and loss reporting on Apache Spark.

A :class:`Feed` holds a carrier's raw rows. :class:`Layers` transforms feeds into the
general-liability fact table, which is the input to data quality checks, metrics and reports.
"""

from bordereau.book import Book
from bordereau.jobs.build import publish_fact
from bordereau.jobs.gated import build_and_check, build_with_gates
from bordereau.metrics.request import Between, MetricRequest, OneOf
from bordereau.plans.fact import Layers
from bordereau.plans.layouts import FeedLayout
from bordereau.plans.staging import Feed
from bordereau.plans.submission import Submission
from bordereau.quality.settings import Settings
from bordereau.quality.suite import run_suite
from bordereau.sources.fact_table import read_fact

__all__ = [
    "Between",
    "Book",
    "Feed",
    "FeedLayout",
    "Layers",
    "MetricRequest",
    "OneOf",
    "Settings",
    "Submission",
    "build_and_check",
    "build_with_gates",
    "publish_fact",
    "read_fact",
    "run_suite",
]
