"""CLI command for running reports and models on published tables without reading the feeds."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bordereau.analytics import claims, earning, segments, sketches, terms
from bordereau.cli.options import Command, UsageError, option, required_option
from bordereau.cli.printing import OUTPUT, output_result
from bordereau.functions.sql import one_of
from bordereau.history import development
from bordereau.history.claims import status_periods
from bordereau.history.deliveries import SUBMISSION_KEY
from bordereau.models.claim_costs import score_claim_frequency, score_claim_severity
from bordereau.models.relativities import minimum_bias_factors
from bordereau.models.territories import rating_zones
from bordereau.plans.calendar import Calendar, reporting_years
from bordereau.quality.portfolio import portfolio_figures
from bordereau.quality.profiles import flag_profile
from bordereau.sources.schemas import FACT, HISTORY
from bordereau.sources.tables import read_published

# Models score this many years up to the evaluation date and train on earlier years.
SCORED_YEARS = 3


def _cutoff(as_of: date) -> date:
    return date(as_of.year - SCORED_YEARS + 1, 1, 1)


# Single-submission reports. Each takes the submission's fact table and evaluation date.
SUBMISSION_REPORTS = {
    "flags": lambda fact, _: flag_profile(fact),
    "terms": lambda fact, _: terms.term_totals(fact),
    "in-force": lambda fact, as_of: terms.in_force_counts(fact, Calendar.around(as_of)),
    "retention": terms.retention_by_month,
    "earnings": lambda fact, as_of: earning.monthly_earnings(
        fact, reporting_years(as_of)
    ),
    "accident-years": lambda fact, as_of: earning.calendar_year_results(
        fact, ["st"], reporting_years(as_of)
    ),
    "loss-ratios": lambda fact, _: segments.segment_loss_ratios(fact),
    "loss-costs": lambda fact, _: segments.loss_costs(fact),
    "loss-sizes": lambda fact, _: claims.size_distribution(fact),
    "largest-claims": lambda fact, _: claims.top_claims(fact),
    "audit-sample": lambda fact, _: claims.stratified_sample(fact),
    "entity-counts": lambda fact, _: sketches.estimate_distinct_counts(fact),
    "loss-percentiles": lambda fact, _: sketches.loss_percentiles(fact),
    "concentrations": lambda fact, _: sketches.claim_concentrations(fact),
    "relativities": lambda fact, _: minimum_bias_factors(fact),
    "zones": lambda fact, _: rating_zones(fact),
    "frequency": lambda fact, as_of: score_claim_frequency(
        terms.term_totals(fact), _cutoff(as_of)
    ),
    "severity": lambda fact, as_of: score_claim_severity(fact, _cutoff(as_of).year),
}

# Reports that span multiple submissions in the history table.
HISTORY_REPORTS = {
    "submission-checks": lambda history: portfolio_figures(history, by=SUBMISSION_KEY),
    "status-history": status_periods,
    "triangle": development.triangle,
    "chain-ladder": lambda history: development.estimate_ultimate_losses(
        development.triangle(history)
    ),
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or model on a stored fact table or history."""
    df = read_published(
        spark, args.fact, HISTORY if args.name in HISTORY_REPORTS else FACT
    )
    if args.submissions:
        df = df.filter(one_of("submission_id", args.submissions))
    if args.name in HISTORY_REPORTS:
        output_result(HISTORY_REPORTS[args.name](df), args)
    else:
        output_result(
            SUBMISSION_REPORTS[args.name](df, _get_single_eval_date(df)), args
        )


def _get_single_eval_date(fact: DataFrame) -> date:
    """Return the evaluation date, raising ``UsageError`` unless there is exactly one submission.

    Submissions cannot be combined because each is a full snapshot of a book with its own IDs.
    """
    submissions = fact.select(*SUBMISSION_KEY).distinct().take(2)
    if len(submissions) != 1:
        raise UsageError(
            "this report needs exactly one submission; pick it with --submissions"
        )
    return submissions[0].eval_date


_REPORT_NAMES = [*SUBMISSION_REPORTS, *HISTORY_REPORTS]

COMMANDS = (
    Command(
        report,
        [
            option("name", "one of %(choices)s", choices=_REPORT_NAMES, metavar="NAME"),
            required_option(
                "--fact",
                f"the fact table or, for {', '.join(HISTORY_REPORTS)}, the history",
            ),
            option(
                "--submissions", "the ids of the submissions to use (all)", nargs="+"
            ),
            *OUTPUT,
        ],
    ),
)
