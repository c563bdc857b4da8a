"""Helpers for declaring CLI commands and their shared options."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from posixpath import normpath

from pyspark.sql import DataFrame, SparkSession

from bordereau.plans.fact import Layers
from bordereau.plans.layouts import LAYOUTS, FeedLayout
from bordereau.plans.lookups import (
    STANDARD_LOOKUPS,
    Lookups,
    lookups_for_set,
    read_lookups,
)
from bordereau.plans.staging import Feed
from bordereau.plans.submission import DEFAULT_EVAL_DATE, Submission
from bordereau.quality.settings import STANDARD_SETTINGS, Settings
from bordereau.sources.schemas import OWN_ACCEPTED, OWN_LOOKUPS, Schema
from bordereau.sources.tables import read_table

Option = tuple[str, dict]
Reader = Callable[[SparkSession, str, Schema], DataFrame]


class UsageError(Exception):
    """Raised when the arguments parse successfully but are invalid for the command."""


@dataclass(frozen=True)
class Command:
    """A subcommand. ``run`` supplies its name and help text, and returns True on failure."""

    run: Callable[[SparkSession, Namespace], bool | None]
    options: Sequence[Option]

    def add_to(self, subparsers) -> None:
        """Register the command with the parser."""
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=self.run)
        for flag, settings in self.options:
            parser.add_argument(flag, **settings)


def option(flag: str, help_text: str, **settings: object) -> Option:
    """Declare an optional argument."""
    return flag, {"help": help_text, **settings}


def required_option(flag: str, help_text: str, **settings: object) -> Option:
    """Declare a required argument."""
    return option(flag, help_text, required=True, **settings)


def iso_date(text: str) -> date:
    """Parse a date in YYYY-MM-DD format."""
    return date.fromisoformat(text)


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(error) from error


FEED = required_option(
    "--feed",
    f"a carrier's code, its layout ({', '.join(LAYOUTS)} or a JSON file) and its landing table",
    nargs=3,
    action="append",
    metavar=("CARRIER", "LAYOUT", "SOURCE"),
)
EVAL_DATE = option(
    "--eval-date",
    "the evaluation date (%(default)s)",
    type=iso_date,
    default=DEFAULT_EVAL_DATE,
)
LOOKUPS = (
    option("--lookups", "a folder of CSV files that replace standard lookups"),
    option(
        "--lookup-set",
        "or a set's name, the table of lookups and the table of accepted results that hold it",
        nargs=3,
        metavar=("NAME", "LOOKUPS", "ACCEPTED"),
    ),
)
CHECKING = (
    option(
        "--settings",
        "a JSON file with this run's lines, severities and limits",
        type=_settings_file,
        default=STANDARD_SETTINGS,
    ),
    option("--store-failures", "an audit table for the violating rows"),
)
TARGET = required_option("--target", "the table to write")
QUARANTINE = required_option("--quarantine", "the table for what is set aside")
REGISTER = required_option("--register", "the table of deliveries")

BUILD_INPUTS = (FEED, EVAL_DATE, *LOOKUPS)

_INPUT_ARGS = (
    "source",
    "rows",
    "register",
    "fact",
    "old",
    "new",
    "code_maps",
    "band_sets",
)
_OUTPUT_ARGS = ("target", "quarantine", "output", "store_failures", "checkpoint")


def validate_output_paths(args: Namespace) -> None:
    """Raise ``UsageError`` if an output path matches an input path or another output path."""
    used_paths = [source for _, _, source in getattr(args, "feed", [])]
    used_paths += [
        location for name in _INPUT_ARGS if (location := getattr(args, name, None))
    ]
    used_paths += (getattr(args, "lookup_set", None) or [])[1:]
    for name in _OUTPUT_ARGS:
        if location := getattr(args, name, None):
            if normpath(location) in map(normpath, used_paths):
                raise UsageError(f"{location} is already used by another argument")
            used_paths.append(location)


def load_feeds(
    spark: SparkSession, args: Namespace, reader: Reader = read_table
) -> list[Feed]:
    """Load the feeds specified by ``--feed``."""
    feeds = []
    for carrier, layout_name, source in args.feed:
        layout = _load_layout(layout_name)
        submission = Submission(carrier, getattr(args, "eval_date", DEFAULT_EVAL_DATE))
        feeds.append(Feed(reader(spark, source, layout.schema), submission, layout))
    return feeds


def load_single_feed(spark: SparkSession, args: Namespace) -> Feed:
    """Load the feed for a command that accepts exactly one ``--feed``."""
    if len(args.feed) > 1:
        raise UsageError("this command takes a single --feed")
    return load_feeds(spark, args)[0]


def resolve_lookups(spark: SparkSession, args: Namespace) -> Lookups:
    """Return the lookups specified by the ``LOOKUPS`` options, defaulting to the standard ones."""
    if args.lookups and args.lookup_set:
        raise UsageError("give --lookups or --lookup-set, not both")
    if args.lookup_set:
        set_name, lookups_path, accepted_path = args.lookup_set
        tables = read_table(spark, lookups_path, OWN_LOOKUPS), read_table(
            spark, accepted_path, OWN_ACCEPTED
        )
        return lookups_for_set(*tables, set_name)
    return read_lookups(spark, args.lookups) if args.lookups else STANDARD_LOOKUPS


def build_layers_from_args(
    spark: SparkSession, args: Namespace, reader: Reader = read_table
) -> Layers:
    """Build the pipeline layers from the ``BUILD_INPUTS`` options."""
    return Layers(load_feeds(spark, args, reader), resolve_lookups(spark, args))


def _load_layout(name: str) -> FeedLayout:
    if name in LAYOUTS:
        return LAYOUTS[name]
    try:
        return FeedLayout.from_json(Path(name).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise UsageError(f"cannot use the layout {name!r}: {error}") from error
