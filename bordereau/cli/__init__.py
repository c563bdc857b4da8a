"""Command-line interface. Exits with 1 if an error-level check fails and 2 on a usage error."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from bordereau.cli import building, reporting, stored_reports, streams
from bordereau.cli.options import UsageError, validate_output_paths
from bordereau.quality.settings import SettingsError
from bordereau.session import get_session
from bordereau.sources.workspace import working_tables

COMMANDS = (
    *building.COMMANDS,
    *reporting.COMMANDS,
    *stored_reports.COMMANDS,
    *streams.COMMANDS,
)

_USAGE_ERRORS = (
    UsageError,
    SettingsError,
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="bordereau", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    args = parser.parse_args(argv)
    try:
        validate_output_paths(args)
        with working_tables():
            failed = args.run(get_session(), args)
    except _USAGE_ERRORS as error:
        parser.error(str(error).splitlines()[0])
    return 1 if failed else 0
