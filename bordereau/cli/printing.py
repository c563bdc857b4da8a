"""Helpers for printing results to stdout or writing them to a table."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bordereau.cli.options import option
from bordereau.quality.checks import ERROR
from bordereau.sources.tables import replace_table

OUTPUT = (
    option("--output", "a table for the whole result"),
    option(
        "--show", "rows to print without --output (%(default)s)", type=int, default=50
    ),
)


def output_result(result: DataFrame, args: Namespace) -> None:
    """Write the result to ``--output`` if given, otherwise print up to ``--show`` rows."""
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(args.show, truncate=False)


def print_table(header: Sequence[str], rows: Sequence[Sequence[object]]) -> None:
    """Print rows in aligned columns."""
    lines = [
        ["" if cell is None else str(cell) for cell in line] for line in [header, *rows]
    ]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    for line in lines:
        print("  ".join(map(str.ljust, line, widths)).rstrip())


def print_report(report: DataFrame) -> bool:
    """Print a report with one row per check or lookup; return whether any status is an error."""
    rows = sorted(report.collect(), key=str)
    print_table(report.columns, rows)
    return any(row.status == ERROR for row in rows)
