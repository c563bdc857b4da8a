"""Data profiling for raw feeds and the pipeline layers built from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bordereau.functions.codes import NULL_TOKEN
from bordereau.functions.dates import DateFormat, parse_date
from bordereau.functions.sql import (
    array_literal,
    fingerprint,
    literal,
    named,
    ratio,
    total,
)
from bordereau.operators.rows import (
    constant_frame,
    add_columns,
    unpivot,
    summarize,
    union_all,
)
from bordereau.operators.windows import over
from bordereau.plans.enrichment import INCURRED_INDEMNITY
from bordereau.plans.fact import VIEW_NAMES, Layers
from bordereau.plans.staging import IS_GL, Feed, standardize_gl

UNFLAGGED = "CLEAN"

_VOLUME_AGGREGATES = {
    "row_count": "count(*)",
    "claim_rows": "count(claim_id)",
    "written_premium": total("wprem"),
}


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each column's missing values, exact distinct count and maximum string length.

    The output contains no raw values.
    """
    columns = raw_df.columns
    value_counts = _value_counts(raw_df, columns)
    placeholder_rows = constant_frame(
        raw_df.sparkSession,
        dict(value_counts.dtypes),
        [(i, None, 0) for i in range(len(columns))],
    )
    is_string = (
        f"{array_literal(dtype == 'string' for _, dtype in raw_df.dtypes)}[position]"
    )
    profile = summarize(
        union_all([value_counts, placeholder_rows]),
        ["position"],
        row_count="sum(n)",
        null_count="sum(if(value IS NULL, n, 0))",
        token_count=f"sum(if(value = {literal(NULL_TOKEN)}, n, 0))",
        blank_count="sum(if(trim(value) = '', n, 0))",
        distinct_count="count(value)",
        max_length=f"max(if({is_string}, length(value), NULL))",
    )
    return profile.selectExpr(
        f"{array_literal(columns)}[position] AS column_name", "* EXCEPT (position)"
    )


def date_form_profile(
    raw_df: DataFrame, formats: Mapping[str, Sequence[DateFormat]]
) -> DataFrame:
    """Count total and parseable values per pattern, such as ``99/99/9999``, in each date column.

    ``formats`` maps each column to its accepted formats. Each distinct value is parsed only once.
    """
    parse_cases = " ".join(
        f"WHEN {i} THEN {parse_date('value', formats[name])}"
        for i, name in enumerate(formats)
    )
    parsed_df = add_columns(
        _value_counts(raw_df, list(formats)),
        column_name=f"{array_literal(formats)}[position]",
        shape="regexp_replace(regexp_replace(value, '[0-9]', '9'), '[A-Za-z]', 'A')",
        day=f"CASE position {parse_cases} END",
    )
    return summarize(
        parsed_df,
        ["column_name", "shape"],
        row_count="sum(n)",
        parsed_count="sum(if(day IS NULL, 0, n))",
        first_date="min(day)",
        last_date="max(day)",
    )


def line_profile(staged: DataFrame) -> DataFrame:
    """Aggregate rows and premium by carrier and line, marking the lines that pass the GL filter."""
    is_gl = f"coalesce({IS_GL}, false)"
    totals = summarize(
        staged, ["carrier_code", "asl_normalized"], kept=is_gl, **_VOLUME_AGGREGATES
    )
    return add_columns(
        totals, row_share=ratio("row_count", f"sum(row_count) {over(['carrier_code'])}")
    )


def control_totals(layers: Layers) -> DataFrame:
    """Compute row, claim and premium totals for each layer's view to help locate discrepancies.

    Layers with no possible lookup fan-out between them share one scan.
    """
    layers.expose_all()
    totals = []
    for group in layers.with_same_rows():
        views = {layer: literal(VIEW_NAMES[layer]) for layer in group}
        group_totals = summarize(getattr(layers, group[0]), **_VOLUME_AGGREGATES)
        totals.append(unpivot(group_totals, views, "layer", "view_name"))
    return union_all(totals).select("layer", "view_name", *_VOLUME_AGGREGATES)


def flag_profile(
    fact: DataFrame, by: Sequence[str] = ("carrier_code", "year")
) -> DataFrame:
    """Aggregate rows, premium and incurred indemnity by group and quality flag.

    A row counts under each of its flags, so a group's shares can add up to more than 1.
    """
    amounts = {
        "written_premium": "sum(wprem)",
        "total_incurred_indemnity": "sum(tl_inc_indem)",
    }
    combinations = summarize(fact, [*by, "qc_flag"], n="count(*)", **amounts)
    counts_df = add_columns(combinations, group_rows=f"sum(n) {over(by)}")
    exploded_df = add_columns(
        counts_df, flag=f"explode(split(coalesce(qc_flag, {literal(UNFLAGGED)}), ';'))"
    )
    return summarize(
        exploded_df,
        [*by, "flag"],
        row_count="sum(n)",
        row_share=ratio("sum(n)", "max(group_rows)"),
        **{name: f"sum({name})" for name in amounts},
    )


def duplicate_row_profile(feed: Feed) -> DataFrame:
    """Find duplicate general-liability rows and the excess amounts they add to the fact table.

    Duplicates match on every raw column. Those columns are hashed before the shuffle, so no
    personal data is shuffled.
    """
    row_hash = fingerprint(feed.layout.schema)
    staged = standardize_gl(feed.rows, feed.layout, keep=named(row_hash))
    counts_df = summarize(
        staged,
        [
            *row_hash,
            "policy_id",
            "claim_id",
            "wprem",
            f"{INCURRED_INDEMNITY} AS incurred",
        ],
        copies="count(*)",
    )
    return counts_df.filter("copies > 1").selectExpr(
        "policy_id",
        "claim_id",
        "copies",
        "wprem * (copies - 1) AS excess_premium",
        "incurred * (copies - 1) AS excess_incurred",
    )


def _value_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each column ``position`` and ``value``, cast to string."""
    cast_exprs = {i: f"CAST(`{name}` AS STRING)" for i, name in enumerate(columns)}
    unpivoted_df = unpivot(raw_df, cast_exprs, "position", "value")
    return summarize(unpivoted_df, ["position", "value"], n="count(*)")
