"""Parse carrier CSV files line by line so that a malformed record never affects other records.

Spark's CSV reader fails the whole job on one bad header, repairs malformed quoting, accepts
numbers such as ``1,250`` and cannot report which line failed. This module validates each line
separately.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.codes import NULL_TOKEN
from bordereau.functions.sql import literal, one_of
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import (
    add_columns,
    split_codegen_method,
    filter_without_pushdown,
    summarize,
)
from bordereau.operators.windows import over
from bordereau.sources.schemas import CSV_LINES, STANDARD_FEED, Schema
from bordereau.sources.tables import read_table
from bordereau.sources.workspace import temporary_table

# These patterns avoid backtracking, so fields of any length are matched in a single pass.
_QUOTED_TEXT = '(?:[^"]+|"")*+'
_UNQUOTED_TEXT = '[^,"]*'
_FIELD = f'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_FIELD_TEXT_AS_GROUP_2 = rf'\G("?+)((?>(?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT}))\1,'
_PLAIN_NUMBER = r"^-?\d++(?:\.\d++)?\z"


@contextmanager
def open_lines(spark: SparkSession, source: str) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``file_name``, ``line_no`` and ``line_text``, valid within the context.

    The source is a directory of CSV files or a ``.parquet`` archive with one row per line.
    CSV lines are first materialized with their positions, because another scan might split the
    files differently. That copy contains personal data and is deleted when the context exits.
    """
    if source.rstrip("/").endswith(".parquet"):
        yield read_table(spark, source, CSV_LINES)
        return
    raw_lines = spark.read.text(source).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    with temporary_table(raw_lines, "csv-lines") as lines:
        yield _with_line_numbers(lines)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign per-file line numbers, even when a file's blocks are read by different tasks.

    Positions are consecutive within a block, so only one row per block needs to be sorted.
    """
    block_key = ["file_path", "block_start"]
    blocks = summarize(
        lines, [*block_key, "file_name"], length="count(*)", last="max(position)"
    )
    offset_expr = f"""if(file_path = min(file_path) {over(["file_name"])},
                   sum(length) {over(["file_name"], "block_start")} - last,
                   raise_error(concat('several files are named ', file_name)))"""
    offsets = blocks.selectExpr(*block_key, f"{offset_expr} AS shift")
    return lines.join(broadcast_if_small(offsets), block_key).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def accepted_records(lines: DataFrame, schema: Schema = STANDARD_FEED) -> DataFrame:
    """Return ``file_name`` and the typed fields for each valid line."""
    parsed_df = _parse_and_validate(
        _record_lines(lines, schema).filter("has_header"), schema
    )
    # A generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    record_expr = f"struct(file_name, {', '.join(schema)})"
    return parsed_df.selectExpr(
        f"inline(if(reason IS NULL, array({record_expr}), NULL))"
    )


def rejected_lines(lines: DataFrame, schema: Schema = STANDARD_FEED) -> DataFrame:
    """Return the raw lines that fail validation, with ``reason`` and ``bad_column``.

    The reason is BAD_HEADER for every line of a file whose header does not match the schema,
    BAD_SHAPE for malformed quoting or a wrong field count, and BAD_NUMBER for a numeric field that
    is not a plain decimal or overflows its type; ``bad_column`` names the first such field.
    """
    # Prefilter with one regex that matches most valid lines, so only the rest need parsing.
    pattern = literal(rf"^{','.join(map(_valid_field_pattern, schema.values()))}\z")
    records = _record_lines(lines, schema)
    candidates_df = records.filter(
        f"has_header IS NULL OR line_text NOT RLIKE {pattern}"
    )
    rejected_df = filter_without_pushdown(
        _parse_and_validate(candidates_df, schema), "reason IS NOT NULL"
    )
    return rejected_df.selectExpr(*CSV_LINES, "reason", "bad_column")


def _record_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Drop valid header lines and add ``has_header``: true if the file had one, otherwise null."""
    is_header = f"line_no = 1 AND line_text = {literal(','.join(schema))}"
    valid_headers = lines.filter(is_header).selectExpr(
        "file_name", "true AS has_header"
    )
    return lines.filter(f"NOT ({is_header})").join(
        broadcast_if_small(valid_headers), "file_name", "left"
    )


def _parse_and_validate(records: DataFrame, schema: Schema) -> DataFrame:
    """Append the typed fields, ``bad_column`` and ``reason``, which is null for a valid line."""
    split_df = split_codegen_method(
        add_columns(records, fields=_split_fields("line_text", len(schema)))
    )
    fields_df = add_columns(
        split_df, **{f"{name}_text": _field_expr(i) for i, name in enumerate(schema)}
    )
    cast_exprs = {
        name: _cast_expr(f"{name}_text", dtype) for name, dtype in schema.items()
    }
    typed_df = add_columns(split_codegen_method(fields_df), **cast_exprs)

    is_malformed = f"fields IS NULL OR size(fields) != {len(schema)}"
    bad_number_cases = " ".join(
        f"WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN {literal(name)}"
        for name, dtype in schema.items()
        if dtype != "string"
    )
    first_bad_column = f"CASE WHEN has_header IS NULL OR {is_malformed} THEN NULL {bad_number_cases} END"
    return add_columns(
        add_columns(
            split_codegen_method(typed_df),
            bad_column=f"CAST({first_bad_column} AS STRING)",
        ),
        reason=f"""CASE WHEN has_header IS NULL THEN 'BAD_HEADER'
                        WHEN {is_malformed} THEN 'BAD_SHAPE'
                        WHEN bad_column IS NOT NULL THEN 'BAD_NUMBER' END""",
    )


def _valid_field_pattern(kind: str) -> str:
    """Build a regex that matches nearly all valid fields of the given type and no invalid ones."""
    if kind == "string":
        return _FIELD
    if not (decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)):
        raise ValueError(f"CSV feed columns must be strings or decimals, not {kind}")
    # Reserve one digit for a carry from rounding.
    max_digits = int(decimal_match[1]) - int(decimal_match[2]) - 1
    number_pattern = rf"-?\d{{1,{max_digits}}}+(?:\.\d++)?|" if max_digits > 0 else ""
    return f"(?>{number_pattern}{NULL_TOKEN}|)"


def _split_fields(line: str, field_count: int) -> str:
    """Build a SQL expression that splits a line into fields and strips enclosing quotes.

    It evaluates to null if a line containing quotes does not parse into ``field_count`` fields.
    """
    line_pattern = literal(rf"^{_FIELD}(?:,{_FIELD}){{{field_count - 1}}}\z")
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {line_pattern}
        THEN regexp_extract_all(concat({line}, ','), {literal(_FIELD_TEXT_AS_GROUP_2)}, 2)
    END"""


def _field_expr(position: int) -> str:
    field = f"get(fields, {position})"
    return f"if({one_of(field, ('', NULL_TOKEN))}, NULL, {field})"


def _cast_expr(column: str, kind: str) -> str:
    if kind == "string":
        return f"""replace({column}, '""', '"')"""
    return f"if({column} RLIKE {literal(_PLAIN_NUMBER)}, try_cast({column} AS {kind}), NULL)"
