"""Common row operators built on SQL expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.sql import literal, named, concat_true_flags


def constant_frame(
    spark: SparkSession,
    schema: Mapping[str, str],
    rows: Sequence[Sequence[object]] = (),
) -> DataFrame:
    """Build a small DataFrame from inline SQL literals, so using it starts no Python worker."""
    value_rows = rows or [[None] * len(schema)]
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in value_rows)
    columns = {
        name: f"CAST(col{i} AS {schema[name]})" for i, name in enumerate(schema, 1)
    }
    return spark.sql(
        f"SELECT {', '.join(named(columns))} FROM VALUES {values} WHERE {bool(rows)}"
    )


def add_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append new columns."""
    return df.selectExpr("*", *named(expressions))


def summarize(df: DataFrame, by: Sequence[str] = (), /, **aggregates: str) -> DataFrame:
    """Group and aggregate. ``by`` takes column names or expressions like ``"a + 1 AS b"``."""
    return df.groupBy(*map(F.expr, by)).agg(*map(F.expr, named(aggregates)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot(
    df: DataFrame, values: Mapping[object, str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``values``, putting each key in ``label_col`` and its SQL result in ``value_col``."""
    stack_args = ", ".join(
        f"{literal(key)}, {expression}" for key, expression in values.items()
    )
    return df.selectExpr(
        "*", f"stack({len(values)}, {stack_args}) AS ({label_col}, {value_col})"
    )


def split_codegen_method(df: DataFrame) -> DataFrame:
    """Make whole-stage codegen start a new Java method here, leaving the rows unchanged.

    Spark fuses consecutive projections into one method, and the JVM does not JIT-compile methods
    over 8000 bytes, which makes a long chain about four times slower. A generator gets its own
    method within the same stage, and a single-row generator has negligible overhead.
    """
    return df.selectExpr("*", "inline(array(struct()))")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, such as parsed dates, without predicate pushdown.

    Spark pushes a plain filter below the projection that defines its columns, re-evaluating each
    expression once per reference. A generator that emits zero or one row is not pushed down.
    """
    return add_columns(df, _kept=f"explode(if({condition}, array(true), NULL))").drop(
        "_kept"
    )


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on ``column`` so that downstream filters reuse its computed value.

    Rows are unchanged. Unlike :func:`filter_without_pushdown`, this requires no changes to the
    filters, and filters on other columns are still pushed down.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def explode_matches(
    df: DataFrame, conditions: Mapping[str, str], output_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``output_col``."""
    if any(not name or ";" in name for name in conditions):
        raise ValueError(
            f"condition names must be non-empty and free of ';': {list(conditions)}"
        )
    return add_columns(
        df, **{output_col: f"explode(split({concat_true_flags(conditions)}, ';'))"}
    )
