"""The five lookups used to build the fact table. Each has defaults that can be overridden."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.sql import literal
from bordereau.operators.joins import range_join, lookup_join
from bordereau.operators.rows import constant_frame, add_columns
from bordereau.plans import vocabulary
from bordereau.sources.files import exists
from bordereau.sources.schemas import ACCEPTED_RESULTS, BANDS, Schema
from bordereau.sources.tables import read_table
from bordereau.sources.workspace import materialize


@dataclass(frozen=True)
class Lookup:
    """A named lookup table and the result values accepted by the data quality checks.

    Built-in ``contents`` are constant rows, applied as a CASE expression that is pruned when its
    column is unused. User-supplied contents are a DataFrame of any size, applied as a left join.
    """

    name: str
    schema: Schema
    contents: Sequence[tuple] | DataFrame
    accepted: Sequence[str]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup contents as a typed DataFrame."""
        if isinstance(self.contents, DataFrame):
            return self.contents
        return constant_frame(spark, self.schema, self.contents)


@dataclass(frozen=True)
class CodeLookup(Lookup):
    """A lookup that maps the codes in its first column to the values in its second."""

    SET_COLUMNS = ("code", "mapped_code")

    @property
    def result_column(self) -> str:
        """The name of the column that holds the mapped values."""
        return list(self.schema)[1]

    @cached_property
    def matches_once(self) -> bool:
        """Whether the lookup codes are unique."""
        if isinstance(self.contents, DataFrame):
            codes_df = self.contents.toDF("code", "result")
            return codes_df.selectExpr("count(code) = count(DISTINCT code)").first()[0]
        return len(dict(self.contents)) == len(self.contents)

    def apply(self, df: DataFrame, code_col: str, into: str) -> DataFrame:
        """Add column ``into`` with the mapped value of ``code_col``, or null if unmatched."""
        if isinstance(self.contents, DataFrame) or not self.matches_once:
            return lookup_join(df, code_col, self.to_frame(df.sparkSession), into)
        cases = {
            f"{code_col} = {literal(code)}": value for code, value in self.contents
        }
        return add_columns(df, **{into: _case_expr(cases)})


@dataclass(frozen=True)
class BandLookup(Lookup):
    """A lookup of named, inclusive integer ranges. A null upper bound defaults to ``ceiling``."""

    ceiling: int

    SET_COLUMNS = ("code", "band_min", "band_max")
    result_column = "band"

    @cached_property
    def matches_once(self) -> bool:
        """Whether the bands are non-overlapping."""
        if isinstance(self.contents, DataFrame):
            bands_df = self.closed(self.contents.sparkSession).filter(
                "band_min <= band_max"
            )
            lagged_df = add_columns(
                bands_df, top_below="lag(band_max) OVER (ORDER BY band_min)"
            )
            return lagged_df.filter("top_below >= band_min").isEmpty()
        return all(prev[2] < curr[1] for prev, curr in pairwise(self._ranges()))

    def closed(self, spark: SparkSession) -> DataFrame:
        """Return the bands as a DataFrame, with null upper bounds replaced by ``ceiling``."""
        band_max_expr = f"coalesce(band_max, {self.ceiling}) AS band_max"
        return self.to_frame(spark).selectExpr("band", "band_min", band_max_expr)

    def apply(self, df: DataFrame, amount: str, into: str) -> DataFrame:
        """Add column ``into`` with the band containing ``amount``, or null if unmatched."""
        if isinstance(self.contents, DataFrame) or not self.matches_once:
            bands_df = self.closed(df.sparkSession).withColumnRenamed("band", into)
            return range_join(df, amount, bands_df).drop("band_min", "band_max")
        cases = {
            f"{amount} >= {low} AND {amount} <= {high}": band
            for band, low, high in self._ranges()
        }
        return add_columns(df, **{into: _case_expr(cases)})

    def _ranges(self) -> list[tuple[str, int, int]]:
        closed_ranges = (
            (band, low, self.ceiling if high is None else high)
            for band, low, high in self.contents
            if low is not None
        )
        return sorted(
            (row for row in closed_ranges if row[1] <= row[2]), key=lambda row: row[1]
        )


def _case_expr(cases: dict[str, str | None]) -> str:
    branches = " ".join(
        f"WHEN {cond} THEN {literal(value)}" for cond, value in cases.items()
    )
    return f"CAST({f'CASE {branches} END' if cases else 'NULL'} AS STRING)"


@dataclass(frozen=True)
class Lookups:
    """The lookups used by a single build."""

    subline: CodeLookup
    coverage: CodeLookup
    claim_status: CodeLookup
    policy_bands: BandLookup
    loss_bands: BandLookup

    def __iter__(self) -> Iterator[CodeLookup | BandLookup]:
        return (getattr(self, field.name) for field in fields(self))


# Standard reporting codes and size bands for general liability.
STANDARD_LOOKUPS = Lookups(
    subline=CodeLookup(
        "asl_to_subline",
        {"asl_normalized": "string", "subline": "string"},
        (("171", "GL-PO"), ("172", "GL-PO"), ("181", "GL-PC"), ("182", "GL-PC")),
        vocabulary.SUBLINES,
    ),
    coverage=CodeLookup(
        "asl_to_coverage",
        {"asl_normalized": "string", "coverage_trigger": "string"},
        (("171", "OCC"), ("172", "CM"), ("181", "OCC"), ("182", "CM")),
        vocabulary.COVERAGES,
    ),
    claim_status=CodeLookup(
        "claim_status_codes",
        {"raw_status": "string", "status_code": "string"},
        (("OPEN", "O"), ("CLSD", "C"), ("REOP", "R")),
        vocabulary.CLAIM_STATUSES,
    ),
    policy_bands=BandLookup(
        "policy_size_bands",
        BANDS,
        (
            ("MICRO", 0, 5_000),
            ("SMALL", 5_001, 25_000),
            ("MEDIUM", 25_001, 100_000),
            ("LARGE", 100_001, 500_000),
            ("JUMBO", 500_001, None),
        ),
        vocabulary.POLICY_SIZES,
        ceiling=999_999_999,
    ),
    loss_bands=BandLookup(
        "size_of_loss_bands",
        BANDS,
        (
            ("1", 1, 5_000),
            ("2", 5_001, 10_000),
            ("3", 10_001, 25_000),
            ("4", 25_001, 50_000),
            ("5", 50_001, 100_000),
            ("6", 100_001, 250_000),
            ("7", 250_001, 500_000),
            ("8", 500_001, 1_000_000),
            ("9", 1_000_001, 2_000_000),
            ("10", 2_000_001, 3_000_000),
            ("11", 3_000_001, None),
        ),
        vocabulary.LOSS_SIZES,
        ceiling=999_999_999_999,
    ),
)


def read_lookups(spark: SparkSession, folder: str) -> Lookups:
    """Return the standard lookups, overriding each with ``<folder>/<name>.csv`` if it exists.

    An optional ``accepted_values.csv`` overrides the accepted values of any lookup. The files are
    read only once, so a build uses the same data that it validated.
    """
    paths = {lookup.name: f"{folder}/{lookup.name}.csv" for lookup in STANDARD_LOOKUPS}
    overrides = {
        lookup.name: materialize(
            read_table(spark, paths[lookup.name], lookup.schema), lookup.name
        )
        for lookup in STANDARD_LOOKUPS
        if exists(spark, paths[lookup.name])
    }
    if exists(spark, accepted_path := f"{folder}/accepted_values.csv"):
        return _override_lookups(
            overrides, read_table(spark, accepted_path, ACCEPTED_RESULTS)
        )
    if not overrides:
        raise FileNotFoundError(
            f"none of these lookup files exists: {', '.join(paths.values())}"
        )
    return _override_lookups(overrides, constant_frame(spark, ACCEPTED_RESULTS))


def lookups_for_set(
    lookups_df: DataFrame, accepted_df: DataFrame, set_name: str
) -> Lookups:
    """Like :func:`read_lookups`, but load overrides from two tables filtered by ``set_name``."""
    set_filter = f"set_name = {literal(set_name)}"
    set_df = materialize(lookups_df.filter(set_filter), "lookup-set")
    lookup_names = {name for (name,) in set_df.select("lookup").distinct().collect()}
    overrides = {
        lookup.name: set_df.filter(f"lookup = {literal(lookup.name)}")
        .selectExpr(*lookup.SET_COLUMNS)
        .toDF(*lookup.schema)
        for lookup in STANDARD_LOOKUPS
        if lookup.name in lookup_names
    }
    return _override_lookups(overrides, accepted_df.filter(set_filter))


def _override_lookups(
    overrides: Mapping[str, DataFrame], accepted_df: DataFrame
) -> Lookups:
    accepted_by_lookup = defaultdict(list)
    for name, value in sorted(
        set(accepted_df.select(*ACCEPTED_RESULTS).dropna().collect())
    ):
        accepted_by_lookup[name].append(value)
    return Lookups(
        *(
            replace(
                lookup,
                contents=overrides.get(lookup.name, lookup.contents),
                accepted=accepted_by_lookup.get(lookup.name, lookup.accepted),
            )
            for lookup in STANDARD_LOOKUPS
        )
    )
