"""Layers that combine multiple builds in one DataFrame so the feeds are scanned only once."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from bordereau.functions.sql import array_literal
from bordereau.operators.joins import range_join, lookup_join
from bordereau.operators.rows import add_columns, union_all
from bordereau.plans.enrichment import with_claim_columns, with_loss_size
from bordereau.plans.fact import Layers
from bordereau.plans.lookups import BandLookup, CodeLookup, Lookups

BUILD_NO = "build_no"


@dataclass(frozen=True)
class StackedLayers(Layers):
    """Layers that hold the rows of all builds from ``gl`` onward, identified by ``BUILD_NO``."""

    n_builds: int = 1

    @classmethod
    def of(cls, builds: Sequence[Layers]) -> "StackedLayers":
        """Stack builds that differ only in their lookups, numbering them from 0."""
        lookup_versions = zip(*(build.lookups for build in builds), strict=True)
        lookups = Lookups(*map(_LookupPerBuild, lookup_versions))
        return cls(builds[0].feeds, lookups, builds[0].lines, len(builds))

    @cached_property
    def gl(self) -> DataFrame:
        """The general-liability rows, replicated for each build."""
        return self.for_each_build(super().gl)

    def for_each_build(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per build and add the ``BUILD_NO`` column."""
        return add_columns(
            df, **{BUILD_NO: f"explode({array_literal(range(self.n_builds))})"}
        )


@dataclass(frozen=True)
class StackedClaims:
    """Claim columns computed per build for the given general-liability ``rows``.

    Policy lookup joins are skipped: they can duplicate rows but cannot change the claim values.
    """

    builds: StackedLayers
    rows: DataFrame

    @cached_property
    def claims(self) -> DataFrame:
        """The input rows replicated for each build, with claim amounts and status added."""
        replicated_df = self.builds.for_each_build(self.rows)
        return with_claim_columns(
            replicated_df, self.builds.lookups, self.builds.ulae_carriers
        )

    @cached_property
    def sol(self) -> DataFrame:
        """The ``claims`` rows with the size-of-loss band added."""
        return with_loss_size(self.claims, self.builds.lookups)


@dataclass(frozen=True)
class _LookupPerBuild:
    """A lookup with one version per build."""

    versions: Sequence[CodeLookup] | Sequence[BandLookup]

    def apply(self, df: DataFrame, value: str, into: str) -> DataFrame:
        """Add column ``into`` by looking up ``value`` in the version for each row's build."""
        spark = df.sparkSession
        first_version = self.versions[0]
        if all(version == first_version for version in self.versions):
            return first_version.apply(df, value, into)
        if isinstance(first_version, CodeLookup):
            codes_df = _union_with_build_no(
                version.to_frame(spark).toDF("code", "result")
                for version in self.versions
            )
            return lookup_join(df, value, codes_df, into, on=[BUILD_NO])
        bands_df = _union_with_build_no(
            version.closed(spark) for version in self.versions
        )
        joined_df = range_join(
            df, value, bands_df.withColumnRenamed("band", into), on=[BUILD_NO]
        )
        return joined_df.drop("band_min", "band_max")


def _union_with_build_no(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        [add_columns(df, **{BUILD_NO: str(i)}) for i, df in enumerate(dfs)]
    )
