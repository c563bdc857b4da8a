"""A book of business stored as a directory of Parquet tables, read by the predefined queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bordereau.plans.fact import Layers
from bordereau.plans.layouts import EXPOSURE_LAYOUT
from bordereau.plans.lookups import Lookups, lookups_for_set
from bordereau.plans.staging import Feed
from bordereau.plans.submission import DEFAULT_EVAL_DATE, Submission
from bordereau.sources import schemas
from bordereau.sources.tables import read_parquet

TABLE_SCHEMAS = {
    "carrier_b_feed": schemas.STANDARD_FEED,
    "carrier_a_feed": schemas.EXPOSURE_FEED,
    "carrier_c_lines": schemas.CSV_LINES,
    "deliveries": schemas.DELIVERIES,
    "delivery_rows": schemas.DELIVERY_ROWS,
    "code_maps": schemas.CODE_MAPS,
    "band_sets": schemas.BAND_SETS,
    "own_lookups": schemas.OWN_LOOKUPS,
    "own_accepted": schemas.OWN_ACCEPTED,
}


@dataclass(frozen=True)
class Book:
    """The ``TABLE_SCHEMAS`` tables at ``<folder>/<name>.parquet``, valued as of ``eval_date``."""

    spark: SparkSession
    folder: str
    eval_date: date = DEFAULT_EVAL_DATE

    def path(self, name: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def carrier_b(self) -> Feed:
        """Return the main carrier's feed."""
        return Feed(
            self.table("carrier_b_feed"), Submission("CARRIER_B", self.eval_date)
        )

    def carrier_a(self) -> Feed:
        """Return the feed of the carrier that also reports exposure and unallocated expense."""
        submission = Submission("CARRIER_A", self.eval_date)
        return Feed(self.table("carrier_a_feed"), submission, EXPOSURE_LAYOUT)

    def lookups(self, set_name: str) -> Lookups:
        """Return the standard lookups with overrides from one of the book's custom sets."""
        return lookups_for_set(
            self.table("own_lookups"), self.table("own_accepted"), set_name
        )

    def layers(self) -> Layers:
        """Return the pipeline layers for the main carrier only."""
        return Layers([self.carrier_b()])

    def combined_layers(self) -> Layers:
        """Return the pipeline layers for both carriers combined."""
        return Layers([self.carrier_b(), self.carrier_a()])

    def fact(self) -> DataFrame:
        """Return the main carrier's fact table, computed lazily so unused columns are pruned."""
        return self.layers().fact
