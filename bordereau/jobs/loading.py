"""Load delivered CSV files and manually maintained lookups into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.jobs.build import publish_fact
from bordereau.plans.fact import Layers
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import Feed
from bordereau.plans.submission import Submission
from bordereau.quality.lookup_audit import audit_lookups
from bordereau.sources.csv_feed import accepted_records, open_lines, rejected_lines
from bordereau.sources.schemas import BAND_SETS, CODE_MAPS
from bordereau.sources.tables import read_table, replace_table


def load_csv_feed(
    spark: SparkSession, source: str, target: str, quarantine_target: str
) -> DataFrame:
    """Overwrite the landing table with the valid CSV records and return the stored rows."""
    with open_lines(spark, source) as lines_df:
        return replace_table(
            _quarantine_invalid_records(lines_df, quarantine_target), target
        )


def build_from_csv(
    spark: SparkSession,
    source: str,
    submission: Submission,
    target: str,
    quarantine_target: str,
    lookups: Lookups = STANDARD_LOOKUPS,
) -> DataFrame:
    """Rebuild the fact table from the valid CSV records and return the stored rows."""
    with open_lines(spark, source) as lines_df:
        feed = Feed(
            _quarantine_invalid_records(lines_df, quarantine_target), submission
        )
        return publish_fact(Layers([feed], lookups), target)


def load_user_lookups(
    spark: SparkSession, code_maps_path: str, band_sets_path: str, path: str
) -> DataFrame:
    """Write code maps and band sets under ``path``, partitioned by name, and return their audit.

    The sources are usually CSV files. Codes are read as strings to preserve leading zeros.
    """
    codes_df = read_table(spark, code_maps_path, CODE_MAPS)
    bands_df = read_table(spark, band_sets_path, BAND_SETS)
    replace_table(codes_df, f"{path}/code_maps.parquet", partition_by=["map_name"])
    replace_table(bands_df, f"{path}/band_sets.parquet", partition_by=["set_name"])
    return audit_lookups(codes_df, bands_df)


def _quarantine_invalid_records(
    lines_df: DataFrame, quarantine_target: str
) -> DataFrame:
    """Overwrite the quarantine table with the raw rejected lines and return the valid records."""
    replace_table(rejected_lines(lines_df), quarantine_target)
    return accepted_records(lines_df)
