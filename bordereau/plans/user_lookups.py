"""Apply user-defined code maps and band sets to the fact table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal
from bordereau.operators.joins import range_join, broadcast_if_small, lookup_join
from bordereau.operators.rows import unpivot, summarize
from bordereau.plans.lookups import STANDARD_LOOKUPS


@dataclass(frozen=True)
class CodeMap:
    """A named mapping from the fact column ``code`` to the output column ``into``."""

    name: str
    code: str
    into: str


CODE_MAPS = (
    CodeMap("class_group", code="class", into="mcg"),
    CodeMap("loss_kind", code="tol", into="loss_kind"),
    CodeMap("state_zone", code="st", into="state_zone"),
)


def apply_code_maps(
    fact_df: DataFrame, code_maps_df: DataFrame, maps: Sequence[CodeMap] = CODE_MAPS
) -> DataFrame:
    """Populate each map's output column with a left join. Duplicate codes cause row fan-out."""
    for code_map in maps:
        entries_df = code_maps_df.filter(f"map_name = {literal(code_map.name)}")
        lookup_df = entries_df.selectExpr("raw_code", "mapped_code")
        fact_df = lookup_join(
            fact_df.drop(code_map.into), code_map.code, lookup_df, code_map.into
        )
    return fact_df


def band_distribution(fact_df: DataFrame, band_sets_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by band set and band, including unmatched amounts.

    Each set applies to written 'premium' or to positive incurred 'loss'. Rows are pre-aggregated
    by amount so that the join processes each distinct amount only once.
    """
    long_df = unpivot(
        fact_df, {"premium": "wprem", "loss": "tl_inc_indem"}, "applies_to", "amount"
    )
    eligible_df = long_df.filter("applies_to = 'premium' OR amount > 0")
    counts_df = summarize(eligible_df, ["applies_to", "amount"], n="count(*)")

    set_keys = ["set_name", "applies_to"]
    max_premium = STANDARD_LOOKUPS.policy_bands.ceiling
    max_loss = STANDARD_LOOKUPS.loss_bands.ceiling
    upper_bound = (
        f"coalesce(band_max, if(applies_to = 'premium', {max_premium}, {max_loss}))"
    )
    bands_df = band_sets_df.selectExpr(
        *set_keys, "band", "band_min", f"{upper_bound} AS band_max"
    )
    set_keys_df = broadcast_if_small(bands_df.selectExpr(*set_keys).distinct())
    counts_by_set_df = counts_df.join(set_keys_df, "applies_to")
    return summarize(
        range_join(counts_by_set_df, "amount", bands_df, on=set_keys),
        [*set_keys, "band_min IS NOT NULL AS matched", "band"],
        row_count="sum(n)",
        total_amount="sum(amount * n)",
    )
