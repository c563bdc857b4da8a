"""Lookup joins against code tables and range joins against band tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.sql import total
from bordereau.operators.rows import add_columns

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure the DataFrame and add a broadcast hint if it is within the row and byte limits.

    A larger DataFrame is returned unchanged, for a shuffle join with adaptive skew handling.
    """
    sizes_df = df.selectExpr("octet_length(to_json(struct(*))) AS size")
    num_rows, num_bytes = sizes_df.selectExpr("count(*)", total("size")).first()
    is_small = num_rows <= BROADCAST_MAX_ROWS and num_bytes <= BROADCAST_MAX_BYTES
    return F.broadcast(df) if is_small else df


def lookup_join(
    df: DataFrame, code: str, table: DataFrame, into: str, on: Sequence[str] = ()
) -> DataFrame:
    """Left-join a (code, value) lookup table on ``code``, adding the value as column ``into``.

    Unmatched rows get null. Duplicate codes in the table produce one row per match.
    ``on`` lists additional join keys, which must follow the table's first two columns.
    """
    join_keys = {code: "_code"} | {key: f"_code_{key}" for key in on}
    lookup_df = broadcast_if_small(table.toDF("_code", into, *map(join_keys.get, on)))
    condition = " AND ".join(
        f"{key} = {lookup_key}" for key, lookup_key in join_keys.items()
    )
    return df.join(lookup_df, F.expr(condition), "left").drop(*join_keys.values())


def range_join(
    df: DataFrame, amount: str, bands: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``bands`` on ``band_min <= amount <= band_max`` and the join keys in ``on``.

    Each band is exploded into the log-scale bins it overlaps, which makes this an equi-join:
    a row is compared only with the few bands in its bin.
    """
    bins = f"explode(sequence({_slot('band_min')}, {_slot('band_max')}))"
    band_keys = {key: f"_band_{key}" for key in on}
    binned_df = add_columns(
        bands.filter("band_min <= band_max"), _slot=bins
    ).withColumnsRenamed(band_keys)
    conditions = [
        *(f"{key} = {band_key}" for key, band_key in band_keys.items()),
        f"{_slot(amount)} = _slot",
        f"{amount} >= band_min AND {amount} <= band_max",
    ]
    joined_df = df.join(
        broadcast_if_small(binned_df), F.expr(" AND ".join(conditions)), "left"
    )
    return joined_df.drop("_slot", *band_keys.values())


def _slot(amount: str) -> str:
    """Return SQL for a non-decreasing log-scale bin index. About 350 bins cover all 64-bit values."""
    return f"CAST(4 * signum({amount}) * log1p(abs(CAST({amount} AS DOUBLE))) AS INT)"
