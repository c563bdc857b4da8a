"""Window operators for per-group ranking and gap filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bordereau.functions.sql import named
from bordereau.operators.rows import add_columns


def over(by: Sequence[str], order_by: str | None = None) -> str:
    """Build an OVER clause partitioned on ``by``. With ``order_by``, aggregates are cumulative."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(by)}{order_clause})"


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, numbered from 1 in column ``rank``.

    Each task applies the limit before the shuffle, so a skewed group is never sent in full to
    one partition. Spark applies this optimization for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked_df = add_columns(df, **{rank: f"row_number() {over(by, order_by)}"})
    return ranked_df.filter(f"{rank} <= {limit:d}")


def fill_gaps(
    df: DataFrame, by: Sequence[str], step_col: str, first: int, last: int
) -> DataFrame:
    """Add rows so each group has every integer ``step_col`` from ``first`` to ``last`` inclusive.

    ``df`` must have at most one row per group and step, all within that range. Its other columns
    are treated as measures and set to 0 on the added rows.
    """
    window = over(by, step_col)
    ranges_df = add_columns(
        df,
        _from=f"if(lag({step_col}) {window} IS NULL, {first}, {step_col})",
        _to=f"coalesce(lead({step_col}) {window} - 1, {last})",
    )
    measures = {
        name: f"if(_step = {step_col}, {name}, 0)"
        for name in df.columns
        if name not in (*by, step_col)
    }
    filled_df = add_columns(ranges_df, _step="explode(sequence(_from, _to))")
    return filled_df.selectExpr(*by, f"_step AS {step_col}", *named(measures))
