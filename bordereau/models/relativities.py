"""Territory and class relativities by multiplicative minimum-bias balancing (Bailey, 1963)."""

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal, ratio, total
from bordereau.operators.rows import (
    add_columns,
    filter_without_pushdown,
    summarize,
    union_all,
)
from bordereau.operators.windows import over
from bordereau.sources.workspace import checkpoint

_DIMENSIONS = ("terr", "class")
_CHECKPOINT_INTERVAL = 4


def minimum_bias_factors(fact_df: DataFrame, sweeps: int = 20) -> DataFrame:
    """Compute the premium, losses and loss-ratio factor of every territory and class.

    Runs ``sweeps`` iterations. Each solves for the territory factors that make expected losses
    equal actual losses with the class factors fixed, then does the same for the class factors.

    The fact table is read once and aggregated to one row per territory and class, holding both
    factors. Each update is one window over those rows, so neither dimension's cardinality is limited.
    """
    if sweeps < 1:
        raise ValueError("balancing needs at least one sweep")
    rated_df = filter_without_pushdown(
        fact_df, "terr IS NOT NULL AND class IS NOT NULL AND prem > 0"
    )
    losses = f"greatest({total('tl_inc_indem')}, 0)"
    cells_df = checkpoint(
        summarize(rated_df, _DIMENSIONS, premium="sum(prem)", losses=losses)
    )
    (base_loss_ratio,) = cells_df.selectExpr(
        ratio("sum(losses)", "sum(premium)")
    ).first()
    expected_losses = f"CAST(premium AS DOUBLE) * {literal(base_loss_ratio)}"
    cells_df = add_columns(
        cells_df, expected=expected_losses, terr_factor="1D", class_factor="1D"
    )

    for iteration in range(1, sweeps + 1):
        cells_df = _update_factors(
            _update_factors(cells_df, "terr", given="class"), "class", given="terr"
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == sweeps:
            cells_df = checkpoint(cells_df)

    return union_all(
        [
            summarize(
                cells_df,
                [f"{literal(dimension)} AS dimension", f"{dimension} AS value"],
                premium="sum(premium)",
                losses="sum(losses)",
                factor=f"max({dimension}_factor)",
            )
            for dimension in _DIMENSIONS
        ]
    )


def _update_factors(cells_df: DataFrame, dimension: str, given: str) -> DataFrame:
    """Recompute the factors of ``dimension``, holding the factors of ``given`` fixed."""
    window = over([dimension])
    factor = ratio(f"sum(losses) {window}", f"sum(expected * {given}_factor) {window}")
    updated_factor = f"coalesce({factor}, 1) AS {dimension}_factor"
    return cells_df.selectExpr(f"* EXCEPT ({dimension}_factor)", updated_factor)
