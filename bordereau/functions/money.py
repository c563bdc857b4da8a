"""SQL expressions for rounding and prorating monetary amounts. Ties round away from zero."""


def round_to_units(amount: str) -> str:
    """Round an amount to whole units. BIGINT overflow fails the job."""
    return f"CAST(round({amount}) AS BIGINT)"


def prorate(amount: str, days: str, term_days: str) -> tuple[str, str]:
    """Compute ``amount * days / term_days`` to three decimals as additive (units, thousandths).

    For ``0 <= days <= term_days``, all intermediate values fit in 64 bits and the result is exact.
    Floating point would round some ties incorrectly, and decimal division would be far slower.
    """
    units = f"({amount} DIV {term_days} * {days})"
    rounding_offset = f"if({amount} < 0, -{term_days}, {term_days})"
    thousandths = f"(({amount} % {term_days} * {days} * 2000 + {rounding_offset}) DIV (2 * {term_days}))"
    return units, thousandths


def decimal_from_parts(units: str, thousandths: str) -> str:
    """Combine whole units and thousandths into a ``DECIMAL(38,3)`` amount."""
    return f"CAST({units} + {thousandths} * 0.001 AS DECIMAL(38,3))"


def earned_premium(written_premium: str, start: str, end: str, as_of: str) -> str:
    """Compute premium earned by ``as_of``, prorated daily, or null if any input is null.

    A zero-length or inverted term is unearned through its start date and fully earned after it.
    """
    elapsed_days = f"datediff({as_of}, {start})"
    term_days = f"datediff({end}, {start})"
    return f"""CASE
        WHEN {written_premium} IS NULL OR {end} IS NULL THEN NULL
        WHEN {as_of} <= {start} THEN 0
        WHEN {as_of} > {start} AND {as_of} >= {end} THEN {written_premium}
        ELSE {decimal_from_parts(*prorate(written_premium, elapsed_days, term_days))}
    END"""
