"""The daily calendar (date spine) for time series reports."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.sql import literal

EARLIEST_DAY = date(2000, 1, 1)
LOOKBACK_YEARS = 10
LOOKAHEAD_DAYS = 30


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def around(cls, today: date) -> "Calendar":
        """Build a calendar from ten years before ``today`` (2000 at the earliest) to 30 days after."""
        anniversary = (
            today.replace(day=28) if (today.month, today.day) == (2, 29) else today
        )
        first = anniversary.replace(
            year=max(today.year - LOOKBACK_YEARS, date.min.year)
        )
        return cls(max(first, EARLIEST_DAY), today + timedelta(days=LOOKAHEAD_DAYS))

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def day_number(self, date_expr: str) -> str:
        """Return SQL for the zero-based index of a date in the calendar."""
        return f"datediff({date_expr}, {literal(self.first)})"

    def day_at(self, index_expr: str) -> str:
        """Return SQL for the date at a zero-based index."""
        return f"date_add({literal(self.first)}, CAST({index_expr} AS INT))"

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with the date in ``date_day``."""
        return spark.range(0, len(self), 1, 1).selectExpr(
            f"{self.day_at('id')} AS date_day"
        )


def reporting_years(as_of: date) -> range:
    """Return the ten calendar years ending with the year of ``as_of``."""
    return range(as_of.year - LOOKBACK_YEARS + 1, as_of.year + 1)
