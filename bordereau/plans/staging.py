"""The first two layers: standardize the feeds, then filter them to general liability."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.sql import named, one_of
from bordereau.plans.layouts import STANDARD_LAYOUT, FeedLayout
from bordereau.plans.submission import Submission
from bordereau.plans.vocabulary import GL_LINES
from bordereau.sources.tables import read_table

IS_GL = one_of("asl_normalized", GL_LINES)
IS_CLAIM = "claim_id IS NOT NULL"


def standardize(
    raw_df: DataFrame, layout: FeedLayout = STANDARD_LAYOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` expressions and the staged columns. PII is dropped at this step."""
    return raw_df.selectExpr(*keep, *named(layout.staged_columns))


def filter_gl_rows(staged_df: DataFrame, lines: Sequence[str] = GL_LINES) -> DataFrame:
    """Filter to general-liability rows. No other step between feed and fact table drops rows."""
    return staged_df.filter(one_of("asl_normalized", lines))


def standardize_gl(
    raw_df: DataFrame,
    layout: FeedLayout = STANDARD_LAYOUT,
    keep: Sequence[str] = (),
    lines: Sequence[str] = GL_LINES,
) -> DataFrame:
    """Apply :func:`standardize` to general-liability rows, pushing down the filter if possible."""
    if line_filter := layout.raw_line_filter(lines):
        return standardize(raw_df.filter(line_filter), layout, keep)
    return filter_gl_rows(standardize(raw_df, layout, keep), lines)


@dataclass(frozen=True)
class Feed:
    """A carrier's raw rows with their submission metadata and feed layout."""

    rows: DataFrame
    submission: Submission = Submission()
    layout: FeedLayout = STANDARD_LAYOUT

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        submission: Submission = Submission(),
        layout: FeedLayout = STANDARD_LAYOUT,
    ) -> "Feed":
        """Read a feed from a landing table using the layout's declared schema."""
        return cls(read_table(spark, source, layout.schema), submission, layout)

    def with_rows(self, df: DataFrame) -> "Feed":
        """Return a copy of this feed with its rows replaced by ``df``."""
        return replace(self, rows=df)

    def staged(self) -> DataFrame:
        """Standardize all rows and add the submission metadata columns."""
        return self.submission.stamp(standardize(self.rows, self.layout))

    def staged_gl(self, lines: Sequence[str] = GL_LINES) -> DataFrame:
        """Return the general-liability rows of :meth:`staged`."""
        return self.submission.stamp(
            standardize_gl(self.rows, self.layout, lines=lines)
        )
