"""Submission metadata. A submission is a snapshot of a carrier's full book at an evaluation date."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal, named

DEFAULT_CARRIER = "CARRIER_B"
DEFAULT_EVAL_DATE = date(2025, 12, 31)

STAMP_COLUMNS = ("carrier_code", "submission_id", "eval_date")
SUBMISSION_ID = "concat(carrier_code, '_', replace(CAST(eval_date AS STRING), '-', ''))"


@dataclass(frozen=True)
class Submission:
    """The carrier that a run processes and the evaluation date used for earned premium."""

    carrier_code: str = DEFAULT_CARRIER
    eval_date: date = DEFAULT_EVAL_DATE

    def __post_init__(self) -> None:
        if not self.carrier_code:
            raise ValueError("a submission needs a carrier code")
        if type(self.eval_date) is not date:
            raise TypeError(
                f"the evaluation date must be a date, not {self.eval_date!r}"
            )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Prepend carrier code, submission ID (e.g. ``CARRIER_B_20251231``) and evaluation date."""
        return _with_submission_id(df.selectExpr("*", *_literal_columns(self)))


def cross_join_submissions(
    df: DataFrame, submissions: Iterable[Submission]
) -> DataFrame:
    """Replicate each row per distinct submission, adding the :meth:`Submission.stamp` columns."""
    structs = [
        f"struct({', '.join(_literal_columns(submission))})"
        for submission in dict.fromkeys(submissions)
    ]
    if not structs:
        raise ValueError("there is no submission to stamp the rows with")
    return _with_submission_id(
        df.selectExpr("*", f"inline(array({', '.join(structs)}))")
    )


def _literal_columns(submission: Submission) -> list[str]:
    return named({name: literal(value) for name, value in asdict(submission).items()})


def _with_submission_id(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "carrier_code",
        f"{SUBMISSION_ID} AS submission_id",
        "eval_date",
        "* EXCEPT (carrier_code, eval_date)",
    )
