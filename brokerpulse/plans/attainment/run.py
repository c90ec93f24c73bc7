"""Date parameters for an attainment run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, map_from_arrays

from brokerpulse.functions.dates import date_array
from brokerpulse.functions.months import month_start
from brokerpulse.operators.periods import Span, comparison_spans


@dataclass(frozen=True)
class AttainmentRun:
    """One as-of date per report month. See ``period_month_offsets`` for ``aligned_january``."""

    as_of_dates: tuple[date, ...]
    aligned_january: bool = False

    def __post_init__(self) -> None:
        if not self.as_of_dates or len(set(self.months)) < len(self.months):
            raise ValueError(
                "a run takes one or more as-of dates, each in a month of its own"
            )

    @classmethod
    def on(cls, as_of: date) -> "AttainmentRun":
        return cls((as_of,))

    @property
    def months(self) -> list[date]:
        return [month_start(day) for day in self.as_of_dates]

    @property
    def spans(self) -> list[Span]:
        return [
            span
            for month in self.months
            for span in comparison_spans(month, self.aligned_january).values()
        ]

    def as_of(self) -> Column:
        """Return a column that maps each row's ``ref_month`` to its as-of date."""
        as_of_by_month = map_from_arrays(
            date_array(self.months), date_array(self.as_of_dates)
        )
        return as_of_by_month[col("ref_month")]
