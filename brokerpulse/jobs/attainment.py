"""Load a single month of the attainment mart or backfill a range of months."""

from datetime import date

from pyspark.sql import SparkSession

from brokerpulse.functions.months import month_end, month_range, yesterday
from brokerpulse.plans.attainment.mart import (
    MART_COLUMNS,
    MartBasis,
    attainment_mart,
    build_mart_from_basis,
)
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import Tables
from brokerpulse.sources.scratch import staging
from brokerpulse.sources.tables import StoredTable, TableSpec

ATTAINMENT = TableSpec(
    "attainment", MART_COLUMNS, "ref_month", audited=True, rebalanced=False
)


@staging()
def load_attainment(
    spark: SparkSession,
    tables: Tables,
    output: str,
    as_of: date | None = None,
    aligned_january: bool = False,
    basis: MartBasis | None = None,
) -> StoredTable:
    """Overwrite the mart partition for the month of ``as_of`` (default: yesterday).

    Loads for several dates from the same input snapshot can share a ``basis`` covering their
    months, created with ``build_mart_basis``.
    """
    run = AttainmentRun((as_of or yesterday(),), aligned_january)
    mart = StoredTable(spark, output, ATTAINMENT)
    mart.replace(
        build_mart_from_basis(basis, run) if basis else attainment_mart(tables, run),
        run.months,
    )
    return mart


def backfill_attainment(
    spark: SparkSession,
    tables: Tables,
    output: str,
    start_date: date,
    end_date: date,
    months_per_pass: int = 6,
    aligned_january: bool = False,
) -> StoredTable:
    """Rebuild each month in the range as of its last day or ``end_date``, whichever is earlier.

    Months in the same pass share fact table scans and are committed together with a progress
    checkpoint. An interrupted backfill of the same range resumes after its last completed pass.
    """
    if end_date < start_date or months_per_pass < 1:
        raise ValueError(
            "a backfill needs first <= last and at least one month per pass"
        )
    as_of_dates = [
        min(month_end(month), end_date) for month in month_range(start_date, end_date)
    ]
    mart = StoredTable(spark, output, ATTAINMENT)
    checkpoint_key = f"months backfilled of {start_date} to {end_date}"
    for start in range(
        mart.marks.get(checkpoint_key, 0), len(as_of_dates), months_per_pass
    ):
        end = start + months_per_pass
        run = AttainmentRun(tuple(as_of_dates[start:end]), aligned_january)
        resume_index = end if end < len(as_of_dates) else 0
        with staging():
            mart.replace(
                attainment_mart(tables, run), run.months, {checkpoint_key: resume_index}
            )
    return mart
