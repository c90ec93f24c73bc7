"""Lookup lists stored together in the ``code_lists`` table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brokerpulse.operators.bounded import collect_distinct_values
from brokerpulse.sources.schemas import CHANNEL


def entries(
    codes_df: DataFrame, list_name: str, join_key: str, *columns: Column | str
) -> DataFrame:
    """Return one row per code in a list, with the code column aliased to ``join_key``."""
    return _filter_code_list(codes_df, list_name).select(
        col("code").alias(join_key), *columns
    )


def get_channels(codes_df: DataFrame) -> DataFrame:
    """Return the four channel levels for each ``agreement_id``."""
    return entries(codes_df, "channel", "agreement_id", *CHANNEL)


def get_service_names(codes_df: DataFrame) -> DataFrame:
    service_name = col("code_name").alias("service_name")
    return entries(codes_df, "service_type", "service_type_id", service_name)


def get_renewal_targets(codes_df: DataFrame) -> DataFrame:
    """Return one ``renewal_pct`` per territory and ``year_month``, taking the max of duplicates."""
    return (
        _filter_code_list(codes_df, "renewal_target")
        .groupBy("territory_id", "year_month")
        .agg(F.max("renewal_pct").alias("renewal_pct"))
    )


def collect_holiday_dates(codes_df: DataFrame) -> list[date]:
    """Collect sorted holiday dates for use as literals, so business-day logic needs no join."""
    holidays = collect_distinct_values(
        _filter_code_list(codes_df, "holiday"), "holiday_date"
    )
    return sorted(day for day in holidays if day is not None)


def _filter_code_list(codes_df: DataFrame, list_name: str) -> DataFrame:
    return codes_df.filter(col("list_name") == list_name)
