import math

import pytest

from brokerpulse.jobs.queries import approx_rolling_proposals
from brokerpulse.plans.estimates import queries
from brokerpulse.plans.estimates.volumes import QUANTILES, estimate_quoting_roots
from tests.support import sort_rows, collect_sorted, fetch_sql_rows


@pytest.fixture(params=["medium", "rough"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(actual_rows, exact_rows, num_estimates):
    """Assert that trailing estimates are within 5% or 2 of exact counts and other columns match."""
    for actual_row, exact_row in zip(actual_rows, sort_rows(exact_rows), strict=True):
        assert actual_row[:-num_estimates] == exact_row[:-num_estimates]
        expected_counts = pytest.approx(exact_row[-num_estimates:], rel=0.05, abs=2)
        assert actual_row[-num_estimates:] == expected_counts


def test_approx_root_and_broker_counts_are_within_tolerance(spark, folder):
    exact_sql = """
        SELECT ref_month, upper(rtrim(sector)), count(*), count(DISTINCT root_id),
            count(DISTINCT broker_id)
        FROM quote_daily WHERE effort_total > 0 GROUP BY ALL
    """
    actual_rows = collect_sorted(queries.approx_quoting_roots(spark, folder))
    assert_estimates_within_tolerance(actual_rows, fetch_sql_rows(folder, exact_sql), 2)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    quotes_df = spark.range(1_000_000).selectExpr(
        *("id AS broker_id", "string(id div 4) AS root_id"),
        *("1 AS ref_month", "'a' AS sector", "1 AS effort_total"),
    )
    assert_estimates_within_tolerance(
        collect_sorted(estimate_quoting_roots(quotes_df)),
        [(1, "A", 1_000_000, 250_000, 1_000_000)],
        2,
    )


def test_approx_rolling_proposal_counts_are_within_tolerance(spark, folder):
    exact_sql = """
        WITH listed AS (
            SELECT DISTINCT territory_id, snapshot_key, proposal_no,
                snapshot_key // 10000 * 12 + snapshot_key // 100 % 100 AS month_no
            FROM proposal_fact LEFT JOIN broker_hierarchy USING (broker_id)
            WHERE proposal_no IS NOT NULL
        )
        SELECT now.territory_id, now.snapshot_key,
            count(DISTINCT proposal_no) FILTER (past.snapshot_key = now.snapshot_key),
            count(DISTINCT proposal_no) FILTER (
                past.snapshot_key = now.snapshot_key OR now.month_no - past.month_no IN (1, 2)
            ),
            count(DISTINCT proposal_no)
        FROM (SELECT DISTINCT * EXCLUDE (proposal_no) FROM listed) AS now
        JOIN listed AS past ON past.territory_id IS NOT DISTINCT FROM now.territory_id
            AND past.snapshot_key <= now.snapshot_key
        GROUP BY ALL
    """
    assert_estimates_within_tolerance(
        collect_sorted(approx_rolling_proposals(spark, folder)),
        fetch_sql_rows(folder, exact_sql),
        3,
    )


def test_ticket_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = """
        SELECT ref_month, upper(rtrim(sector)), list_sort(list(quote_premium_total / quotes_total))
        FROM quote_daily WHERE quotes_total > 0 AND quote_premium_total > 0 GROUP BY ALL
    """
    tickets_by_group = {
        (month, sector): tickets
        for month, sector, tickets in fetch_sql_rows(folder, exact_sql)
    }
    actual_rows = queries.approx_quote_ticket_quantiles(spark, folder).collect()
    assert len(actual_rows) == len(tickets_by_group)
    for row in actual_rows:
        tickets = tickets_by_group[row.ref_month, row.sector]
        assert row.row_count == len(tickets)
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(tickets)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(tickets))
            assert (
                tickets[min_rank - 1] - 1e-6
                <= row[name]
                <= tickets[max_rank - 1] + 1e-6
            )
