from datetime import date

import numpy as np
import pandas as pd
import pytest

from brokerpulse.defaults import AS_OF
from brokerpulse.plans.planning import queries
from brokerpulse.plans.planning.books import rebalance_books
from tests.support import collect_sorted, fetch_sql_rows, table, write_inputs


def pivot_to_matrix(rows):
    pdf = pd.DataFrame(rows, columns=["broker", "month", "value"])
    return pdf.pivot(index="broker", columns="month", values="value").astype(float)


@pytest.mark.parametrize("inputs", ["small", "rough"])
def test_budget_phasing_matches_iterative_proportional_fitting(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    budget_sql = """
        SELECT broker_id, ref_month, sum(budget) FROM broker_budget
        WHERE year(ref_month) = 2025 AND broker_id IS NOT NULL AND budget > 0
            AND upper(rtrim(unit)) = 'AUTOMOVEL'
        GROUP BY ALL
    """
    premium_sql = """
        SELECT broker_id, (ref_month + INTERVAL 1 YEAR)::DATE, greatest(sum(premium_total), 0)
        FROM premium_monthly WHERE broker_id IS NOT NULL GROUP BY ALL
    """
    budget = pivot_to_matrix(fetch_sql_rows(folder, budget_sql))
    expected = 1000 + pivot_to_matrix(fetch_sql_rows(folder, premium_sql)).reindex_like(
        budget
    ).fillna(0)
    for _ in range(300):
        expected = expected.mul(budget.sum(axis=1) / expected.sum(axis=1), axis=0)
        expected = expected.mul(budget.sum(axis=0) / expected.sum(axis=0), axis=1)
    actual = pivot_to_matrix(collect_sorted(queries.budget_phasing(spark, folder)))
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


@pytest.mark.parametrize(
    "query",
    [
        queries.budget_phasing,
        queries.budget_reallocation,
        queries.advisor_book_rebalance,
    ],
)
def test_empty_inputs_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).isEmpty()


def rebalanced(spark, assignments, advisors):
    """Return proposed assignments for one branch, given (advisor, root, workload) per broker."""
    hierarchy = [
        {"broker_id": broker_id, "branch_id": 1, "advisor_id": advisor, "root_id": root}
        for broker_id, (advisor, root, _) in enumerate(assignments)
    ]
    quotes = [
        {"broker_id": broker_id, "ref_month": date(2025, 5, 1), "effort_total": effort}
        for broker_id, (_, _, effort) in enumerate(assignments)
    ]
    users = [{"tax_id": advisor, "active": 1, "role_code": 2} for advisor in advisors]
    return rebalance_books(
        table(spark, "broker_hierarchy", hierarchy),
        table(spark, "quote_daily", quotes),
        table(spark, "staff_users", users),
        AS_OF,
    )


def test_single_group_reassignment_balances_branch(spark):
    assignments = [
        *(
            ("busy", "large", 50),
            ("busy", "pair", 20),
            ("busy", "pair", 20),
            ("busy", "small", 4),
        ),
        *(("busy", "shared", 6), ("idle", "shared", 20), ("gone", "left", 500)),
    ]
    rebalanced_df = rebalanced(spark, assignments, ["busy", "idle"])
    assert (
        collect_sorted(rebalanced_df.where("moved"), "root_id", "new_advisor_id")
        == [("pair", "idle")] * 2
    )


def test_large_book_is_distributed_evenly_with_near_minimal_moves(spark):
    workloads = np.random.default_rng(0).integers(1, 20, 12_000)
    advisors = [str(i) for i in range(200)]
    assignments = [("0", None, int(size)) for size in workloads] + [
        (name, None, 0) for name in advisors
    ]
    brokers = rebalanced(spark, assignments, advisors).toPandas()
    advisor_loads = brokers.groupby("new_advisor_id").workload.sum()
    min_moves = np.count_nonzero(np.sort(workloads).cumsum() > advisor_loads.mean())
    assert len(advisor_loads) == 200
    assert advisor_loads.max() - advisor_loads.min() <= 0.1 * advisor_loads.mean()
    assert brokers.moved.sum() <= 1.005 * min_moves


@pytest.mark.parametrize("inputs", ["medium", "rough"])
def test_rebalancing_converges_to_local_optimum(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    brokers = queries.advisor_book_rebalance(spark, folder).toPandas()
    expected_ids = fetch_sql_rows(
        folder, "SELECT DISTINCT broker_id FROM broker_hierarchy"
    )
    assert sorted(brokers.broker_id) == sorted(np.ravel(expected_ids))
    assert 0 < brokers.moved.mean() < 0.15

    active_advisors = fetch_sql_rows(
        folder, "SELECT tax_id FROM staff_users WHERE active = 1 AND role_code = 2"
    )
    is_eligible = brokers.advisor_id.isin(
        {tax_id for (tax_id,) in active_advisors} - {None}
    )
    is_eligible &= brokers.branch_id.notna()
    assert not brokers.moved[~is_eligible].any()
    brokers["group"] = brokers.root_id.fillna(brokers.broker_id.astype(str))
    for _, branch in brokers[is_eligible].groupby("branch_id"):
        group_advisors = (
            brokers[brokers.branch_id.isin(branch.branch_id)]
            .groupby("group")
            .advisor_id
        )
        has_single_advisor = branch.group.map(group_advisors.nunique(dropna=False)) == 1
        assert not branch.moved[~has_single_advisor].any()
        assert (
            branch[has_single_advisor].groupby("group").new_advisor_id.nunique() == 1
        ).all()
        assert set(branch.new_advisor_id) == set(branch.advisor_id)
        advisor_loads = branch.groupby("new_advisor_id").workload.sum()
        group_loads = (
            branch[has_single_advisor]
            .groupby(["new_advisor_id", "group"])
            .workload.sum()
        )
        for (advisor, _), workload in group_loads[group_loads > 0].items():
            assert advisor_loads[advisor] - advisor_loads.min() <= max(
                workload, 0.1 * advisor_loads.mean()
            )
