"""Rebalance advisor workloads within each branch by reassigning whole broker groups.

A broker's workload is its quote count over the last twelve closed months. A group is a root's
brokers in one branch, or a single broker without a root. Groups only move between advisors with
an active advisor account, and a group shared by several advisors is never reassigned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, equal_null, expr, lit

from brokerpulse.functions.months import month_start
from brokerpulse.operators.joins import join_lookup, union_all, semi_join
from brokerpulse.operators.ranking import with_prefix_sums
from brokerpulse.operators.updates import update_from
from brokerpulse.plans.network import (
    get_active_advisors,
    get_current_brokers,
    month_range_predicate,
)
from brokerpulse.sources.scratch import materialize, staging

WORKLOAD_MONTHS = 12

_BOOK_KEY = ["branch_id", "new_advisor_id"]
_HOLDING_KEY = ["branch_id", "group_id", "advisor_id"]


def rebalance_books(
    hierarchy: DataFrame,
    quotes: DataFrame,
    users: DataFrame,
    as_of: date,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return each current broker with its workload, current advisor and proposed advisor.

    All branches are processed together. Each iteration selects the few groups that make up the
    surplus of advisors above their branch's target load and reassigns them to advisors below it.
    Every move reduces a load gap, so the loop terminates. It stops when each advisor either
    exceeds the branch's lowest load by at most ``tolerance`` times the branch mean, or has no
    movable group small enough to reduce the gap.
    """
    brokers = materialize(
        _compute_broker_workloads(hierarchy, quotes, as_of), "workloads"
    )
    with staging() as staging_area:
        holdings = materialize(_compute_holdings(brokers, users), "holdings")
        while not (
            advisor_loads := materialize(
                _find_unbalanced_books(holdings, tolerance), "books"
            )
        ).isEmpty():
            moves = _assign_moves(
                materialize(_select_move_candidates(holdings, advisor_loads), "offers"),
                advisor_loads,
            )
            holdings = materialize(
                update_from(holdings, moves, _HOLDING_KEY), "holdings"
            )
            staging_area.sweep(holdings)
        staging_area.keep(holdings)
    return (
        join_lookup(
            brokers, holdings.select(*_HOLDING_KEY, "new_advisor_id"), _HOLDING_KEY
        )
        .withColumn("new_advisor_id", coalesce("new_advisor_id", "advisor_id"))
        .select(
            "broker_id",
            "root_id",
            "branch_id",
            "workload",
            "advisor_id",
            "new_advisor_id",
        )
        .withColumn("moved", ~equal_null("advisor_id", "new_advisor_id"))
    )


def _compute_broker_workloads(
    hierarchy: DataFrame, quotes: DataFrame, as_of: date
) -> DataFrame:
    recent_quotes = quotes.filter(
        month_range_predicate(
            month_start(as_of, -WORKLOAD_MONTHS), month_start(as_of, -1)
        )
    )
    workloads = recent_quotes.groupBy("broker_id").agg(
        F.sum("effort_total").alias("workload")
    )
    return (
        get_current_brokers(hierarchy, "root_id", "advisor_id", "branch_id")
        .join(workloads, "broker_id", "left")
        .withColumn("workload", expr("greatest(workload, 0)"))
        .withColumn(
            "group_id", expr("coalesce('root ' || root_id, 'broker ' || broker_id)")
        )
    )


def _compute_holdings(brokers: DataFrame, users: DataFrame) -> DataFrame:
    """Sum workload per active advisor and group. Unshared groups with workload are ``movable``."""
    holdings = brokers.groupBy(*_HOLDING_KEY).agg(F.sum("workload").alias("workload"))
    advisor_counts = holdings.groupBy("branch_id", "group_id").agg(
        count("*").alias("holders")
    )
    eligible = semi_join(holdings, get_active_advisors(users), ["advisor_id"])
    return join_lookup(
        eligible, advisor_counts, ["branch_id", "group_id"], "inner"
    ).selectExpr(
        *_HOLDING_KEY,
        "workload",
        "holders = 1 AND workload > 0 AS movable",
        "advisor_id AS new_advisor_id",
    )


def _find_unbalanced_books(holdings: DataFrame, tolerance: float) -> DataFrame:
    """Return advisor loads for branches where a move would still reduce the imbalance.

    The target load, ``level``, is their mean per branch. Advisors with a higher load than every
    donor (an advisor that can give up a group) are excluded, as their load cannot be reduced.
    """
    advisor_loads = holdings.groupBy(*_BOOK_KEY).agg(
        F.sum("workload").alias("load"),
        expr("min(workload) FILTER (WHERE movable)").alias("smallest"),
    )
    branch_stats = advisor_loads.groupBy("branch_id").agg(
        F.min("load").alias("lowest"), (avg("load") * tolerance).alias("tolerated")
    )
    is_donor = expr("load - lowest > smallest AND load - lowest > tolerated")
    joined = join_lookup(advisor_loads, branch_stats, ["branch_id"])
    advisor_loads = materialize(joined.withColumn("gives", is_donor), "loads")
    max_donor_loads = (
        advisor_loads.filter("gives")
        .groupBy("branch_id")
        .agg(F.max("load").alias("busiest"))
    )
    eligible = join_lookup(
        advisor_loads, max_donor_loads, ["branch_id"], "inner"
    ).filter("load <= busiest")
    target_loads = eligible.groupBy("branch_id").agg(avg("load").alias("level"))
    return join_lookup(eligible, target_loads, ["branch_id"])


def _select_move_candidates(holdings: DataFrame, advisor_loads: DataFrame) -> DataFrame:
    """Select each donor's best-fit group, then more while they bring its load closer to target."""
    donors = advisor_loads.filter("gives AND load > level")
    candidates = join_lookup(
        holdings.filter("movable"), donors, _BOOK_KEY, "inner"
    ).filter("workload < load - lowest")
    # Prefer groups that have already moved: moving them again adds no extra reassignment.
    move_cost = expr(
        "if(advisor_id = new_advisor_id, load, 0) + abs(workload - (load - level))"
    )
    measures = {"given": col("workload")}
    cumulative = with_prefix_sums(
        candidates, _BOOK_KEY, move_cost, measures, ties=["group_id"]
    )
    return cumulative.filter("given = 0 OR given + workload / 2 < load - level")


def _assign_moves(candidates: DataFrame, advisor_loads: DataFrame) -> DataFrame:
    """Match candidate groups to recipients using prefix sums of supply and demand, largest first.

    A group goes to the advisor whose deficit range contains the group's start offset. A move is
    kept only if it still reduces a load gap after all preceding moves. A branch's first move is
    from the most loaded donor to the least loaded advisor, so it always qualifies.
    """
    supply = candidates.groupBy(*_BOOK_KEY, "load").agg(
        F.sum("workload").alias("amount")
    )
    demand = advisor_loads.filter("load < level").selectExpr(
        "*", "ceil(level - load) AS amount"
    )
    imbalances = union_all(
        supply.withColumn("sign", lit(-1)), demand.withColumn("sign", lit(1))
    )
    ranges = with_prefix_sums(
        imbalances,
        ["branch_id", "sign"],
        expr("sign * load"),
        {"start": col("amount")},
        _BOOK_KEY,
    )
    ranges = materialize(ranges, "stretches")
    # Bin the ranges to use an equi-join. No deficit exceeds the target load (the bin width), so
    # each spans at most two bins.
    recipients = ranges.filter("sign = 1").selectExpr(
        "branch_id",
        "explode(sequence(start div ceil(level), (start + amount - 1) div ceil(level))) AS cell",
        "struct(new_advisor_id AS id, load, start, amount) AS taker",
    )
    return (
        join_lookup(
            candidates,
            ranges.filter("sign = -1").select(*_BOOK_KEY, "start"),
            _BOOK_KEY,
        )
        .withColumn("cell", expr("(start + given) div ceil(level)"))
        .join(recipients, ["branch_id", "cell"])
        .withColumn("taken", expr("start + given - taker.start"))
        .filter("taken BETWEEN 0 AND taker.amount - 1")
        .filter("(load - given) - (taker.load + taken) > greatest(workload, tolerated)")
        .selectExpr(*_HOLDING_KEY, "taker.id AS new_advisor_id")
    )
