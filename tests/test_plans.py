"""Test job scans and shuffles with broadcast joins disabled, as they would be at full scale."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from brokerpulse.catalog import named_queries
from brokerpulse.defaults import AS_OF
from brokerpulse.plans.alerts.messages import advisor_briefings
from brokerpulse.plans.attainment.mart import attainment_mart
from brokerpulse.plans.attainment.run import AttainmentRun
from brokerpulse.sources.inputs import InputFolder
from brokerpulse.sources.schemas import INPUT_SCHEMAS, build_cast_exprs
from tests.support import (
    plan_of,
    collect_sorted,
    settings,
    table,
    write_inputs,
    written_frames,
)

FACT_TABLE_PATTERN = (
    "quote_daily|premium_monthly|renewal_monthly|broker_budget|proposal_fact"
)
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 2000,
}


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("inactivity_alerts", {"quote_daily": 2}),
        ("proposal_status", {"proposal_fact": 1}),
        ("rejection_merge_audit", {"proposal_fact": 1}),
        # Premium scans: the history, the report month's rows that need repair, and its other rows.
        (
            "attainment_mart",
            {
                "quote_daily": 1,
                "renewal_monthly": 1,
                "broker_budget": 1,
                "premium_monthly": 3,
            },
        ),
    ],
)
def test_fact_tables_have_no_redundant_scans(spark, tiny, name, scans):
    with settings(spark, LARGE_SCALE_SETTINGS), written_frames() as written_dfs:
        result_df = named_queries()[name](spark, tiny)
        plans = "".join(map(plan_of, [*written_dfs, result_df]))
    assert (
        Counter(re.findall(rf"FileScan .*/({FACT_TABLE_PATTERN})\.parquet", plans))
        == scans
    )


def test_inactive_root_filter_precedes_yearly_aggregation_and_uses_skew_join(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        broker_hierarchy=[{"broker_id": 1, "advisor_id": "1", "rating": "A"}],
        staff_users=[{"user_id": 1, "tax_id": "1", "active": 1}],
    )
    inactive_row = {"broker_id": 1, "ref_month": date(2025, 6, 1), "effort_total": 0}
    rows = [
        inactive_row
        | {"root_id": str(max(i, 19_900)), "issue_date": date(2025, 6, 1 + i % 13)}
        for i in range(20_000)
    ]
    tables = dict(InputFolder(spark, input_dir)) | {
        "quote_daily": table(spark, "quote_daily", rows)
    }
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1024,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.leafNodeDefaultParallelism": 4,
    }
    with settings(
        spark, LARGE_SCALE_SETTINGS | skew_settings
    ), written_frames() as written_dfs:
        advisor_briefings(tables, date(2025, 6, 16))
        written_dfs[-1].collect()
    plan = plan_of(written_dfs[-1])
    skew_join_match = re.search(r"SortMergeJoin\(skew=true\) \[coalesce\(root_id", plan)
    assert plan.index("partial_sum(effort_total") < skew_join_match.start()


def get_output_row_count(node):
    return node.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "hot_key",
    [
        ("0", "'Individuais'", "'0'"),
        ("0", "string(id)", "'0'"),
        ("NULL", "'Individuais'", "id"),
    ],
    ids=["one key", "one broker in many sectors", "no broker, under many advisors"],
)
def test_buckets_stay_balanced_with_skewed_broker_key(spark, tmp_path, hot_key):
    def make_skewed_fact(name):
        default_exprs = {
            "broker_id": "id",
            "sector": "'Individuais'",
            "advisor_id": "id % 7",
        }
        column_exprs = {
            column: f"if(id % 3 = 0, {hot_expr}, {default_expr})"
            for (column, default_expr), hot_expr in zip(
                default_exprs.items(), hot_key, strict=True
            )
        }
        column_exprs |= {"ref_month": "'2025-06-01'", "line": "'Automovel'"}
        column_exprs |= dict.fromkeys(
            ("territory_id", "premium_total", "quotes_total"), "1"
        )
        select_exprs = [
            f"{column_exprs.get(column, 'NULL')} AS {column}"
            for column in INPUT_SCHEMAS[name]
        ]
        return (
            spark.range(0, 6_000, 1, 4)
            .selectExpr(*select_exprs)
            .selectExpr(*build_cast_exprs(INPUT_SCHEMAS[name]))
        )

    tables = dict(InputFolder(spark, write_inputs(tmp_path)))
    tables |= {
        name: make_skewed_fact(name) for name in ("premium_monthly", "quote_daily")
    }
    with settings(spark, LARGE_SCALE_SETTINGS):
        mart_df = attainment_mart(tables, AttainmentRun.on(AS_OF))
        partition_stats_df = mart_df.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), F.sum("premium_total"), F.sum("quotes_total")
        )
        _, row_counts, premium_totals, quote_totals = zip(
            *collect_sorted(partition_stats_df), strict=True
        )
    assert (sum(premium_totals), sum(quote_totals)) == (
        6_000,
        4_000 if hot_key[0] == "NULL" else 6_000,
    )
    bucket_sizes = row_counts[: min(8, spark.sparkContext.defaultParallelism)]
    assert max(bucket_sizes) < 1.3 * min(bucket_sizes)
