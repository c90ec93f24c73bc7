"""Evaluate each model on held-out outcomes and check for target leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from brokerpulse.defaults import AS_OF
from brokerpulse.models import inactivity, queries, segments
from brokerpulse.models.unusual_days import detect_unusual_days
from brokerpulse.sources.inputs import read_table
from brokerpulse.sources.schemas import INPUT_SCHEMAS
from brokerpulse.sources.tables import StoredTable, TableSpec
from tests.support import (
    duckdb_over,
    make_df,
    collect_sorted,
    fetch_sql_rows,
    table,
    write_inputs,
)

# Key columns and prediction column for each prediction query.
PREDICTIONS = {
    queries.premium_forecast: (["broker_id"], "forecast"),
    queries.inactivity_risk: (["broker_id"], "risk"),
    queries.rejection_risk: (["proposal_no"], "risk"),
    queries.broker_rating_estimate: (["broker_id"], "score"),
    queries.smoothed_conversion_rates: (["broker_id", "sector"], "rate"),
}

# Reference SQL for the rows and observed columns that each query must return.
OBSERVED = {
    queries.premium_forecast: """
        SELECT broker_id,
            coalesce(sum(premium_total) FILTER (ref_month = '2025-04-01'), 0),
            coalesce(sum(premium_total) FILTER (ref_month = '2025-05-01'), 0)
        FROM premium_monthly WHERE broker_id IS NOT NULL GROUP BY ALL
        HAVING bool_or(ref_month BETWEEN '2024-05-01' AND '2025-04-01')
    """,
    queries.inactivity_risk: """
        SELECT broker_id,
            (coalesce(sum(effort_total) FILTER (ref_month = '2025-05-01'), 0) <= 0)::INT
        FROM quote_daily WHERE broker_id IS NOT NULL GROUP BY ALL
        HAVING sum(effort_total) FILTER (ref_month = '2025-04-01') > 0
    """,
    queries.rejection_risk: """
        SELECT proposal_no, min(snapshot_key), (min(snapshot_key) FILTER (state_key IN (
            SELECT code FROM code_lists
            WHERE list_name = 'parameter' AND upper(rtrim(code_name)) = 'RECHAZADA'
        )) IS NOT DISTINCT FROM min(snapshot_key))::INT
        FROM proposal_fact WHERE proposal_no IS NOT NULL GROUP BY proposal_no
        HAVING min(snapshot_key) >= 20250401
    """,
    queries.broker_rating_estimate: """
        SELECT DISTINCT broker_id, (upper(rtrim(rating)) IN ('A', 'AB', 'B', 'C+'))::INT
        FROM broker_hierarchy
    """,
    queries.smoothed_conversion_rates: """
        SELECT broker_id, upper(rtrim(sector)), sum(quotes_net), sum(proposals_total)
        FROM quote_daily
        WHERE broker_id IS NOT NULL AND upper(rtrim(sector)) IN ('CAMINHAO', 'INDIVIDUAIS')
            AND quotes_net > 0 AND proposals_total BETWEEN 0 AND quotes_net
            AND ref_month = '2025-05-01'
        GROUP BY ALL
    """,
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def copy_inputs_with_changes(source_dir, target_dir, **replacements):
    """Copy the inputs, applying per-table column replacements, and return the new path."""
    target_dir.mkdir()
    with duckdb_over(source_dir) as conn:
        for name in INPUT_SCHEMAS:
            columns = (
                f"* REPLACE ({replacements[name]})" if name in replacements else "*"
            )
            conn.sql(f"SELECT {columns} FROM {name}").write_parquet(
                f"{target_dir}/{name}.parquet"
            )
    return str(target_dir)


def collect_predictions(spark, query, folder) -> pd.Series:
    key_cols, prediction_col = PREDICTIONS[query]
    return (
        query(spark, folder).toPandas().set_index(key_cols).sort_index()[prediction_col]
    )


@pytest.mark.parametrize("query", PREDICTIONS)
def test_scores_every_entity_with_dirty_inputs(spark, rough, query):
    actual = collect_sorted(query(spark, rough))
    assert [row[:-1] for row in actual] == sorted(
        fetch_sql_rows(rough, OBSERVED[query])
    )
    upper_bound = np.inf if query is queries.premium_forecast else 1
    assert all(0 <= row[-1] <= upper_bound and np.isfinite(row[-1]) for row in actual)


@pytest.mark.parametrize("query", [*PREDICTIONS, queries.broker_segments])
def test_scores_single_broker_without_history(spark, tmp_path, query):
    quote_row = {
        "sector": "Caminhao",
        "effort_total": 1,
        "quotes_net": 1,
        "proposals_total": 0,
    }
    folder = write_inputs(
        tmp_path,
        premium_monthly=[
            {"broker_id": 1, "ref_month": date(2025, 4, 1), "premium_total": 5}
        ],
        quote_daily=[
            {"broker_id": 1, "ref_month": date(2025, month, 1), **quote_row}
            for month in (4, 5)
        ],
        proposal_fact=[{"proposal_no": 1, "snapshot_key": 20250630}],
        broker_hierarchy=[{"broker_id": 1}],
    )
    ((*_, prediction),) = query(spark, folder).collect()
    assert 0 <= prediction < 100


@pytest.mark.parametrize("factor", [1, 50_000], ids=["as it is", "with a freak month"])
def test_forecast_outperforms_last_month_baseline(spark, medium, tmp_path, factor):
    is_march = "ref_month = '2025-03-01'"
    is_outlier = f"{is_march} AND broker_id = quantile_disc(broker_id, 0.5) FILTER ({is_march}) OVER ()"
    premium_expr = f"(premium_total * if({is_outlier}, {factor}, 1))::DECIMAL(18, 2) AS premium_total"
    folder = copy_inputs_with_changes(
        medium, tmp_path / "inputs", premium_monthly=premium_expr
    )
    pdf = queries.premium_forecast(spark, folder).toPandas().astype(float)
    errors = pdf[["forecast", "last_month"]].sub(pdf.actual, axis=0).abs().sum()
    assert errors.forecast < 0.95 * errors.last_month


@pytest.mark.parametrize(
    ("query", "outcome", "least_area"),
    [
        (queries.inactivity_risk, "went_quiet", 0.72),
        (queries.rejection_risk, "rejected", 0.70),
        (queries.broker_rating_estimate, "well_rated", 0.85),
    ],
)
def test_classifiers_meet_min_auc_and_are_calibrated(
    spark, medium, query, outcome, least_area
):
    pdf = query(spark, medium).dropna().toPandas()
    _, probability_col = PREDICTIONS[query]
    assert area_under_curve(pdf[outcome], pdf[probability_col]) >= least_area
    assert pdf[probability_col].mean() == pytest.approx(pdf[outcome].mean(), abs=0.03)


def test_forecast_is_robust_to_currency_scale_and_outlier_broker(
    spark, small, tmp_path
):
    is_outlier = "broker_id = min(broker_id) OVER ()"
    outlier_factor = f"if({is_outlier}, 1000 * month(ref_month) * month(ref_month), 1)"
    premium_expr = (
        f"(premium_total * 1000 * {outlier_factor})::DECIMAL(18, 2) AS premium_total"
    )
    folder = copy_inputs_with_changes(
        small, tmp_path / "inputs", premium_monthly=premium_expr
    )
    before = collect_predictions(spark, queries.premium_forecast, small).iloc[1:]
    after = collect_predictions(spark, queries.premium_forecast, folder).iloc[1:]
    assert (after / 1000 - before).abs().sum() < 0.03 * before.sum()


@pytest.mark.parametrize(
    "factor", [1, 10**6], ids=["as it is", "with a giant that never converts"]
)
def test_smoothed_rates_outperform_sector_and_broker_baselines(
    spark, medium, tmp_path, factor
):
    is_outlier = "broker_id = mode(broker_id) OVER () AND ref_month < '2025-05-01'"
    quotes_expr = f"quotes_net * if({is_outlier}, {factor}, 1) AS quotes_net"
    medium = copy_inputs_with_changes(
        medium, tmp_path / "inputs", quote_daily=quotes_expr
    )
    pdf = queries.smoothed_conversion_rates(spark, medium).toPandas()
    history_sql = OBSERVED[queries.smoothed_conversion_rates].replace(
        "ref_month =", "ref_month <"
    )
    history = pd.DataFrame(
        fetch_sql_rows(medium, history_sql),
        columns=["broker_id", "sector", "made", "won"],
    )
    sector_totals = history.groupby("sector")[["made", "won"]].sum()
    pdf = pdf.merge(history, how="left")
    sector_rate = pdf.sector.map(sector_totals.won / sector_totals.made)

    def weighted_sse(rate):
        return (
            pdf.quotes_net * (rate - pdf.proposals_total / pdf.quotes_net) ** 2
        ).sum()

    assert pdf.rate.between(0, 1, inclusive="neither").all()
    assert (
        weighted_sse(pdf.rate)
        < weighted_sse((pdf.won / pdf.made).fillna(sector_rate))
        < weighted_sse(sector_rate)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.premium_forecast,
        queries.inactivity_risk,
        queries.rejection_risk,
        queries.smoothed_conversion_rates,
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, rough, tmp_path, query):
    is_holdout = "ref_month >= '2025-05-01'"
    modified_folder = copy_inputs_with_changes(
        rough,
        tmp_path / "inputs",
        premium_monthly=f"if({is_holdout}, -premium_total, premium_total) AS premium_total",
        quote_daily=f"""
            if({is_holdout}, 0, effort_total) AS effort_total,
            if({is_holdout}, 'other', advisor_id) AS advisor_id,
            if({is_holdout}, quotes_net - proposals_total, proposals_total) AS proposals_total
        """,
        proposal_fact="if(snapshot_key > 20250401, 13, state_key) AS state_key",
    )
    expected = collect_predictions(spark, query, rough)
    pd.testing.assert_series_equal(
        collect_predictions(spark, query, modified_folder), expected, rtol=1e-9
    )


def test_saved_model_scores_later_month(spark, small, output):
    queries.inactivity_risk(spark, small, output=output)
    (model_path,) = Path(output, "inactivity_risk").iterdir()
    june = date(2025, 6, 1)
    examples_df = inactivity.examples(
        read_table(spark, small, "quote_daily"), june, june
    )
    pdf = inactivity.score(PipelineModel.load(str(model_path)), examples_df).toPandas()
    assert area_under_curve(pdf.went_quiet, pdf.risk) > 0.6


def test_broker_rating_does_not_leak_into_own_score(spark, rough, tmp_path):
    ((broker_id,),) = fetch_sql_rows(
        rough, "SELECT max(broker_id) FROM broker_hierarchy WHERE rating = 'A'"
    )
    rating_expr = f"if(broker_id = {broker_id}, 'D', rating) AS rating"
    modified_folder = copy_inputs_with_changes(
        rough, tmp_path / "inputs", broker_hierarchy=rating_expr
    )
    before = collect_predictions(spark, queries.broker_rating_estimate, rough)
    after = collect_predictions(spark, queries.broker_rating_estimate, modified_folder)
    assert after[broker_id] == pytest.approx(before[broker_id], rel=1e-9)
    assert not np.allclose(after, before)


def test_estimates_ratings_after_audited_load_in_same_session(spark, tmp_path, output):
    audited_spec = TableSpec("numbers", {"id": "bigint"}, "id % 2", audited=True)
    StoredTable(spark, output, audited_spec).append(spark.range(2))
    brokers = [{"broker_id": i, "rating": "DA"[i % 2]} for i in range(30)]
    premiums = [
        {
            "broker_id": i,
            "ref_month": date(2025, 5, 1),
            "premium_total": 1000 ** (i % 2),
        }
        for i in range(30)
    ]
    folder = write_inputs(
        tmp_path / "inputs", broker_hierarchy=brokers, premium_monthly=premiums
    )
    actual = collect_sorted(queries.broker_rating_estimate(spark, folder))
    assert [(broker_id, label, round(score)) for broker_id, label, score in actual] == [
        (i, i % 2, i % 2) for i in range(30)
    ]


@pytest.mark.parametrize("inputs", ["small", "medium", "rough"])
def test_segmentation_produces_six_compact_clusters(spark, request, inputs):
    pdf = queries.broker_segments(spark, request.getfixturevalue(inputs)).toPandas()
    features = pdf[list(segments.PROFILE_FEATURES)]
    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_storing_segment_means_is_idempotent_per_month(spark, output):
    schema = ", ".join(f"{name} double" for name in segments.PROFILE_FEATURES)
    profiles_df = make_df(spark, schema, [(value,) * 4 for value in (0.0, 1.0, 9.0)])
    for _ in range(2):
        means_table = segments.store_segment_means(
            segments.assign_segments(profiles_df, 2), output, AS_OF
        )
    assert collect_sorted(means_table.read(), "segment", "brokers", "x_quotes") == [
        (0, 2, 0.5),
        (1, 1, 9.0),
    ]


def test_flags_spikes_and_feed_gaps_but_not_idle_weekends_or_holidays(spark):
    days = [AS_OF - timedelta(days=offset) for offset in reversed(range(107))]
    holiday = date(2025, 3, 12)
    outage_day = date(2025, 3, 13)
    spike_day = date(2025, 4, 13)
    business_days = [day for day in days if day.weekday() < 5 and day != holiday]
    inactive_from = date(2025, 5, 23)
    gap_days = business_days[20:35]
    effort_by_broker = {
        1: {day: 9 + day.day % 4 for day in business_days if day != outage_day}
        | {spike_day: 80},
        2: dict.fromkeys(business_days[::3] + business_days[::7], 9),
        3: dict.fromkeys(business_days[-9:-1], 1) | {AS_OF: 100_000},
        4: {day: 100 for day in business_days if day < inactive_from},
        5: {day: 100 for day in business_days if day not in gap_days}
        | {gap_days[3]: None, business_days[50]: 2},
        6: dict(zip(business_days[-3:], (1, 1, 500), strict=True)),
        7: dict.fromkeys(business_days[-4:], 900),
        None: {spike_day: 1, AS_OF: 999},
    }
    rows = [
        {"broker_id": broker_id, "issue_date": day, "effort_total": effort}
        for broker_id, effort_by_day in effort_by_broker.items()
        for day, effort in (
            effort_by_day | {None: 999, date(2025, 7, 1): 99_999}
        ).items()
    ]
    flagged_df = detect_unusual_days(
        table(spark, "quote_daily", rows), [holiday], AS_OF
    )
    assert collect_sorted(
        flagged_df, "broker_id", "issue_date", "effort_total", "kind", "days"
    ) == [
        (1, outage_day, 0, "slump", 1),
        (1, spike_day, 80, "flood", 1),
        (3, AS_OF, 100_000, "flood", 1),
        (4, inactive_from, 0, "slump", 18),
        (5, gap_days[0], 0, "slump", 15),
        (5, business_days[50], 2, "slump", 1),
        (6, AS_OF, 500, "flood", 1),
    ]


def test_flags_under_one_percent_of_sample_days(spark, medium):
    ((num_broker_days,),) = fetch_sql_rows(
        medium, "SELECT count(DISTINCT (broker_id, issue_date)) FROM quote_daily"
    )
    assert (
        0 < queries.unusual_quoting_days(spark, medium).count() < 0.01 * num_broker_days
    )
