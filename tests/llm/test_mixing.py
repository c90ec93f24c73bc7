import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from brokerpulse.llm.domains import (
    derive_domain_labels,
    fit_domain_model,
    with_domain_posteriors,
)
from brokerpulse.llm.mixing import (
    TARGET_WEIGHTS,
    fit_mixture,
    replicate_rows,
    with_copy_counts,
)
from brokerpulse.llm.queries import mixture_rates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import make_df, collect_sorted

DOMAINS = ["web", "books", "code"]


def memberships(spark, token_counts, posteriors):
    rows = zip(
        range(len(token_counts)),
        token_counts,
        np.asarray(posteriors, float).tolist(),
        strict=True,
    )
    return make_df(
        spark, "doc_id bigint, n_tokens bigint, posterior array<double>", rows
    ).coalesce(2)


def test_weighted_token_totals_meet_targets_and_copy_counts_match_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 200, 6000)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 6000)
    memberships_df = add_colliding_columns(memberships(spark, token_counts, posteriors))
    mixture = fit_mixture(memberships_df, DOMAINS, {"web": 2, "books": 2, "code": 1})
    copy_counts_df = with_copy_counts(memberships_df, mixture)
    _, rates, copies = np.array(
        collect_sorted(copy_counts_df, "doc_id", "rate", "copies")
    ).T
    target = token_counts.sum() * np.array([0.4, 0.4, 0.2])
    assert 0 <= rates.min() and rates.max() <= 4
    assert rates * token_counts @ posteriors == pytest.approx(target, rel=1e-3)
    assert copies * token_counts @ posteriors == pytest.approx(target, rel=0.03)
    assert (np.abs(copies - rates) < 1).all()
    sampled_pdf = (
        replicate_rows(with_copy_counts(memberships_df.repartition(3), mixture))
        .select("doc_id")
        .toPandas()
    )
    assert np.bincount(sampled_pdf.doc_id, minlength=6000).tolist() == copies.tolist()


@pytest.mark.parametrize(
    ("options", "rates"),
    [
        ({"weights": {"web": 1, "books": 1, "code": 2, "absent": 9}}, [0.5, 1, 2]),
        ({"weights": {"web": 0, "books": 1}}, [0, 3, 1]),
        (
            {"weights": dict.fromkeys(DOMAINS, 1), "max_rate": 1, "token_budget": 300},
            [0.5, 1, 1],
        ),
        ({"weights": dict.fromkeys(DOMAINS, 1), "max_rate": 1}, [2 / 3, 1, 1]),
        ({"weights": dict.fromkeys(DOMAINS, 1), "token_budget": 1800}, [3, 4, 4]),
    ],
    ids=[
        "all named",
        "one dropped and one unnamed",
        "no repeats",
        "thinned only",
        "out of reach",
    ],
)
def test_one_hot_posteriors_give_expected_rates(spark, options, rates):
    mixture = fit_mixture(
        memberships(spark, [200, 100, 100], np.eye(3)), DOMAINS, **options
    )
    assert mixture.rates(np.eye(3)) == pytest.approx(rates)
    assert mixture.expected == pytest.approx(np.multiply(rates, [200, 100, 100]))


def test_scaled_steps_converge_faster_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 200, 3000)
    posteriors = rng.dirichlet([30, 30, 1], 3000)
    target = np.clip(1 + posteriors @ [9, -9, 0], 0, 4) * token_counts @ posteriors
    memberships_df = memberships(spark, token_counts, posteriors)
    weights = dict(zip(DOMAINS, target, strict=True))
    mixture, repartitioned_mixture = (
        fit_mixture(df, DOMAINS, weights, token_budget=target.sum())
        for df in (memberships_df, memberships_df.repartition(5))
    )
    assert mixture.rates(posteriors) * token_counts @ posteriors == pytest.approx(
        target, rel=1e-3
    )
    assert np.array_equal(mixture.steps, repartitioned_mixture.steps)
    monkeypatch.setattr("brokerpulse.llm.mixing._DAMPINGS", ())
    unscaled_mixture = fit_mixture(
        memberships_df, DOMAINS, weights, token_budget=target.sum()
    )
    assert 3 * len(mixture.steps) <= len(unscaled_mixture.steps)


@pytest.mark.parametrize("max_rate", [1, 4])
@pytest.mark.parametrize("weight", [1, 50])
def test_rare_domain_has_little_effect_on_total_sampled_tokens(spark, max_rate, weight):
    weights = {"web": 1, "books": 1, "code": weight}
    common_posteriors = [[1, 0, 0]] * 700 + [[0, 1, 0]] * 300
    without_rare, with_rare = (
        fit_mixture(
            memberships(spark, [100] * len(posteriors), posteriors),
            DOMAINS,
            weights,
            max_rate,
        )
        for posteriors in (common_posteriors, common_posteriors + [[0.1, 0, 0.9]] * 5)
    )
    assert without_rare.expected.sum() == pytest.approx(
        80_000 if max_rate == 1 else 100_000
    )
    assert with_rare.expected.sum() == pytest.approx(
        without_rare.expected.sum(), rel=0.01
    )
    assert with_rare.expected[2] == pytest.approx(450 * max_rate)
    assert (
        with_rare.shortfalls()["code"] > 0.9 and "code" not in without_rare.shortfalls()
    )


@pytest.mark.parametrize("sureness", [0.2, 3], ids=["within reach", "too unsure"])
def test_domain_totals_match_per_document_reference_solver(spark, sureness):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 200, 400)
    posteriors = rng.dirichlet(sureness * np.array([3, 2, 1]), 400)
    weights = {"web": 1, "books": 5, "code": 4}
    mixture = fit_mixture(
        memberships(spark, token_counts, posteriors), DOMAINS, weights
    )
    target = token_counts.sum() * np.array([0.1, 0.5, 0.4])
    domain_sizes = token_counts @ posteriors
    rates = np.ones(400)
    for _ in range(20_000):
        residual = target - rates * token_counts @ posteriors
        rates = np.clip(rates + posteriors @ (residual / domain_sizes), 0, 4)
    actual = mixture.rates(posteriors) * token_counts @ posteriors
    assert actual == pytest.approx(rates * token_counts @ posteriors, rel=0.01)
    assert actual == pytest.approx(mixture.expected, rel=1e-5)


def test_invalid_weights_raise_value_error(spark):
    memberships_df = memberships(spark, [1], [[1, 0, 0]])
    for weights in ({"web": -1}, {"web": 0}):
        with pytest.raises(ValueError, match="weight"):
            fit_mixture(memberships_df, DOMAINS, weights)


def test_most_severe_label_determines_domain(spark):
    docs_df = documents(
        spark, [(doc_id, "", "de") for doc_id in range(5)] + [(5, "", None)]
    )
    labels = [
        (0, 1, 0),
        (1, 0, 1),
        (2, 1, None),
        (2, 0, 0),
        (3, None, 0),
        (5, 1, 0),
        (None, 1, 0),
    ]
    result_df = derive_domain_labels(docs_df, make_df(spark, SCHEMAS["labels"], labels))
    assert collect_sorted(result_df) == [
        (0, "de"),
        (1, "toxic"),
        (2, "low_quality"),
        (3, None),
        (5, None),
    ]


def test_unlabelled_and_edge_case_documents_get_posteriors(spark):
    languages = ["de", "fr"] * 60
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    docs_df = add_colliding_columns(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    labels_df = docs_df.where("doc_id < 100").select(
        "doc_id", col("lang").alias("domain")
    )
    model = fit_domain_model(docs_df, labels_df, max_labelled=90)
    predictions = with_domain_posteriors(docs_df, model).collect()
    assert len(predictions) == len(rows) + len(EDGE_CASE_ROWS)
    for row in predictions:
        assert row.n_tokens == len(split_words(row.text))
        assert sum(row.posterior) == pytest.approx(1)
        assert row.lang is None or row.posterior[model.domains.index(row.lang)] > 0.9


def test_sampling_rates_approximate_target_mixture(spark, small):
    rates_pdf = mixture_rates(spark, small).toPandas()
    posteriors = pd.DataFrame(map(json.loads, rates_pdf.posteriors))
    actual_pct = (
        100
        * (rates_pdf.rate * rates_pdf.n_tokens)
        @ posteriors
        / rates_pdf.n_tokens.sum()
    )
    assert actual_pct.to_dict() == pytest.approx(TARGET_WEIGHTS, rel=0.05)
    reported_pct = (
        100 * rates_pdf.groupby("domain")[["wanted_share", "achieved_share"]].max()
    )
    assert reported_pct.wanted_share.to_dict() == pytest.approx(TARGET_WEIGHTS)
    assert reported_pct.achieved_share.to_dict() == pytest.approx(
        actual_pct.to_dict(), rel=2e-3
    )


def test_empty_input_returns_no_rates(spark, empty):
    assert mixture_rates(spark, empty).collect() == []
