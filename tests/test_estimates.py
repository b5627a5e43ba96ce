"""Validate approximate aggregates against exact results, and fitted models against held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gradyield import schemas
from gradyield.analytics import demand, pay
from gradyield.ml import earnings, groups, peers, regression, salaries
from tests.support import (
    assert_same_rows,
    make_date,
    make_df,
    make_listings,
    collect_tuples,
    table,
)


@pytest.fixture(scope="module")
def job_rows(medium):
    return pd.read_parquet(f"{medium.folder}/job_listings.parquet")


@pytest.fixture(scope="module")
def latest(job_rows):
    first_seen = job_rows.groupby("job_id").load_date.min()
    postings = job_rows.sort_values("load_date").drop_duplicates("job_id", keep="last")
    is_recent = first_seen > job_rows.load_date.max() - timedelta(7)
    return postings.set_index("job_id").assign(recent=is_recent).sort_index()


def test_approximate_quantiles_are_within_rank_error_bound(medium, job_rows):
    with_salary = job_rows.dropna(subset="salary_avg")
    result = pay.estimate_salary_quantiles(medium["job_listings"]).collect()
    assert {row.category for row in result} == {None, *with_salary.category}
    for category, count, *quantiles in result:
        values = (
            with_salary.salary_avg[with_salary.category == category]
            if category
            else with_salary.salary_avg
        )
        assert count == len(values) and quantiles == sorted(quantiles)
        for percent, quantile in zip(pay.PERCENTILES, quantiles):
            assert (
                (values < quantile).mean() - 0.01
                <= percent / 100
                <= (values <= quantile).mean() + 0.01
            )


def test_rolling_reach_is_close_to_exact_counts(medium, job_rows):
    by_category = dict(list(job_rows.groupby("category")))
    result = demand.estimate_rolling_reach(medium["job_listings"]).collect()
    assert len(result) == job_rows.groupby(["category", "load_date"]).ngroups
    for category, load_date, row_count, job_count, company_count in result:
        window = by_category[category]
        window = window[window.load_date.between(load_date - timedelta(27), load_date)]
        assert row_count == len(window)
        assert job_count == pytest.approx(window.job_id.nunique(), rel=0.05, abs=2)
        assert company_count == pytest.approx(window.company.nunique(), rel=0.05, abs=2)


def test_sketches_are_exact_on_small_edge_case_input(spark):
    rows = [
        {"job_id": "", "company": "", "load_date": make_date(1), "salary_avg": -5.0},
        {"job_id": "", "company": " ", "load_date": make_date(28), "salary_avg": 0.0},
        {"job_id": "b", "company": " ", "load_date": make_date(29), "salary_avg": 9.0},
        {"job_id": "c", "category": "unpaid"},
    ]
    jobs = make_listings(spark, rows)
    expected = (3, -5.0, -5.0, 0.0, 9.0, 9.0)
    assert_same_rows(
        pay.estimate_salary_quantiles(jobs), [("it-jobs", *expected), (None, *expected)]
    )
    assert_same_rows(
        demand.estimate_rolling_reach(jobs)
        .where("category = 'it-jobs'")
        .drop("category"),
        [(make_date(1), 1, 1, 1), (make_date(28), 2, 1, 2), (make_date(29), 2, 2, 1)],
    )


def test_pay_effects_match_least_squares_fit(medium, latest):
    with_salary = latest[latest.salary_avg > 0]
    design = pd.get_dummies(with_salary[["company", "category"]]).to_numpy(float)
    fitted = np.exp(design @ np.linalg.lstsq(design, np.log(with_salary.salary_avg))[0])
    expected = dict(zip(zip(with_salary.company, with_salary.category), fitted))
    result = pay.fit_employer_pay_effects(medium["job_listings"]).collect()
    assert {row[:2]: row.fitted_salary for row in result} == pytest.approx(
        expected, rel=1e-5
    )
    assert sum(row.postings for row in result) == len(with_salary)


def test_salary_model_beats_median_baseline_on_recent_postings(medium, latest):
    estimates = salaries.impute_salaries(medium["job_listings"])
    result = estimates.predictions.toPandas().set_index("job_id").sort_index()
    expected_splits = np.where(
        latest.salary_avg > 0, np.where(latest.recent, "test", "train"), "impute"
    )
    assert list(result.split) == list(expected_splits)
    assert (
        np.isfinite(result.predicted_salary).all()
        and (result.predicted_salary > 0).all()
    )
    test = result[result.split == "test"]
    train = result[result.split == "train"]
    mae = (test.salary_avg - test.predicted_salary).abs().mean()
    baseline_mae = (test.salary_avg - train.salary_avg.median()).abs().mean()
    assert mae < 0.6 * baseline_mae
    assert (estimates.score, estimates.baseline) == pytest.approx(
        (mae, baseline_mae), rel=0.01
    )


def test_held_out_salaries_do_not_leak_into_predictions(spark):
    def predict(test_salary):
        history = [
            {"job_id": str(i), "salary_avg": 1e3 * i, "state": "AB"[i % 2]}
            for i in range(9)
        ]
        held_out = {
            "job_id": "new",
            "load_date": make_date(20),
            "salary_avg": test_salary,
        }
        unseen = {
            "job_id": "odd",
            "job_title": "!",
            "company": "Unseen",
            "category": "unseen",
        }
        jobs = make_listings(spark, [*history, held_out, unseen])
        return collect_tuples(
            salaries.impute_salaries(jobs).predictions, "job_id", "predicted_salary"
        )

    predictions = predict(1.0)
    assert all(salary > 0 for _, salary in predictions)
    assert_same_rows(predictions, predict(1e9))


def test_feature_count_is_bounded_by_vocabulary_and_rare_tokens_are_kept(spark):
    df = spark.range(220).selectExpr(
        "IF(id < 200, 'train', 'test') AS split",
        "array('all', concat('word', id)) AS tokens",
        "exp(10 + id % 2) AS pay",
    )
    fitted = (
        regression.fit_log_linear(df, "pay", 0.01)
        .rows.where("split = 'train'")
        .collect()
    )
    assert 195 <= fitted[0].present.size <= 201
    assert sum(abs(row.residual) < 0.02 for row in fitted) >= 190


def test_groups_are_predicted_from_text(medium):
    estimates = groups.classify_postings(
        medium["job_listings"], medium["lookup_job_categories"]
    )
    result = estimates.predictions.toPandas()
    test = result[result.split == "test"]
    assert estimates.score == pytest.approx(
        (test.known_group == test.predicted_group).mean()
    )
    assert estimates.score > 0.75 > 0.3 > estimates.baseline
    assert set(result.predicted_group) <= set(
        result.known_group[result.split == "train"]
    )
    assert ((result.split == "unlabelled") == result.known_group.isna()).all()


def test_only_unambiguous_categories_are_used_as_labels(spark):
    lookup = [
        ("one", "A"),
        ("one", "A"),
        ("one", None),
        ("two", "A"),
        ("two", "B"),
        (None, "B"),
    ]
    rows = [{"job_id": name, "category": name} for name in ("one", "two", "three")]
    rows.append(
        {
            "job_id": "new",
            "category": "one",
            "load_date": make_date(8),
            "job_title": "?",
        }
    )
    lookup = make_df(spark, schemas.CATEGORY_LOOKUP.ddl, lookup)
    assert_same_rows(
        groups.classify_postings(make_listings(spark, rows), lookup).predictions,
        [
            ("one", "train", "A", "A"),
            ("new", "test", "A", "A"),
            ("two", "unlabelled", None, "A"),
            ("three", "unlabelled", None, "A"),
        ],
    )


def test_earnings_model_beats_mean_baseline(medium):
    estimates = earnings.predict_earnings(medium["institutions"])
    result = estimates.predictions.toPandas()
    test = result[result.split == "test"]
    train = result[result.split == "train"]
    assert (test.institution_id % 5 == 0).all() and (
        train.institution_id % 5 != 0
    ).all()
    assert (
        np.isfinite(result.predicted_earnings).all()
        and (result.predicted_earnings > 0).all()
    )
    rmse = np.sqrt(((test.earnings_10yrs - test.predicted_earnings) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((test.earnings_10yrs - train.earnings_10yrs.mean()) ** 2).mean()
    )
    assert rmse < 0.5 * baseline_rmse
    assert (estimates.score, estimates.baseline) == pytest.approx((rmse, baseline_rmse))


def test_earnings_model_fits_a_single_training_row(spark):
    rows = [
        {"institution_id": 1, "earnings_10yrs": 40000.0},
        {"institution_id": 2, "state": "GU"},
    ]
    estimates = earnings.predict_earnings(table(spark, schemas.INSTITUTIONS, rows))
    assert_same_rows(
        estimates.predictions.select("predicted_earnings"), [(40000.0,)] * 2
    )
    assert estimates.score is None


def test_peer_clusters_are_compact(medium):
    features = (
        medium["institutions"]
        .toPandas()
        .set_index("institution_id")[list(peers.CLUSTER_FEATURES)]
    )
    features = features.dropna()
    points = (features - features.mean()) / features.std(ddof=0)
    result = (
        peers.cluster_institutions(medium["institutions"])
        .toPandas()
        .set_index("institution_id")
    )
    assert sorted(result.index) == sorted(points.index)
    result = result.loc[points.index]
    centroids = points.groupby(result.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        points.to_numpy() - centroids.loc[result.cluster_id].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert result.distance.to_numpy() == pytest.approx(assigned_dist, abs=1e-9)
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.4 * (points.to_numpy() ** 2).sum()


def test_identical_institutions_form_one_cluster(spark):
    rows = [{"institution_id": i} for i in range(3)]
    identical_df = table(
        spark, schemas.INSTITUTIONS, rows, **dict.fromkeys(peers.CLUSTER_FEATURES, 0.1)
    )
    assert set(
        collect_tuples(
            peers.cluster_institutions(identical_df), "cluster_id", "distance"
        )
    ) == {(0, 0.0)}


def test_salary_model_handles_high_cardinality_titles(spark):
    salary_by_title = (
        np.random.default_rng(1).integers(30_000, 150_000, 3_000).astype(float)
    )
    rows = [
        {
            "job_id": str(n),
            "job_title": f"t{n % 3_000}",
            "salary_avg": salary_by_title[n % 3_000],
        }
        | {"load_date": make_date(1 if n < 30_000 else 20)}
        for n in range(33_000)
    ]
    estimates = salaries.impute_salaries(make_listings(spark, rows))
    assert estimates.score <= 0.7 * estimates.baseline


def test_group_is_predicted_from_a_single_rare_token(spark):
    common_title = " ".join(f"w{i}" for i in range(40_000))
    rows = [{"job_id": job_id, "job_title": common_title} for job_id in "ab"]
    rare_posting = {"job_title": "farrier", "category": "trade-jobs"}
    rows += [
        rare_posting | {"job_id": "c"},
        rare_posting | {"job_id": "d", "load_date": make_date(20)},
    ]
    lookup = make_df(
        spark, schemas.CATEGORY_LOOKUP.ddl, [("it-jobs", "A"), ("trade-jobs", "B")]
    )
    assert groups.classify_postings(make_listings(spark, rows), lookup).score == 1
