"""Tests for the machine learning models. Predictions are evaluated on held-out data."""

from random import Random

import numpy as np
import pytest

from ledgermill import Period
from ledgermill.learning.anomalies import score_postings, score_unusual_postings
from ledgermill.learning.behaviour import (
    SEGMENT_FEATURES,
    predict_account_type,
    segment_accounts,
)
from ledgermill.learning.volume import SeasonalProfile
from ledgermill.queries.sample_reports import forecast_posting_volume
from ledgermill.schemas import ACCOUNTS, POSTINGS, RATES
from tests import odd_books
from tests.helpers import make_df, jan, collect_sorted_rows, write_extract


def test_forecast_outperforms_daily_mean_on_held_out_month(spark, sample_books):
    march = forecast_posting_volume(spark, sample_books).toPandas()
    assert len(march) == 31 * march.section.nunique()
    assert (march.forecast - march.actual).abs().sum() < 0.8 * (
        march.baseline - march.actual
    ).abs().sum()


def test_forecast_has_no_leakage_from_held_out_month(spark, untidy_books, tmp_path):
    tables = odd_books.generate_tables(seed=1)
    tables[POSTINGS] = [row for row in tables[POSTINGS] if row[1] < jan(60)]
    with_march_df = forecast_posting_volume(spark, untidy_books)
    without_march_df = forecast_posting_volume(spark, write_extract(tmp_path, tables))
    assert (
        collect_sorted_rows(with_march_df.drop("actual"))
        == collect_sorted_rows(without_march_df.drop("actual"))
        != []
    )
    assert set(collect_sorted_rows(without_march_df, "actual")) == {(0,)}


def test_seasonal_profile_is_robust_to_holidays():
    def typical_volume(day):
        return (100 if day.weekday() < 5 else 20) * (
            2 if day == Period.month(day).end else 1
        )

    profile = SeasonalProfile.fit(
        {
            day: 0 if day <= jan(8) else typical_volume(day)
            for day in Period(jan(1), jan(59))
        }
    )
    assert all(
        profile.predict(day) == typical_volume(day) for day in Period(jan(60), jan(90))
    )


def test_segmentation_converges_to_compact_clusters(spark, sample_books):
    accounts = segment_accounts(spark, sample_books).toPandas()
    features = accounts[list(SEGMENT_FEATURES)].to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    labels = accounts.segment.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(0) for label in range(6)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_accounts_with_equal_features_share_a_segment(spark, tmp_path):
    extract = write_extract(
        tmp_path,
        {POSTINGS: [(1, jan(1), 1, 2, None, -3.0), (2, jan(1), 3, 4, 0.0, 3.0)]},
    )
    first, second, third, fourth = (
        row[1:] for row in collect_sorted_rows(segment_accounts(spark, extract))
    )
    assert first == third != second == fourth
    assert second[:3] == pytest.approx((np.log(2), 1, np.log(4)))


def test_account_type_out_of_fold_auc_meets_threshold(spark, sample_books):
    scored = predict_account_type(spark, sample_books).toPandas()
    assert scored.p_asset.between(0, 1).all() and scored.label.isna().any()
    asset_scores, liability_scores = (
        scored.p_asset[scored.label == label].to_numpy() for label in (1, 0)
    )
    assert (asset_scores[:, None] > liability_scores).mean() >= 0.75


def test_account_label_does_not_leak_into_its_own_score(spark, tmp_path):
    tables = odd_books.generate_tables(seed=1)
    scores = []
    for char_type in "АП":
        relabelled = tables | {
            ACCOUNTS: [
                *tables[ACCOUNTS],
                (jan(200), jan(200), 2, "30102", char_type, 34, "643"),
            ]
        }
        scored_df = predict_account_type(
            spark, write_extract(tmp_path / str(len(scores)), relabelled)
        )
        scores.append(scored_df.where("account_rk = 2").first())
    assert [row.label for row in scores] == [1, 0]
    assert scores[0].p_asset == pytest.approx(scores[1].p_asset, abs=1e-9)


def test_asset_probability_defaults_to_half_without_labels(spark, tmp_path):
    extract = write_extract(
        tmp_path, {POSTINGS: [(1, jan(1), 1, 2, None, None)], ACCOUNTS: []}
    )
    assert collect_sorted_rows(predict_account_type(spark, extract)) == [
        (1, None, 0.5),
        (2, None, 0.5),
    ]


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = Random(13)
    workdays = [day for day in Period(jan(1), jan(59)) if day.weekday() < 5]
    normal_postings = [
        (rng.choice(workdays), payer + 10, payer, rng.uniform(80, 120) * 10**payer)
        for payer in range(3)
        for _ in range(400)
    ]
    anomalies = {
        "amount": (jan(9), 10, 0, 90_000.0),
        "day": (jan(14), 11, 1, 1000.0),
        "counterparty": (jan(9), 77, 2, 10_000.0),
    }
    rows = [
        (posting_id, *row, row[-1])
        for posting_id, row in enumerate([*anomalies.values(), *normal_postings])
    ]
    empty_accounts_df = make_df(spark, ACCOUNTS, [])
    empty_rates_df = make_df(spark, RATES, [])
    scored = score_postings(
        make_df(spark, POSTINGS, rows), empty_accounts_df, empty_rates_df
    ).toPandas()
    assert len(scored) == len(rows)
    assert sorted(
        scored.nlargest(3, "score")[["id", "reason"]].itertuples(index=False)
    ) == list(enumerate(anomalies))


def test_anomaly_scores_are_finite_on_dirty_data(spark, untidy_books):
    scored = score_unusual_postings(spark, untidy_books).toPandas()
    assert scored.id.is_unique and len(scored) == 700
    assert (
        np.isfinite(scored.score).all()
        and (scored.score >= 0).all()
        and scored.reason.notna().all()
    )
