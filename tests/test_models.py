"""Test estimates against brute-force implementations and models against held-out outcomes."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fieldtally.campaign import CURRENT_CAMPAIGN
from fieldtally.models.engagement import FEATURE_COLUMNS, cluster_by_engagement
from fieldtally.models.finishing import predict_finish_probabilities
from fieldtally.models.forecast import forecast_completes
from fieldtally.models.propensity import estimate_completion_propensities
from fieldtally.models.raking import MARGINS, rake
from fieldtally.models.suspicion import build_review_queue
from fieldtally.operators.exports import get_current_interviews
from fieldtally.sources.tables import read_table, read_wave
from tests.support import to_multiset, make_df, read_rows

WAVE = CURRENT_CAMPAIGN.wave


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("weeks", [4, 3])
def test_forecast_matches_least_squares_fit(spark, data_dir, weeks):
    start = CURRENT_CAMPAIGN.field_start
    n_days = 7 * weeks
    rows = [row for row in read_rows(data_dir, "status_state") if row["wave"] == WAVE]
    daily_completes = Counter(
        (row["sample_source"], row["completion_date"])
        for row in rows
        if row["status"] == 3
    )
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(n_days + 7)])
    expected = []
    for source in {row["sample_source"] for row in rows}:
        history = [
            daily_completes[source, start + timedelta(day)] for day in range(n_days)
        ]
        fitted = np.maximum(
            design_matrix @ np.linalg.lstsq(design_matrix[:n_days], history)[0], 0
        ).round(4)
        expected += [
            (source, start + timedelta(day), sum(history), fitted[day])
            for day in range(n_days, n_days + 7)
        ]
    assert to_multiset(
        forecast_completes(read_wave(spark, data_dir, WAVE), start, weeks)
    ) == to_multiset(expected)


def test_raking_matches_row_level_iterative_proportional_fitting(spark, data_dir):
    interviews_df = get_current_interviews(
        read_table(spark, data_dir, "responses"), ["status", "markers"]
    )
    categories, weights = {}, {}
    for row in interviews_df.collect():
        tags = [tag.strip(" ") for tag in (row.markers or "").split(",")]
        categories[row.channel, row.record] = tuple(
            next(
                (tag[len(name) + 1 :] for tag in tags if tag.startswith(f"{name}:")),
                "unknown",
            )
            for name in MARGINS
        )
        if row.status == 3:
            weights[row.channel, row.record] = 1.0
    for margin in list(range(len(MARGINS))) * 20:
        targets = Counter(cell[margin] for cell in categories.values())
        weighted_totals = defaultdict(float)
        for key, weight in weights.items():
            weighted_totals[categories[key][margin]] += weight
        for key in weights:
            weights[key] *= (
                targets[categories[key][margin]]
                / weighted_totals[categories[key][margin]]
            )

    raked_weights = {row[:-1]: row.weight for row in rake(interviews_df).collect()}
    assert raked_weights == pytest.approx(
        {(*key, *categories[key]): weight for key, weight in weights.items()}, rel=1e-9
    )


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_propensity_predicts_held_out_wave_without_label_leakage(spark, medium_dir):
    status_df = read_table(spark, medium_dir, "status_state")
    estimates_df = estimate_completion_propensities(status_df, WAVE)
    respondents_pdf = estimates_df.join(
        read_wave(spark, medium_dir, WAVE), "respondent_id"
    ).toPandas()
    returning_pdf = respondents_pdf[respondents_pdf.n_prior > 0]
    is_completed = returning_pdf.status == 3
    baseline_auc = area_under_curve(
        returning_pdf.n_prior_completed / returning_pdf.n_prior, is_completed
    )
    assert (
        area_under_curve(returning_pdf.propensity, is_completed)
        >= baseline_auc - 0.005
        > 0.55
    )

    masked_df = status_df.withColumn(
        "status", when(col("wave") != WAVE, col("status"))
    ).repartition(5)
    assert sorted(
        estimate_completion_propensities(masked_df, WAVE).collect()
    ) == sorted(estimates_df.collect())


def test_propensity_counts_all_other_waves(spark, awkward_dir):
    rows = read_rows(awkward_dir, "status_state")
    prior_counts = Counter(row["respondent_id"] for row in rows if row["wave"] != WAVE)
    prior_completes = Counter(
        row["respondent_id"]
        for row in rows
        if row["wave"] != WAVE and row["status"] == 3
    )
    current_ids = [row["respondent_id"] for row in rows if row["wave"] == WAVE]
    estimates = estimate_completion_propensities(
        read_table(spark, awkward_dir, "status_state"), WAVE
    ).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (respondent_id, prior_counts[respondent_id], prior_completes[respondent_id])
        for respondent_id in current_ids
    )
    assert all(0 < row.propensity < 1 for row in estimates)


def test_finish_model_beats_base_rate_on_held_out_interviews(spark, medium_dir):
    responses_df = read_table(spark, medium_dir, "responses")
    predictions_pdf = (
        predict_finish_probabilities(responses_df)
        .orderBy("channel", "record")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]

    def log_loss(probability):
        return -np.log(
            np.where(held_out_pdf.finished, probability, 1 - probability)
        ).mean()

    assert len(held_out_pdf) > 200
    assert log_loss(held_out_pdf.p_finish) < 0.9 * log_loss(
        predictions_pdf[~predictions_pdf.held_out].finished.mean()
    )

    masked_status = when((col("record") % 5 == 0) & (col("status") == 3), 1).otherwise(
        col("status")
    )
    rerun_df = predict_finish_probabilities(
        responses_df.withColumn("status", masked_status).repartition(5)
    ).orderBy("channel", "record")
    assert list(rerun_df.toPandas().p_finish) == list(predictions_pdf.p_finish)


def test_finish_model_labels_interviews_from_first_and_last_snapshot(
    spark, awkward_dir
):
    statuses = defaultdict(dict)
    for row in sorted(
        read_rows(awkward_dir, "responses"), key=lambda row: row["row_no"]
    ):
        statuses[row["channel"], row["record"]][row["snapshot_date"]] = row["status"]
    expected = [
        (channel, record, status_by_date[max(status_by_date)] == 3, record % 5 == 0)
        for (channel, record), status_by_date in statuses.items()
        if record is not None and status_by_date[min(status_by_date)] == 4
    ]
    predictions = predict_finish_probabilities(
        read_table(spark, awkward_dir, "responses")
    ).collect()
    assert to_multiset(row[:4] for row in predictions) == to_multiset(expected)
    assert all(0 < row.p_finish < 1 for row in predictions)


def test_engagement_k_means_converges_and_is_deterministic(spark, data_dir):
    status_df = read_table(spark, data_dir, "status_state")
    clustered_df = cluster_by_engagement(status_df)
    respondents_pdf = clustered_df.toPandas().set_index("respondent_id").sort_index()
    status_pdf = pd.DataFrame(read_rows(data_dir, "status_state"))
    outcomes = status_pdf.assign(
        completed=status_pdf.status == 3, unfinished=status_pdf.status == 4
    ).groupby("respondent_id")
    expected = [
        outcomes.size() / status_pdf.wave.nunique(),
        outcomes.completed.mean(),
        outcomes.unfinished.mean(),
    ]
    features = respondents_pdf[FEATURE_COLUMNS]
    np.testing.assert_allclose(features, np.column_stack(expected))

    def inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(respondents_pdf.cluster_no).mean()
    nearest_centroid = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(nearest_centroid) == list(respondents_pdf.cluster_no)
    assert inertia(respondents_pdf.cluster_no) <= inertia(
        [features.completed_share >= 0.5, features.unfinished_share >= 0.5]
    )
    assert to_multiset(cluster_by_engagement(status_df.repartition(5))) == to_multiset(
        clustered_df
    )


@pytest.mark.parametrize(("n_points", "n_groups"), [(1, 1), (3, 3), (6, 4)])
def test_engagement_cluster_count_when_all_respondents_complete(
    spark, n_points, n_groups
):
    rows = [
        {"respondent_id": str(respondent), "wave": str(wave), "status": 3}
        for respondent in range(n_points)
        for wave in range(respondent + 1)
    ]
    cluster_ids = {
        row.cluster_no
        for row in cluster_by_engagement(make_df(spark, "status_state", rows)).collect()
    }
    assert cluster_ids == set(range(n_groups))


def test_injected_anomalies_rank_first_in_review_queue(spark):
    base_row = {
        "channel": "online",
        "status": 3,
        "date_text": "3/4/2024 12:00",
        "markers": "age:1,gender:f,region:e",
    }
    # Overrides of base_row for each of three exports; None means the interview is absent from that export.
    anomalies = {
        "unsampled_id": [{"id": "unknown"}] * 3,
        "test_entry": [{"id": "tester"}] * 3,
        "id_conflict": [{"id_temp": "somebody"}] * 3,
        "undated": [{"date_text": ""}] * 3,
        "future_date,at_night": [{"date_text": "3/4/2025 3:00"}] * 3,
        "backdated": [None, None, {"date_text": "2/4/2024 12:00"}],
        "undescribed": [{"markers": None}] * 3,
        "contradicting_markers": [{"markers": "age:1,age:2,gender:f,region:e"}] * 3,
        "once_terminated": [{"status": 1}, {}, {}],
        "reopened": [{}, {"status": 4}, {}],
    }
    histories = [
        *anomalies.values(),
        *[[{"id": "twin"}] * 3] * 2,
        *[[{}] * 3] * 20,
        [{}, {}, {"status": 4}],
    ]
    rows = [
        {
            **base_row,
            "row_no": 3 * record + day,
            "snapshot_date": date(2024, 3, 5 + day),
            "record": record,
        }
        | {"id": str(record), **overrides}
        for record, history in enumerate(histories)
        for day, overrides in enumerate(history)
        if overrides is not None
    ]
    sample_ids = ["tester", "twin", *map(str, range(len(histories)))]
    sample_rows = [
        {"channel": "online", "id": link_id, "is_test": int(link_id == "tester")}
        for link_id in sample_ids
    ]

    queue_df = build_review_queue(
        make_df(spark, "responses", rows), make_df(spark, "sample_frame", sample_rows)
    )
    actual = [
        (row.reasons, row.score, row.review_rank)
        for row in queue_df.orderBy("record").collect()
    ]
    expected_anomalies = [
        (reasons, 10.0, 1) if "," in reasons else (reasons, 5.0, 2)
        for reasons in anomalies
    ]
    assert (
        actual
        == expected_anomalies
        + [("repeat_respondent", 4.0, 11)] * 2
        + [("", 0.0, 13)] * 20
    )
