"""Tests for model holdout accuracy and data leakage, using a synthetic town with known patterns."""

import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from kerbflow import schemas
from kerbflow.models import patterns
from kerbflow.operators.readings import join_locations
from kerbflow.plans import learning
from kerbflow.plans.shared_sql import WITH_READINGS, utc
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    make_arrow_table,
    at,
    make_df,
    history,
    points,
    reading,
    collect_sorted_tuples,
    values,
)

POINTS, DAYS = 16, 21
RUSH_HOURS = [(), (7, 8), (17, 18), (7, 8, 17, 18)]
CLOSED_POINT, CLOSED_DAY = 5, 9

HOLDOUT_PREDICATE = "hour_start >= (SELECT max(poll_date) - 6 FROM readings)"
HOURLY_CTE = """hourly AS (
    SELECT location_id, hour_start, avg(speed) AS speed FROM readings GROUP BY ALL)"""

# Maps each model to its prediction column and the reference SQL for its remaining columns.
FIXED_COLUMNS = {
    learning.speed_forecast: (
        "predicted_speed",
        f"""{WITH_READINGS}, {HOURLY_CTE}
        SELECT location_id, hour_start, speed AS actual_speed, lag(speed) OVER w AS previous_speed
        FROM hourly WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)
        QUALIFY {HOLDOUT_PREDICATE} AND lag(hour_start) OVER w + INTERVAL 1 HOUR = hour_start""",
    ),
    learning.congestion_risk_forecast: (
        "risk",
        f"""{WITH_READINGS}
        SELECT location_id, hour_start, sum(speed) * 2 < sum(free_flow_speed) AS congested
        FROM readings WHERE free_flow_speed > 0 AND {HOLDOUT_PREDICATE} GROUP BY ALL""",
    ),
    learning.incident_classifier: (
        "score",
        f"""{WITH_READINGS}
        SELECT response_id, location_id, EXISTS (
            FROM incidents i WHERE i.location_id = r.location_id
                AND polled_at >= {utc("started_at")} AND polled_at
                < {utc("if(cleared_at > started_at, cleared_at, started_at + INTERVAL 30 MINUTE)")}
            ) AS in_incident
        FROM readings r WHERE {HOLDOUT_PREDICATE}""",
    ),
    learning.speed_imputation: (
        "filled_speed",
        f"""{WITH_READINGS}, {HOURLY_CTE},
        grid AS (
            SELECT location_id,
                unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour
            FROM hourly GROUP BY location_id)
        SELECT g.location_id, hour AS hour_start, CASE WHEN speed IS NULL THEN 'missing'
            WHEN mod(count(speed) OVER (PARTITION BY g.location_id ORDER BY hour), 10) = 0
                THEN 'withheld' ELSE 'observed' END AS hour_state, speed AS actual_speed
        FROM grid g LEFT JOIN hourly h ON h.location_id = g.location_id AND h.hour_start = hour""",
    ),
}


def town() -> tuple[list[tuple], list[tuple]]:
    """Generate readings and incidents: four profiles with noise, gaps, an outlier and a closure."""
    rng = random.Random(9)
    readings, incidents = [], []
    for location_id in range(POINTS):
        free_flow = 50 + 3 * location_id
        for hour in range(DAYS * 24):
            day, polled_at = hour // 24, at(hour, 10)
            speed_ratio = (
                0.4 if hour % 24 in RUSH_HOURS[location_id % 4] and day % 7 < 5 else 0.9
            )
            if rng.random() < 0.01:
                speed_ratio *= 0.3
                incidents.append(
                    (
                        len(incidents),
                        location_id,
                        polled_at,
                        None,
                        polled_at,
                        "accident",
                        None,
                    )
                )
            if (location_id, day) == (CLOSED_POINT, CLOSED_DAY):
                speed_ratio = 0.05
            if (location_id, hour) == (2, 100):
                speed_ratio = 9
            if rng.random() < 0.95:
                speed = round(free_flow * speed_ratio + rng.gauss(0, 2))
                readings.append(
                    reading(len(readings), polled_at, speed, location_id, free_flow)
                )
    return readings, incidents


def write_tables(data_dir, readings: list[tuple], incidents: list[tuple]) -> str:
    locations = [
        (location_id, f"Road {location_id}", 1.0, 2.0) for location_id in range(POINTS)
    ]
    for name, rows, schema in [
        ("reading_history", readings, schemas.READING_HISTORY),
        ("incidents", incidents, schemas.INCIDENTS),
        ("locations", locations, schemas.LOCATIONS),
    ]:
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), *town())


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory) -> str:
    """Write the town with readings reversed, speeds altered from day 18, no incidents from day 14."""
    readings, incidents = town()
    readings = [
        (*row[:3], 1, *row[4:]) if row[2] >= at(day=18) else row for row in readings
    ]
    incidents = [row for row in incidents if row[2] < at(day=14)]
    return write_tables(tmp_path_factory.mktemp("tampered"), readings[::-1], incidents)


def error(predicted: pd.Series, actual: pd.Series, power: int = 1) -> float:
    return ((predicted - actual.astype(float)).abs() ** power).mean()


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("model", FIXED_COLUMNS)
def test_every_row_has_finite_prediction(spark, awkward_dir, model):
    prediction_column, reference_sql = FIXED_COLUMNS[model]
    result = model(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.drop_columns(prediction_column), run_sql(reference_sql, awkward_dir)
    )
    assert np.isfinite(result[prediction_column].to_numpy()).all()


def test_speed_forecast(spark, town_dir, tampered_dir):
    result_df = learning.speed_forecast(spark, town_dir)
    result_pdf = result_df.toPandas()
    assert error(result_pdf.predicted_speed, result_pdf.actual_speed) < 0.7 * error(
        result_pdf.previous_speed, result_pdf.actual_speed
    )
    unaffected_filter = "hour_start <= '2025-03-21 00:00:00'"
    tampered_df = learning.speed_forecast(spark, tampered_dir)
    assert collect_sorted_tuples(
        tampered_df.where(unaffected_filter).drop("actual_speed")
    ) == collect_sorted_tuples(result_df.where(unaffected_filter).drop("actual_speed"))


def test_next_hour_forecast_predicts_rush_hour(spark, tmp_path):
    pre_rush_readings = [row for row in town()[0] if row[2] < at(7, day=14)]
    forecasts_df = learning.next_hour_speed(
        spark, write_tables(tmp_path, pre_rush_readings, [])
    )
    rows = collect_sorted_tuples(
        forecasts_df, "location_id", "hour_start", "predicted_speed"
    )
    assert [location_id for location_id, _, _ in rows] == list(range(POINTS))
    for location_id, hour_start, speed in rows:
        expected_ratio = 0.4 if hour_start.hour in RUSH_HOURS[location_id % 4] else 0.9
        assert speed / (50 + 3 * location_id) == pytest.approx(expected_ratio, abs=0.12)


def test_congestion_risk(spark, town_dir, tampered_dir):
    result_df = learning.congestion_risk_forecast(spark, town_dir)
    result_pdf = result_df.toPandas()
    assert result_pdf.risk.between(0, 1).all()
    labels = result_pdf.congested
    assert error(result_pdf.risk, labels, 2) < 0.4 * error(labels.mean(), labels, 2)
    tampered_df = learning.congestion_risk_forecast(spark, tampered_dir)
    assert collect_sorted_tuples(
        tampered_df.drop("congested")
    ) == collect_sorted_tuples(result_df.drop("congested"))


def test_incident_classifier(spark, town_dir, tampered_dir):
    result_pdf = (
        learning.incident_classifier(spark, town_dir)
        .toPandas()
        .set_index("response_id")
    )
    labels = result_pdf.in_incident
    assert (
        result_pdf.score[labels].values[:, None] > result_pdf.score[~labels].values
    ).mean() > 0.97
    assert error(result_pdf.score, labels, 2) < 0.5 * error(labels.mean(), labels, 2)
    unaffected_ids = [row[0] for row in town()[0] if at(day=14) <= row[2] < at(day=18)]
    tampered_pdf = (
        learning.incident_classifier(spark, tampered_dir)
        .toPandas()
        .set_index("response_id")
    )
    assert tampered_pdf.score[unaffected_ids].equals(result_pdf.score[unaffected_ids])


def test_speed_imputation(spark, town_dir, tmp_path):
    key_columns = ["location_id", "hour_start"]
    result_pdf = (
        learning.speed_imputation(spark, town_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
    )
    observed_pdf, withheld_pdf = (
        result_pdf[result_pdf.hour_state == state] for state in ("observed", "withheld")
    )
    assert observed_pdf.filled_speed.equals(observed_pdf.actual_speed)
    location_means = observed_pdf.actual_speed.groupby("location_id").mean()
    assert error(withheld_pdf.filled_speed, withheld_pdf.actual_speed) < 0.7 * error(
        location_means, withheld_pdf.actual_speed
    )
    tampered_readings = [
        (
            (*row[:3], 999, *row[4:])
            if (row[1], row[2].replace(minute=0)) in withheld_pdf.index
            else row
        )
        for row in town()[0]
    ]
    tampered_result = learning.speed_imputation(
        spark, write_tables(tmp_path, tampered_readings, [])
    )
    tampered_result = tampered_result.toArrow().to_pandas().set_index(key_columns)
    assert tampered_result.filled_speed.sort_index().equals(
        result_pdf.filled_speed.sort_index()
    )


def test_models_beat_naive_baselines_on_typical_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    forecasts_pdf = learning.speed_forecast(spark, data_dir).toPandas()
    actual = forecasts_pdf.actual_speed
    assert error(forecasts_pdf.predicted_speed, actual) < 0.9 * error(
        forecasts_pdf.previous_speed, actual
    )

    for probability_column, label_column, model in [
        ("risk", "congested", learning.congestion_risk_forecast),
        ("score", "in_incident", learning.incident_classifier),
    ]:
        result_pdf = model(spark, data_dir).toPandas()
        labels = result_pdf[label_column]
        assert error(result_pdf[probability_column], labels, 2) < 0.7 * error(
            labels.mean(), labels, 2
        )


def test_models_fall_back_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [reading(1, at(8), 50), reading(2, at(9), 20)], []
    )
    assert values(learning.speed_forecast(spark, data_dir), "predicted_speed") == [50]
    risks = values(learning.congestion_risk_forecast(spark, data_dir), "risk")
    assert [0 <= risk <= 1 for risk in risks] == [True, True]
    assert values(learning.incident_classifier(spark, data_dir), "score") == [0.5, 0.5]
    assert learning.profile_clusters(spark, data_dir).isEmpty()
    assert collect_sorted_tuples(
        learning.unusual_days(spark, data_dir), "n_hours", "score"
    ) == [(2, 0)]


def test_profile_clusters_recover_four_traffic_profiles(spark, town_dir, settings):
    rows = collect_sorted_tuples(learning.profile_clusters(spark, town_dir))
    profile_cluster_pairs = {
        (location_id % 4, cluster) for location_id, _, cluster, _ in rows
    }
    assert len(rows) == POINTS
    assert (
        len(profile_cluster_pairs)
        == len({cluster for _, cluster in profile_cluster_pairs})
        == 4
    )
    assert {(3, 0), (0, 3)} <= profile_cluster_pairs
    settings("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_tuples(learning.profile_clusters(spark, town_dir)) == rows


def test_profile_clusters_are_compact_on_typical_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    medians_sql = f"""{WITH_READINGS},
        ratios AS (
            SELECT location_id, hour_of_day, sum(speed) / sum(free_flow_speed) AS ratio
            FROM readings WHERE working_day AND free_flow_speed > 0
            GROUP BY location_id, hour_of_day, hour_start)
        SELECT location_id, hour_of_day, median(ratio) AS ratio FROM ratios GROUP BY ALL"""
    medians_pdf = run_sql(medians_sql, data_dir).to_pandas()
    profiles_pdf = medians_pdf.pivot(
        index="location_id", columns="hour_of_day"
    ).dropna()
    clusters_pdf = (
        learning.profile_clusters(spark, data_dir).toPandas().set_index("location_id")
    )
    clusters_pdf = clusters_pdf.sort_index()
    centroids = profiles_pdf.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    sq_distances = ((profiles_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ]
    assert clusters_pdf.index.equals(profiles_pdf.index)
    assert np.allclose(clusters_pdf.distance**2, assigned_sq_distances)
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_four_distinct_curves_produce_four_clusters(spark):
    levels = [0.5] * 200 + [0.500001, 0.500002, 90.0]
    curves_df = make_df(spark, enumerate(levels), "id bigint, level double")
    curves_df = curves_df.selectExpr("id", "array_repeat(level, 24) AS curve")
    clusters = patterns.cluster_curves(curves_df, ["id"], 4, seed=1)
    assert [cluster.size for cluster in clusters] == [200, 1, 1, 1]


def test_road_closure_ranks_as_most_anomalous_day(spark, town_dir):
    days_pdf = learning.unusual_days(spark, town_dir).toPandas().sort_values("place")
    assert days_pdf.place.tolist() == list(range(1, POINTS * DAYS + 1))
    assert days_pdf.score.is_monotonic_decreasing
    top_ranked = days_pdf.iloc[0]
    assert (top_ranked.location_name, top_ranked.poll_date) == (
        "Road 5",
        at(day=CLOSED_DAY).date(),
    )
    assert top_ranked.is_unusual
    assert days_pdf.is_unusual.mean() < 0.03


def test_closure_with_outage_ranks_first_and_outlier_raises_untrimmed_score(
    spark, tmp_path
):
    outage = at(1, day=CLOSED_DAY), at(day=CLOSED_DAY + 1)
    readings = [
        row
        for row in town()[0]
        if row[1] != CLOSED_POINT or not outage[0] <= row[2] < outage[1]
    ]
    days_pdf = learning.unusual_days(
        spark, write_tables(tmp_path, readings, [])
    ).toPandas()
    top_ranked = days_pdf.sort_values("place").iloc[0]
    assert len(days_pdf) == POINTS * DAYS
    assert (top_ranked.location_name, top_ranked.n_hours) == ("Road 5", 1)
    assert (days_pdf.untrimmed_score >= days_pdf.score).all()
    assert (days_pdf.untrimmed_score > 2 * days_pdf.score).any()
