"""A classifier that distinguishes readings taken during an incident from normal traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, try_divide, when

from kerbflow.functions import clock
from kerbflow.functions.traffic import has_free_flow
from kerbflow.models.fitting import bucketise, fit_scorecard, scorecard_probability
from kerbflow.models.profile import Profile, load_model, save_model
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.incidents import incident_end
from kerbflow.operators.readings import DEDUP_KEYS, hourly_speeds
from kerbflow.operators.timeline import Timeline

_TENTHS = [tenths / 10 for tenths in range(1, 10)]

# Bucket boundaries for each feature.
BUCKET_EDGES = {
    "of_usual": _TENTHS,
    "of_free_flow": _TENTHS,
    "previous_of_usual": _TENTHS,
    "seconds_since_previous": [30, 150, 1000],
}


def label_readings(history: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add the ``in_incident`` label and the ``previous`` reading for features, in a single sort.

    A reading is in an incident if it precedes the latest end time of the incidents started so far.
    """
    readings = history.select(*DEDUP_KEYS, "speed", "free_flow_speed")
    # Incident starts have a null response_id, so they sort before readings with the same timestamp.
    incident_starts = (
        incidents.filter(col("location_id").isNotNull())
        .groupBy("location_id", col("started_at").alias("polled_at"))
        .agg(F.max(incident_end()).alias("end"))
    )
    events = union_by_name(
        readings.withColumn("poll", struct("polled_at", "response_id", "speed")),
        incident_starts,
    )
    return (
        Timeline(events, ["location_id"], ["polled_at", "response_id"])
        .with_running(earlier={"end": F.max, "poll": F.max})
        .filter(col("response_id").isNotNull())
        .select(
            *readings.columns,
            col("earlier_poll").alias("previous"),
            (col("earlier_end") > col("polled_at"))
            .eqNullSafe(True)
            .alias("in_incident"),
        )
    )


def train_incident_classifier(labelled: DataFrame, path: str) -> None:
    """Fit a scorecard to the output of :func:`label_readings`, and save it."""
    profile = Profile.learn(hourly_speeds(labelled), col("speed"))
    n_buckets = {name: len(edges) + 2 for name, edges in BUCKET_EDGES.items()}
    scorecard = fit_scorecard(
        _with_feature_buckets(labelled, profile), n_buckets, "in_incident"
    )
    save_model(labelled.sparkSession, path, profile, scorecard)


def score_readings(labelled: DataFrame, path: str) -> DataFrame:
    """Predict the incident probability, ``score``, with the saved model. The label is not used."""
    profile, scorecard = load_model(labelled.sparkSession, path)
    return _with_feature_buckets(labelled, profile).select(
        "response_id",
        "location_id",
        "in_incident",
        scorecard_probability(scorecard).alias("score"),
    )


def _with_feature_buckets(labelled: DataFrame, profile: Profile) -> DataFrame:
    free_flow = when(has_free_flow(), col("free_flow_speed"))
    baseline = coalesce("usual", free_flow)
    features = {
        "of_usual": try_divide("speed", baseline),
        "of_free_flow": col("speed") / free_flow,
        "previous_of_usual": try_divide("previous.speed", baseline),
        "seconds_since_previous": clock.elapsed_micros(
            "previous.polled_at", "polled_at"
        )
        / clock.SECOND,
    }
    buckets = {
        name: bucketise(features[name], edges) for name, edges in BUCKET_EDGES.items()
    }
    return profile.with_usual(labelled, "polled_at").withColumns(buckets)
