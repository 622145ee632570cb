"""Forecast each location's speed for the next hour and congestion risk for the next week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, least, lit

from kerbflow.functions import clock
from kerbflow.functions.traffic import is_congested
from kerbflow.models.fitting import fit_linear, linear_score
from kerbflow.models.profile import Profile, load_model, save_model
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.readings import flow_totals, poll_hour

_FEATURES = ("to_usual", "last_surprise", "recent_surprise")
_RECENT_HOURS = 24


def train_speed_forecast(hourly: DataFrame, path: str) -> None:
    """Fit and save a linear model of the hour-over-hour change in speed.

    The features are the difference between the baseline and the previous speed, and the residuals
    of the last hour and the last day against their own baselines.
    """
    profile = Profile.learn(hourly, col("speed"))
    features_df = _with_features(
        profile.with_usual(hourly, "hour_start", own=col("speed"))
    )
    weights = fit_linear(features_df, _FEATURES, col("speed") - col("previous_speed"))
    save_model(hourly.sparkSession, path, profile, weights)


def forecast_speed(hourly: DataFrame, path: str) -> DataFrame:
    """Predict the speed for each hour whose preceding hour has one, using only earlier hours.

    For a location unseen in training, the prediction falls back to the previous speed.
    """
    profile, weights = load_model(hourly.sparkSession, path)
    return _with_features(profile.with_usual(hourly, "hour_start")).select(
        "location_id",
        "hour_start",
        col("speed").alias("actual_speed"),
        "previous_speed",
        (col("previous_speed") + linear_score(weights)).alias("predicted_speed"),
    )


def forecast_next_hour(hourly: DataFrame, path: str) -> DataFrame:
    """Predict the speed for the hour after each location's latest observation."""
    next_hours = hourly.groupBy("location_id").agg(
        clock.shift(F.max("hour_start"), clock.HOUR).alias("hour_start")
    )
    forecasts = forecast_speed(union_by_name(hourly, next_hours), path)
    return forecasts.filter(col("actual_speed").isNull()).drop("actual_speed")


def congested_hours(readings: DataFrame) -> DataFrame:
    """Return a ``congested`` flag for each location and hour where it can be determined."""
    totals = flow_totals(readings, "location_id", poll_hour())
    return totals.select("location_id", "hour_start", is_congested().alias("congested"))


def with_congestion_probability(
    location_hours: DataFrame, history: DataFrame
) -> DataFrame:
    """Add ``risk``, the congestion probability, to rows of ``location_id`` and ``hour_start``.

    It is the location's historical fraction of congested hours in the same time slot.
    """
    profile = Profile.learn(congested_hours(history), col("congested").cast("double"))
    risk = least(coalesce("usual", profile.network_usual("hour_start")), lit(1.0))
    return (
        profile.with_usual(location_hours, "hour_start")
        .withColumn("risk", risk)
        .drop("usual")
    )


def _with_features(hourly: DataFrame) -> DataFrame:
    window = Window.partitionBy("location_id").orderBy("hour_start")
    residual = col("speed") - col("usual")
    return (
        hourly.withColumns(
            {
                "previous_hour": lag("hour_start").over(window),
                "previous_speed": lag("speed").over(window),
                "last_surprise": lag(residual).over(window),
                "recent_surprise": avg(residual).over(
                    window.rowsBetween(-_RECENT_HOURS, -1)
                ),
            }
        )
        .filter(clock.elapsed_micros("previous_hour", "hour_start") == clock.HOUR)
        .withColumn("to_usual", col("usual") - col("previous_speed"))
        .fillna(0, list(_FEATURES))
    )
