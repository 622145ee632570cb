"""Models trained on the reading history. Backtests use the last week as the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.models import forecast, imputation, patterns
from kerbflow.models import incident_classifier as classifier
from kerbflow.models.fitting import holdout_start
from kerbflow.operators.readings import (
    ORDER_BY_LOCATION,
    hourly_speeds,
    deduplicate_history,
)
from kerbflow.session import checkpoint, new_workspace_path
from kerbflow.sources.tables import Tables


def speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-ahead speed forecasts and actuals per location for the holdout period."""
    tables = Tables(spark, data_dir)
    model_path = new_workspace_path(spark, "speed-forecast")
    hourly_df = checkpoint(hourly_speeds(tables.readings))
    is_holdout = col("hour_start") >= holdout_start(tables.history)
    forecast.train_speed_forecast(hourly_df.filter(~is_holdout), model_path)
    return forecast.forecast_speed(hourly_df, model_path).filter(is_holdout)


def next_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all history and forecast speed for the hour after each location's last reading."""
    model_path = new_workspace_path(spark, "speed-forecast")
    hourly_df = checkpoint(hourly_speeds(Tables(spark, data_dir).readings))
    forecast.train_speed_forecast(hourly_df, model_path)
    return forecast.forecast_next_hour(hourly_df, model_path)


def congestion_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion probability and outcome per location and hour of the holdout week."""
    tables = Tables(spark, data_dir)
    is_holdout = col("polled_at") >= holdout_start(tables.history)
    holdout_df = deduplicate_history(
        tables.history.filter(is_holdout), ORDER_BY_LOCATION
    )
    train_df = deduplicate_history(
        tables.history.filter(~is_holdout), ORDER_BY_LOCATION
    )
    return forecast.with_congestion_probability(
        forecast.congested_hours(holdout_df), train_df
    )


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted incident probability and true label for each holdout reading."""
    tables = Tables(spark, data_dir)
    model_path = new_workspace_path(spark, "incident-classifier")
    labelled_df = checkpoint(
        classifier.label_readings(tables.history, tables.incidents)
    )
    is_holdout = col("polled_at") >= holdout_start(tables.history)
    classifier.train_incident_classifier(labelled_df.filter(~is_holdout), model_path)
    return classifier.score_readings(labelled_df.filter(is_holdout), model_path)


def speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly speeds, holding out every tenth hour for validation."""
    return imputation.impute_speeds(hourly_speeds(Tables(spark, data_dir).readings))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their weekday congestion profile."""
    return patterns.cluster_speed_profiles(Tables(spark, data_dir).readings_by_point)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (road, day) pairs by deviation from the network's normal daily patterns."""
    return patterns.rank_anomalous_days(Tables(spark, data_dir).located)
