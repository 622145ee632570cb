"""Impute speeds for hours in which a location has no readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from kerbflow.functions import clock
from kerbflow.models.fitting import fit_linear, linear_score
from kerbflow.models.profile import Profile
from kerbflow.session import checkpoint

_FEATURES = ("adjacent_surprise", "nearby_surprise")
_NEARBY_HOURS = 12


def impute_speeds(hourly: DataFrame, holdout_every: int | None = 10) -> DataFrame:
    """Return a ``filled_speed`` for every hour from a location's first observation to its last.

    An imputed value is the location's baseline speed, adjusted by the residuals of adjacent and
    nearby observed hours. Every ``holdout_every``-th hour with a speed is held out and imputed as
    if it were missing, so that accuracy can be evaluated against ``actual_speed``.
    """
    window = Window.partitionBy("location_id").orderBy("hour_start")
    is_holdout = lit(False)
    if holdout_every:
        is_holdout = pmod(row_number().over(window), lit(holdout_every)) == 0
    hours_to_next = (
        clock.elapsed_micros("hour_start", lead("hour_start").over(window)) / clock.HOUR
    )
    is_original = col("ahead") == 0
    state = (
        when(~is_original, "missing")
        .when(col("withheld"), "withheld")
        .otherwise("observed")
    )
    grid = checkpoint(
        hourly.withColumns(
            {"withheld": is_holdout, "gap": zeroifnull(hours_to_next - 1)}
        )
        .withColumn("ahead", explode(sequence(lit(0), col("gap").cast("long"))))
        .select(
            "location_id",
            clock.shift("hour_start", col("ahead") * clock.HOUR).alias("hour_start"),
            state.alias("hour_state"),
            when(is_original, col("speed")).alias("actual_speed"),
        )
    )

    is_observed = col("hour_state") == "observed"
    observed_speed = when(is_observed, col("actual_speed"))
    profile = Profile.learn(grid.filter(is_observed), observed_speed)
    residuals = profile.with_usual(grid, "hour_start", own=observed_speed).withColumn(
        "surprise", observed_speed - col("usual")
    )
    features_df = _with_features(residuals)
    weights = fit_linear(features_df.filter(is_observed), _FEATURES, col("surprise"))
    filled_speed = coalesce(observed_speed, col("usual") + linear_score(weights))
    return features_df.select(*grid.columns, filled_speed.alias("filled_speed"))


def _with_features(residuals: DataFrame) -> DataFrame:
    """Add the mean observed residual within 1 and 12 hours, excluding the current row."""
    window = Window.partitionBy("location_id").orderBy("hour_start")
    features = {}
    for name, radius in zip(_FEATURES, (1, _NEARBY_HOURS), strict=True):
        frame = window.rowsBetween(-radius, radius)
        total = F.sum("surprise").over(frame) - zeroifnull("surprise")
        count = F.count("surprise").over(frame) - col("surprise").isNotNull().cast(
            "int"
        )
        features[name] = zeroifnull(try_divide(total, count))
    return residuals.withColumns(features)
