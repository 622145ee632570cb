"""Model fitting from sufficient statistics, and the time-based train/test split.

Spark aggregates the training rows in one pass into statistics whose size depends only on the
number of features. Weights are rounded to remove floating-point noise from summation order, which
makes reruns exactly reproducible.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, zeroifnull

from kerbflow.functions import clock

ROUND_DIGITS = 6
TEST_DAYS = 7

_NEWTON_STEPS = 100


def holdout_start(history: DataFrame, days: int = TEST_DAYS) -> Column:
    """Return the start of the history's last ``days`` UTC dates as a timestamp literal."""
    last_day = (
        history.agg(clock.period_index(F.max("polled_at"), clock.DAY)).first()[0] or 0
    )
    return clock.timestamp_literal((last_day - days + 1) * clock.DAY)


def fit_linear(
    df: DataFrame, features: Sequence[str], target: Column
) -> dict[str, float]:
    """Fit least-squares weights without an intercept. Empty input gives all-zero weights."""
    terms = [*map(col, features), target]
    products = [
        zeroifnull(F.sum(col(name) * term)) for name in features for term in terms
    ]
    moments = np.reshape(df.agg(*products).first(), (len(features), len(terms)))
    weights = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-9)[0]
    return dict(zip(features, weights.round(ROUND_DIGITS).tolist(), strict=True))


def linear_score(weights: Mapping[str, float]) -> Column:
    """Return the linear prediction for weights from :func:`fit_linear`."""
    return sum(col(name) * weight for name, weight in weights.items())


def bucketise(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: 0 for null, else 1 plus the number of ``edges`` <= ``value``."""
    return zeroifnull(1 + sum((value >= edge).cast("int") for edge in edges))


def fit_scorecard(df: DataFrame, n_buckets: Mapping[str, int], label: str) -> dict:
    """Fit a logistic regression with one weight per feature bucket.

    ``n_buckets`` maps each feature to its bucket count. Rows are counted per bucket combination,
    and Newton's method runs on those counts. A standard normal prior regularises rare buckets.
    """
    counts = df.groupBy(*n_buckets).agg(count("*"), count_if(label)).collect()
    counts = np.array(sorted(counts), dtype=np.int64).reshape(-1, len(n_buckets) + 2)
    trials, positives = counts[:, -2], counts[:, -1]
    one_hot = [np.eye(size)[counts[:, i]] for i, size in enumerate(n_buckets.values())]
    design = np.hstack(one_hot)
    base_log_odds = float(
        np.log((positives.sum() + 0.5) / ((trials - positives).sum() + 0.5))
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = base_log_odds + design @ weights
        return (
            trials @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -base_log_odds - design @ weights))
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (positives - trials * probs) - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 10.0**-ROUND_DIGITS:
            break

    points = np.split(
        weights.round(ROUND_DIGITS), np.cumsum(list(n_buckets.values()))[:-1]
    )
    by_feature = {
        name: values.tolist() for name, values in zip(n_buckets, points, strict=True)
    }
    return {"base_odds": base_log_odds, "points": by_feature}


def scorecard_probability(scorecard: Mapping) -> Column:
    """Return the predicted probability for a scorecard from :func:`fit_scorecard`."""
    points = sum(
        lit(weights)[col(name)] for name, weights in scorecard["points"].items()
    )
    return 1 / (1 + exp(-(scorecard["base_odds"] + points)))
