"""Churn prediction for recently active users."""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_day, utc_midnight
from tradetally.operators.joins import join_lookup
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import ScratchSpace

_RECENT_DAYS = 28
# Sample weight of a current user's baseline estimate, relative to an observed outcome.
_BASELINE_WEIGHT = 0.05


def predict_user_churn(
    events: DataFrame, cutoff: dt.date, horizon_days: int = 14
) -> DataFrame:
    """Predict the churn probability of each user active in the 28 days before `cutoff`.

    Churn means having no events in the horizon starting at `cutoff`. A logistic regression is trained on snapshots
    at every earlier weekly cutoff whose horizon ended before `cutoff`. Snapshots with little history are less
    representative of current users and are down-weighted. Current users are also included, soft-labelled with a
    baseline estimate from their own activity rate, so the model falls back to that baseline where observed outcomes
    are sparse. Data on or after the cutoff is not read.
    """
    user_days = (
        events.filter(F.col("ts") < utc_midnight(cutoff))
        .filter(all_not_null("user_id"))
        .groupBy("user_id", F.datediff(F.lit(cutoff), utc_day("ts")).alias("days_ago"))
        .count()
    )
    is_current = F.col("shift") == 0
    snapshots, current_activity = ScratchSpace.until_exit(
        events.sparkSession
    ).keep_measured(
        _build_user_snapshots(user_days, horizon_days),
        F.sum(F.when(is_current, F.col("recent_days"))),
    )
    if not current_activity:
        return snapshots.filter(is_current).select(
            "user_id", "days_idle", F.lit(0.0).alias("churn_probability")
        )

    coverage = F.least(F.sum("recent_days") / current_activity, F.lit(1.0))
    weights = snapshots.groupBy("shift").agg(
        F.when(is_current, _BASELINE_WEIGHT).otherwise(coverage**3).alias("weight")
    )
    features = _features()
    label = F.when(is_current, _baseline_churn_probability(horizon_days)).otherwise(
        F.col("churned")
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        join_lookup(snapshots, weights, ["shift"]).withColumns(
            features | {"label": label}
        )
    )
    examples = ScratchSpace.until_exit(events.sparkSession).keep(
        examples.drop(*features)
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="churn_probability",
        regParam=1e-3,
        tol=1e-4,
    )
    scored = regression.fit(examples).transform(examples.filter(is_current))
    return scored.select("user_id", "days_idle", "churn_probability")


def _build_user_snapshots(user_days: DataFrame, horizon_days: int) -> DataFrame:
    """Build snapshots of recently active users as of `shift` days before the cutoff, with a `churned` label.

    Each user-day is exploded only to nearby cutoffs. Older activity is included through running totals.
    """
    days_ago = F.col("days_ago")
    shift = F.col("shift")
    # Week -1 represents the prediction cutoff.
    latest_week = F.greatest(
        F.floor((days_ago - _RECENT_DAYS - horizon_days) / 7), F.lit(-1)
    )
    weeks = F.sequence(latest_week, F.floor(days_ago / 7))
    shifts = F.transform(
        weeks,
        lambda week: F.when(week < 0, 0).otherwise(horizon_days + 7 * week).cast("int"),
    )
    age = days_ago - shift
    is_recent = age.between(1, _RECENT_DAYS)
    is_new = age.between(1, F.when(shift == 0, horizon_days).otherwise(7))
    running_window = Window.partitionBy("user_id").orderBy(shift.desc())
    return (
        user_days.withColumn("shift", F.explode(shifts))
        .groupBy("user_id", "shift")
        .agg(
            F.min(F.when(is_recent, age)).alias("days_idle"),
            F.count_if(is_recent).alias("recent_days"),
            F.sum(F.when(is_recent, F.pow(F.lit(0.5), age / 7))).alias("momentum"),
            (F.count_if(age.between(1 - horizon_days, 0)) == 0)
            .cast("double")
            .alias("churned"),
            F.max(days_ago).alias("tenure"),
            F.count_if(is_new).alias("active_days"),
            F.sum(F.when(is_new, F.col("count"))).alias("num_events"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("active_days", "num_events")
            }
        )
        .withColumn("tenure", F.max("tenure").over(running_window) - shift)
        .filter(all_not_null("days_idle"))
    )


def _baseline_churn_probability(horizon_days: int) -> Column:
    """Estimate churn probability from the user's own rate of active days, allowing for uncertainty in that rate."""
    exposure = F.col("tenure") + F.col("days_idle") + 7
    return F.pow(exposure / (exposure + horizon_days), "active_days")


def _features() -> dict[str, Column]:
    activity_rate = F.col("active_days") / (F.col("tenure") - F.col("days_idle") + 7)
    count_columns = ("days_idle", "tenure", "recent_days", "momentum", "num_events")
    return {f"log_{name}": F.log1p(name) for name in count_columns} | {
        "log_pace": F.ln(activity_rate),
        # Inactivity is a stronger churn signal for users who were frequently active.
        "log_missed_days": F.log1p(activity_rate * F.col("days_idle")),
    }
