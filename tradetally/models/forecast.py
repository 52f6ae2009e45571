"""Daily forecasts of each project's transactions and volume."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_midnight
from tradetally.operators.pricing import with_usd_values
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import materialize

_MEASURES = ("transactions_forecast", "volume_forecast_usd")


def forecast_project_volume(
    events: DataFrame,
    rates: DataFrame,
    cutoff: dt.date,
    horizon_days: int = 14,
    half_life_days: float = 21,
) -> DataFrame:
    """Forecast each project's daily event count and positive USD volume over the horizon starting at `cutoff`.

    Values are log1p-transformed so that outliers, such as a large trader or a launch day, do not dominate. A
    project's level is the exponentially weighted mean of its history, including inactive days. The level is
    multiplied by a weekday seasonality factor shared by all projects, as most have too little data to estimate
    their own. Data on or after the cutoff is not read.
    """
    past_events = events.filter(F.col("ts") < utc_midnight(cutoff)).filter(
        all_not_null("project_id")
    )
    positive_volume = F.sum(F.greatest("usd_value", F.lit(0.0)))
    history = materialize(
        with_usd_values(past_events, rates.filter(F.col("date") < cutoff))
        .groupBy("project_id", F.datediff(F.lit(cutoff), "date").alias("days_ago"))
        .agg(
            *(
                F.log1p(total).alias(name)
                for name, total in zip(_MEASURES, (F.count("*"), positive_volume))
            )
        )
    )

    decay = 0.5 ** (1 / half_life_days)
    weight = F.pow(F.lit(decay), F.col("days_ago") - 1)
    total_weight = (1 - F.pow(F.lit(decay), _days_of_history())) / (1 - decay)
    levels = history.groupBy("project_id").agg(
        *(
            (F.sum(weight * F.col(name)) / total_weight).alias(name)
            for name in _MEASURES
        )
    )

    factors = _weekday_factors(history)
    weekday = F.col("days_ahead") % 7
    return levels.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).select(
        "project_id",
        F.date_add(F.lit(cutoff), "days_ahead").alias("date"),
        *(
            F.expm1(F.col(name) * F.get(F.lit(factors[name]), weekday)).alias(name)
            for name in _MEASURES
        ),
    )


def _days_of_history() -> Column:
    """Return an aggregate over a project's active days that computes its history length in days.

    History starts on the first active day, but at most one average gap before the second, so a single bad
    timestamp cannot add years of inactivity.
    """
    oldest_first = F.sort_array(F.collect_list("days_ago"), asc=False)
    return F.least(
        oldest_first[0], F.ceil(F.get(oldest_first, 1) * (1 + 1 / F.count("*")))
    )


def _weekday_factors(history: DataFrame) -> dict[str, list[float]]:
    """Compute seven seasonality factors with mean 1 per measure, starting at the cutoff's weekday.

    Factors are smoothed with a uniform prior worth one week. Each day is weighted by its activity, so neither
    outlier dates nor a partial first week bias the result.
    """
    daily_totals = history.groupBy("days_ago").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    moments = (
        F.array(F.sum(name), F.sum(F.col(name) ** 2)).alias(name) for name in _MEASURES
    )
    weekday_stats = (
        daily_totals.groupBy(F.pmod(-F.col("days_ago"), F.lit(7)).alias("weekday"))
        .agg(*moments)
        .collect()
    )

    def compute_factors(name: str) -> list[float]:
        levels, effective_weeks = [0.0] * 7, 0.0
        for row in sorted(weekday_stats):
            total, sum_squares = row[name]
            if sum_squares:
                levels[row.weekday], effective_weeks = (
                    sum_squares / total,
                    effective_weeks + total**2 / sum_squares / 7,
                )
        mean = sum(levels) / 7
        return [
            (
                (effective_weeks * level / mean + 1) / (effective_weeks + 1)
                if mean
                else 1.0
            )
            for level in levels
        ]

    return {name: compute_factors(name) for name in _MEASURES}
