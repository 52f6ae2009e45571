"""User reports: active users, cohort retention, lifetime value, sessions and spend concentration.

A single bot can heavily skew the data, so events are always aggregated first. Per-user window partitions
contain at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_day, week_start
from tradetally.operators.joins import join_lookup
from tradetally.operators.order_statistics import exact_medians, rank_sums, top_rows
from tradetally.operators.overlap import intersection_sizes
from tradetally.operators.pricing import positive_trades, with_usd_values
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import materialize

_PROJECT_USER_KEY = ["project_id", "user_id"]


def active_users(events: DataFrame) -> DataFrame:
    """Return each project's exact new, daily, 7-day and 28-day active user counts for days with activity.

    Instead of exploding each active day into 28 rows, a user contributes +1 on the first day of a run of
    activity and -1 a full period after the last. The rolling counts are running sums of these deltas.
    """
    periods = {"users_7d": 7, "users_28d": 28}
    by_date = Window.partitionBy(*_PROJECT_USER_KEY).orderBy("date")
    user_days = (
        events.filter(all_not_null("ts", *_PROJECT_USER_KEY))
        .select(*_PROJECT_USER_KEY, utc_day("ts").alias("date"))
        .distinct()
        .withColumns(
            {
                "since_last": F.datediff("date", F.lag("date").over(by_date)),
                "until_next": F.datediff(F.lead("date").over(by_date), "date"),
            }
        )
    )

    def count_gaps_over(gap_column: str, days: int) -> Column:
        return F.count_if(F.col(gap_column).isNull() | (F.col(gap_column) > days))

    daily_counts = user_days.groupBy("project_id", "date").agg(
        F.count_if(F.col("since_last").isNull()).alias("new_users"),
        F.count("*").alias("daily_users"),
        *(
            count_gaps_over("since_last", days).alias(name)
            for name, days in periods.items()
        ),
        *(
            count_gaps_over("until_next", days).alias(f"leaving_{name}")
            for name, days in periods.items()
        ),
    )
    count_columns = ["new_users", "daily_users", *periods]

    def build_expiry_delta(period: str, days: int) -> Column:
        delta = {
            name: -F.col(f"leaving_{period}") if name == period else F.lit(0)
            for name in count_columns
        }
        return F.struct(
            F.date_add("date", days).alias("date"),
            *(delta[name].alias(name) for name in count_columns),
        )

    deltas = F.array(
        F.struct("date", *count_columns),
        *(build_expiry_delta(*period) for period in periods.items()),
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("date")
    return (
        daily_counts.select("project_id", F.inline(deltas))
        .groupBy("project_id", "date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in periods})
        .filter(F.col("daily_users") > 0)
    )


def cohort_retention(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return weekly active users, retention and volume per project and cohort (week of first trade)."""
    user_weeks = (
        with_usd_values(events.filter(all_not_null("ts", *_PROJECT_USER_KEY)), rates)
        .groupBy(*_PROJECT_USER_KEY, week_start("date").alias("week"))
        .agg(F.sum("usd_value").alias("usd_value"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*_PROJECT_USER_KEY))
        )
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_users = F.first("active_users").over(
        Window.partitionBy("project_id", "cohort_week").orderBy("weeks_since")
    )
    return (
        user_weeks.groupBy("project_id", "cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"), F.sum("usd_value").alias("volume_usd"))
        .select(
            "project_id",
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_users).alias("retention"),
            "volume_usd",
        )
    )


def user_lifetime_value(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each user's lifetime activity and volume, first-touch source and main project by event count."""
    events = events.filter(all_not_null("user_id"))
    source_sort_key = F.when(
        F.col("ts").isNotNull() & (F.col("source") != ""), F.struct("ts", "source")
    )
    activity = (
        with_usd_values(events, rates)
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("num_transactions"),
            F.count_distinct("date").alias("active_days"),
            F.sum("usd_value").alias("volume_usd"),
        )
    )
    session_counts = events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("num_sessions")
    )
    project_sort_key = F.when(
        F.col("project_id").isNotNull(), F.struct(-F.col("count"), "project_id")
    )
    attribution = (
        events.groupBy(*_PROJECT_USER_KEY, "source")
        .agg(F.count("*").alias("count"), F.min("ts").alias("ts"))
        .groupBy(*_PROJECT_USER_KEY)
        .agg(F.sum("count").alias("count"), F.min(source_sort_key).alias("arrival"))
        .groupBy("user_id")
        .agg(
            F.min("arrival")["source"].alias("first_source"),
            F.min(project_sort_key)["project_id"].alias("main_project_id"),
        )
    )
    # All three join inputs have one row per user and are already partitioned by user.
    return (
        activity.join(session_counts, "user_id")
        .join(attribution, "user_id")
        .select(
            "user_id",
            "first_ts",
            "last_ts",
            "num_transactions",
            "num_sessions",
            "active_days",
            "volume_usd",
            "first_source",
            "main_project_id",
        )
    )


def session_metrics(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return session count, exact median duration and volume per application, operating system and browser.

    A session is attributed to the client of its first event. Timestamp ties are broken by the client columns in
    ascending order, nulls last.
    """
    client_keys = ["app", "device_os", "device_browser"]
    tie_breakers = [
        column for name in client_keys for column in (F.col(name).isNull(), F.col(name))
    ]
    sessions = materialize(
        with_usd_values(
            events.filter(F.col("ts").isNotNull() & (F.col("session_id") != "")), rates
        )
        .groupBy("session_id")
        .agg(
            F.min(F.struct("ts", *tie_breakers)).alias("first"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("num_events"),
            F.sum("usd_value").alias("usd_value"),
        )
        .select(
            *(f"first.{name}" for name in client_keys),
            ((F.unix_micros("last_ts") - F.unix_micros("first.ts")) / 1e6).alias(
                "seconds"
            ),
            "num_events",
            "usd_value",
        )
    )
    totals = sessions.groupBy(*client_keys).agg(
        F.count("*").alias("num_sessions"),
        F.sum("num_events").alias("num_transactions"),
        F.sum("usd_value").alias("volume_usd"),
    )
    return join_lookup(
        totals,
        exact_medians(sessions, client_keys, "seconds", "median_seconds"),
        client_keys,
    ).select(
        *client_keys, "num_sessions", "num_transactions", "median_seconds", "volume_usd"
    )


def spender_concentration(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each project's spend concentration: the top ten users' share of volume and the Gini coefficient."""
    trades = positive_trades(events.filter(all_not_null(*_PROJECT_USER_KEY)), rates)
    user_spend = materialize(
        trades.groupBy(*_PROJECT_USER_KEY)
        .agg(F.sum("usd_value").alias("spend"))
        .drop("user_id")
    )
    top_spenders = top_rows(user_spend, ["project_id"], [F.desc("spend")], 10)
    top_spend = top_spenders.groupBy("project_id").agg(
        F.sum("spend").alias("top_spend")
    )
    num_users, total = F.col("count"), F.col("total")
    return join_lookup(
        rank_sums(user_spend, ["project_id"], "spend"), top_spend, ["project_id"]
    ).select(
        "project_id",
        num_users.alias("num_users"),
        total.alias("volume_usd"),
        (F.col("top_spend") / total).alias("top10_share"),
        F.when(
            num_users > 1,
            (2 * F.col("rank_sum") - (num_users + 1) * total) / (num_users * total),
        ).alias("gini"),
    )


def project_audience_overlap(events: DataFrame) -> DataFrame:
    """Return every pair of projects that share users, with the exact shared user count and Jaccard similarity."""
    audiences = materialize(events.select(*_PROJECT_USER_KEY).dropna().distinct())
    audience_sizes = audiences.groupBy("project_id").count()
    pairs = intersection_sizes(audiences, "user_id", "project_id").toDF(
        "project_a", "project_b", "shared_users"
    )
    for side in "ab":
        pairs = join_lookup(
            pairs,
            audience_sizes.toDF(f"project_{side}", f"users_{side}"),
            [f"project_{side}"],
        )
    shared_users = F.col("shared_users")
    return pairs.withColumn(
        "jaccard", shared_users / (F.col("users_a") + F.col("users_b") - shared_users)
    )
