"""Data quality reports for events and landing files, including the impact on the volume report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.functions.dates import utc_day
from tradetally.functions.json_text import (
    get_json_member,
    get_member_name,
    get_member_type,
    skeleton,
    parse_tagged_members,
)
from tradetally.functions.numbers import number
from tradetally.functions.text import ascii_upper
from tradetally.operators.amounts import (
    amount_text,
    is_bad_amount,
    raw_symbol,
    with_amounts,
    with_symbols,
)
from tradetally.operators.joins import join_lookup
from tradetally.operators.pricing import RATE_KEY, get_daily_rates, usd_totals
from tradetally.operators.projection import compute_once
from tradetally.operators.requests import landing_path
from tradetally.operators.selection import all_not_null
from tradetally.operators.sequences import find_gaps
from tradetally.operators.volume import TOTALS_KEY
from tradetally.schemas import EVENT_JSON_COLUMNS
from tradetally.sinks.scratch import materialize
from tradetally.sources.event_files import is_event_record, parse_event_lines
from tradetally.sources.rate_files import is_rate_record, parse_rate_lines


def build_landing_file_manifest(
    event_lines: DataFrame, rate_lines: DataFrame
) -> DataFrame:
    """Return line, record and invalid line counts per landing file, and whether a strict load would accept it.

    `num_shared` counts records that also appear in another file of the same kind, which helps detect resent files.
    Records are compared by SHA-256 hash to avoid shuffling their text.
    """
    events = event_lines.select(
        F.lit("events").alias("kind"),
        "file_name",
        F.col("line_no").alias("place"),
        "line",
        is_event_record().alias("is_record"),
    )
    rates = rate_lines.select(
        F.lit("rates").alias("kind"),
        landing_path(F.col("file_date")).alias("file_name"),
        F.col("line_id").alias("place"),
        "line",
        is_rate_record().alias("is_record"),
    )
    is_invalid = F.col("is_record") & F.col("reason").isNotNull()
    file_stats = (
        parse_event_lines(events)
        .unionByName(parse_rate_lines(rates), allowMissingColumns=True)
        .groupBy("kind", "file_name")
        .agg(
            F.count("*").alias("num_lines"),
            F.count_if("is_record").alias("num_records"),
            F.count_if(is_invalid).alias("num_bad"),
            F.min(F.when(is_invalid, F.col("place"))).alias("first_bad"),
        )
    )
    unshared_counts = (
        events.union(rates)
        .filter("is_record")
        .groupBy("kind", F.unhex(F.sha2("line", 256)))
        .agg(
            F.min("file_name").alias("file_name"),
            F.max("file_name").alias("last"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("file_name") == F.col("last"))
        .groupBy("kind", "file_name")
        .agg(F.sum("copies").alias("num_unshared"))
    )
    return file_stats.join(unshared_counts, ["kind", "file_name"], "left").select(
        *file_stats.columns,
        (F.col("num_records") - F.coalesce("num_unshared", F.lit(0))).alias(
            "num_shared"
        ),
        (F.col("num_bad") == 0).alias("accepted"),
    )


def find_fail_fast_errors(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Count the events that would abort a fail-fast report: a `bad_amount`, or an amount with a `zero_rate`."""
    amount_counts = (
        with_amounts(events)
        .groupBy(*TOTALS_KEY)
        .agg(
            F.count_if(is_bad_amount()).alias("num_bad"),
            F.count("amount").alias("num_amounts"),
        )
    )
    zero_rates = (
        rates.filter(F.col("rate") == 0)
        .select(*RATE_KEY, F.lit(True).alias("zero"))
        .dropna()
        .distinct()
    )
    problem_counts = F.create_map(
        F.lit("bad_amount"),
        "num_bad",
        F.lit("zero_rate"),
        F.when(F.col("zero"), F.col("num_amounts")),
    )
    return (
        join_lookup(amount_counts, zero_rates, RATE_KEY)
        .select(*TOTALS_KEY, F.explode(problem_counts).alias("problem", "num_events"))
        .filter(F.col("num_events") > 0)
        .select("problem", *TOTALS_KEY, "num_events")
    )


def unpriced_currencies(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarize the events excluded from USD volume, by symbol and first applicable reason."""
    daily_rates = get_daily_rates(rates)
    totals = (
        with_amounts(events)
        .groupBy(*TOTALS_KEY, F.col("amount").isNull().alias("no_amount"))
        .agg(F.count("*").alias("num_events"), F.sum("amount").alias("amount"))
    )
    unpriced = join_lookup(totals, daily_rates, RATE_KEY).filter(
        F.col("no_amount") | F.col("rate").isNull()
    )
    quoted_symbols = daily_rates.select(
        "symbol", F.lit(True).alias("quoted")
    ).distinct()
    reason = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("date").isNull(), "no_date")
        .when(F.col("no_amount"), "no_amount")
        .when(F.col("quoted").isNull(), "never_quoted")
        .otherwise("no_rate_that_day")
    )
    return (
        join_lookup(unpriced, quoted_symbols, ["symbol"])
        .groupBy("symbol", reason.alias("reason"))
        .agg(
            F.sum("num_events").alias("num_events"),
            F.count_distinct("project_id").alias("num_projects"),
            F.sum("amount").alias("total_amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def audit_unit_scales(events: DataFrame) -> DataFrame:
    """Find the most common power-of-ten ratio of base units to decimal amount for each raw symbol.

    If the two are equal in most events, the amounts are flagged as `in_base_units` and need a scaling exponent.
    """
    raw_amounts = events.select(
        raw_symbol().alias("raw_symbol"),
        amount_text().alias("value"),
        get_json_member(F.col("nums"), "baseUnits").alias("units"),
    )
    value, units = F.col("value"), F.col("units")
    exponent = F.round(F.log10(units.cast("double") / value.cast("double"))).cast("int")
    return (
        compute_once(
            raw_amounts,
            raw_symbol=F.col("raw_symbol"),
            value=number(value),
            units=number(units),
        )
        .filter(F.col("raw_symbol").isNotNull() & (value > 0) & (units > 0))
        .groupBy("raw_symbol", exponent.alias("power"))
        .agg(F.count("*").alias("count"), F.count_if(value == units).alias("num_equal"))
        .groupBy("raw_symbol")
        .agg(
            F.sum("count").alias("num_events"),
            F.sum("num_equal").alias("num_equal"),
            F.min(F.struct(-F.col("count"), "power"))["power"].alias("usual_power"),
        )
        .withColumn("in_base_units", 2 * F.col("num_equal") > F.col("num_events"))
    )


def symbol_alias_candidates(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Match symbols without a daily rate to quoted symbols that differ only in case and punctuation."""
    normalized_symbol = ascii_upper(F.regexp_replace("symbol", "[^A-Za-z0-9]", ""))
    daily_rates = get_daily_rates(rates)
    event_counts = with_symbols(events).groupBy(*RATE_KEY).count().dropna()
    unmatched = compute_once(
        join_lookup(event_counts, daily_rates, RATE_KEY, "anti"), fold=normalized_symbol
    )
    candidates = daily_rates.select(
        "date", F.col("symbol").alias("candidate"), normalized_symbol.alias("fold")
    )
    return (
        join_lookup(
            unmatched.filter(F.col("fold") != ""), candidates, ["date", "fold"], "inner"
        )
        .groupBy("symbol", "candidate")
        .agg(F.sum("count").alias("num_events"), F.count("*").alias("num_days"))
    )


def profile_json_fields(events: DataFrame) -> DataFrame:
    """Return the event count and date range for each top-level member of `props` and `nums`, by JSON type.

    Values that are not strictly valid JSON objects are counted under a null member with type `not_object`. Values
    are pre-aggregated by JSON structure (`skeleton`), so only a few need to be parsed.
    """
    json_values = events.select(
        utc_day("ts").alias("date"), *EVENT_JSON_COLUMNS
    ).unpivot("date", list(EVENT_JSON_COLUMNS), "column_name", "cell")
    members = F.coalesce(
        parse_tagged_members(F.col("cell")), F.create_map(F.lit(""), F.lit(None))
    )
    return (
        json_values.dropna(subset="cell")
        .groupBy("column_name", skeleton(F.col("cell")).alias("cell"))
        .agg(
            F.count("*").alias("count"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
        .select("*", F.explode(members))
        .groupBy(
            "column_name",
            F.when(F.col("value").isNotNull(), get_member_name(F.col("key"))).alias(
                "member"
            ),
            F.coalesce(get_member_type(F.col("value")), F.lit("not_object")).alias(
                "json_type"
            ),
        )
        .agg(
            F.sum("count").alias("num_events"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )


def late_arrival_revisions(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each day's cumulative event count and volume by arrival delay, to measure late-arriving data."""
    days_late = F.greatest(F.datediff(utc_day("landed_at"), utc_day("ts")), F.lit(0))
    totals_by_delay = (
        usd_totals(
            events.filter(all_not_null("ts")).withColumn("days_late", days_late),
            rates,
            "days_late",
        )
        .groupBy("date", "days_late")
        .agg(
            F.sum("num_events").alias("num_events"),
            F.sum("usd_value").alias("usd_value"),
        )
    )
    day_window = Window.partitionBy("date")
    cumulative_window = day_window.orderBy("days_late")
    return totals_by_delay.select(
        "date",
        "days_late",
        "num_events",
        F.sum("num_events").over(cumulative_window).alias("events_so_far"),
        F.sum("usd_value").over(cumulative_window).alias("volume_usd_so_far"),
        (
            F.sum("num_events").over(cumulative_window)
            / F.sum("num_events").over(day_window)
        ).alias("share_so_far"),
    )


def find_missing_idents(events: DataFrame) -> DataFrame:
    """Find gaps in the `ident` sequence, with the adjacent event timestamps, so a resend can be requested.

    `num_missing` is null if the gap size overflows a 64-bit integer.
    """
    received_idents = materialize(
        events.filter(all_not_null("ident"))
        .groupBy("ident")
        .agg(F.min("ts").alias("ts"))
    )
    first_missing = F.col("before.ident") + 1
    return find_gaps(received_idents, "ident").select(
        first_missing.alias("first_missing"),
        (F.col("after.ident") - 1).alias("last_missing"),
        F.try_subtract("after.ident", first_missing).alias("num_missing"),
        F.col("before.ts").alias("ts_before"),
        F.col("after.ts").alias("ts_after"),
    )
