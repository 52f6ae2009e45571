"""Query entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradetally.reports import (
    currencies,
    event_quality,
    holdings,
    items,
    market,
    network,
    rate_quality,
    sketches,
    users,
    valuation,
)
from tradetally.sinks.scratch import new_location
from tradetally.sinks.tables import BatchTable
from tradetally.sources.tables import (
    read_events,
    read_rates,
    read_requests,
    read_responses,
    read_table,
)

MAIN_CURRENCY = "MATIC"


def clean_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume using deduplicated events and one rate per day."""
    return valuation.clean_daily_volume(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def volume_with_carried_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume with missing rates forward-filled for up to a week."""
    return valuation.volume_with_carried_rates(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def volume_at_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume with each event valued at the latest preceding quote."""
    return valuation.volume_at_quote_time(
        read_events(spark, data_dir), read_responses(spark, data_dir)
    )


def volume_in_reporting_currency(
    spark: SparkSession, data_dir: str, currency: str = MAIN_CURRENCY
) -> DataFrame:
    """Return daily volume in a reporting currency other than USD."""
    events = read_events(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return valuation.volume_in_reporting_currency(events, rates, currency)


def constant_currency_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly project volume excluding the effect of exchange rate changes."""
    return valuation.constant_currency_growth(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume by project and currency, with subtotals and a grand total."""
    return market.volume_rollup(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def volume_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by country, device type and event type, with all subtotals."""
    return market.volume_by_country_device(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def rolling_project_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's daily, rolling and cumulative volume, zero-filling days without events."""
    return market.rolling_project_volume(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def top_projects_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten projects by volume, with market share and previous day's rank."""
    return market.top_projects_daily(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a project's event count spikes relative to the preceding four weeks."""
    return market.activity_spikes(read_events(spark, data_dir))


def trade_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trade size percentiles per project."""
    return market.trade_size_percentiles(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def item_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's weekly open, high, low and close (OHLC) prices in USD."""
    return items.item_price_candles(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def project_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's weekly price index, based on items traded in two consecutive weeks."""
    return items.project_price_index(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def item_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase cost, sale proceeds and holding period of resold items."""
    return items.item_resales(read_events(spark, data_dir), read_rates(spark, data_dir))


def weekly_item_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's end-of-week holders and units held, valued at the latest item prices."""
    return holdings.weekly_item_holdings(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's new, daily, weekly and monthly active users."""
    return users.active_users(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and volume for each project's weekly user cohorts."""
    return users.cohort_retention(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime activity and volume, first-touch source and main project."""
    return users.user_lifetime_value(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session duration and volume by application, operating system and browser."""
    return users.session_metrics(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def spender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each project's volume is among its top spenders."""
    return users.spender_concentration(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def project_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of projects that share users, with the Jaccard similarity of their audiences."""
    return users.project_audience_overlap(read_events(spark, data_dir))


def round_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume from round-trip transfers of an item between two accounts."""
    return network.round_trip_volume(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked through shared sessions."""
    return network.linked_user_groups(read_events(spark, data_dir))


def trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts with repeated circular trades."""
    return network.trading_rings(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def trader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's PageRank in the payment graph."""
    return network.trader_rank(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def trader_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that trade mostly among themselves."""
    return network.trader_communities(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file and whether a strict load would accept it."""
    event_lines = read_table(spark, data_dir, "event_csv_lines")
    return event_quality.build_landing_file_manifest(
        event_lines, read_table(spark, data_dir, "rate_json_lines")
    )


def strict_run_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid amounts and zero rates that would abort a fail-fast report."""
    return event_quality.find_fail_fast_errors(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def unpriced_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currencies missing from USD volumes, with the reason."""
    return event_quality.unpriced_currencies(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def unit_scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies whose amounts are actually reported in base units."""
    return event_quality.audit_unit_scales(read_events(spark, data_dir))


def symbol_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for currencies whose rate lookup fails only because of spelling differences."""
    return event_quality.symbol_alias_candidates(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def json_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the two JSON columns to detect schema drift: new fields, renames and type changes."""
    return event_quality.profile_json_fields(read_events(spark, data_dir))


def late_arrival_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions to daily totals caused by late-arriving events."""
    return event_quality.late_arrival_revisions(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def missing_event_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the event number sequence."""
    return event_quality.find_missing_idents(read_events(spark, data_dir))


def rate_file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rates in each landing file that are already loaded, and how many of those conflict."""
    return rate_quality.rate_file_overlaps(
        read_table(spark, data_dir, "rate_json_lines"), read_rates(spark, data_dir)
    )


def duplicate_rate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rate rows inflate the volume report."""
    return rate_quality.duplicate_rate_inflation(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def plan_missing_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize the days whose rates need a backfill."""
    events = read_events(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return rate_quality.plan_missing_rate_days(
        events, rates, read_requests(spark, data_dir)
    )


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose quote dates differ from the requested date."""
    return rate_quality.stale_quotes(read_responses(spark, data_dir))


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a quoted currency has no rate."""
    return rate_quality.rate_gaps(
        read_rates(spark, data_dir), read_events(spark, data_dir)
    )


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that are outliers relative to neighbouring days."""
    return rate_quality.rate_spikes(read_rates(spark, data_dir))


def rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's monthly volatility and maximum drawdown."""
    return currencies.rate_volatility(read_rates(spark, data_dir))


def rate_market_beta(
    spark: SparkSession, data_dir: str, currency: str = MAIN_CURRENCY
) -> DataFrame:
    """Return each rate's beta against `currency`, by default the marketplace's main currency."""
    return currencies.rate_market_beta(read_rates(spark, data_dir), currency)


def implied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rates for unquoted currencies from items that also trade in priced currencies."""
    return currencies.implied_rates(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per project and period from stored daily sketches."""
    sketch_table = BatchTable(
        spark, new_location(spark, "user-sketches"), sketches.USER_SKETCHES_SCHEMA
    )
    sketch_table.append(
        sketches.daily_user_sketches(read_events(spark, data_dir)), batch=0
    )
    return sketches.approx_unique_users(sketch_table.read())


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly trade size quantiles, per currency and overall."""
    return sketches.approx_trade_size_quantiles(
        read_events(spark, data_dir), read_rates(spark, data_dir)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts, often bots, that generate a large share of a project's events."""
    return sketches.approx_heavy_users(read_events(spark, data_dir))
