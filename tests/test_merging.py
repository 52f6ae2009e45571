import random
from decimal import Decimal

import pytest

from tests.landing import (
    HEADER,
    make_response_body,
    make_event_line,
    get_file_mtimes,
    make_response,
)
from tests.stopping import stopped_after
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_event,
    make_df,
    measure_shuffle,
    collect_tuples,
)
from tradetally.operators import joins
from tradetally.plans.corrections import CorrectedEvents, IdentRanges
from tradetally.plans.quarantine import QuarantiningLoader
from tradetally.plans.revisions import RateTable, RestatedVolume
from tradetally.schemas import (
    EVENT_LINES_SCHEMA,
    LANDED_EVENTS_SCHEMA,
    RATE_RESPONSES_SCHEMA,
    RATES_SCHEMA,
)
from tradetally.sinks.tables import KeyedTable

MON, TUE = "2024-04-15", "2024-04-16"


def make_event_lines_df(spark, landed_at, *lines):
    return make_df(
        spark,
        EVENT_LINES_SCHEMA,
        [("a.csv", n, at(landed_at), line) for n, line in enumerate(lines, start=1)],
    )


def make_rate_response_df(spark, date, **rates):
    return make_df(
        spark,
        RATE_RESPONSES_SCHEMA,
        [make_response(1, date, make_response_body(date, **rates))],
    )


def test_every_record_is_either_loaded_or_quarantined(spark, tmp_path):
    loader = QuarantiningLoader(spark, str(tmp_path))
    for _ in range(2):
        loader.load(
            make_event_lines_df(
                spark, MON, HEADER, '"unclosed', make_event_line(), "", HEADER
            ),
            batch=0,
        )
    assert collect_tuples(
        loader.events.read().select("line_no", "country", "device_os_ver")
    ) == [(3, "NA", "07")]
    assert_same_rows(
        loader.quarantine.read().select("line_no", "reason"), [(2, "shape"), (5, "ts")]
    )


def test_event_merge_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    events = CorrectedEvents(spark, str(tmp_path))
    landed_at_by_ident = {1: "2024-04-20", 2: "2024-04-10", None: "2024-04-10"}
    initial_rows = [
        make_event(MON, amount="1", ident=ident, landed_at=at(date))
        for ident, date in landed_at_by_ident.items()
    ]
    events.merge_events(make_df(spark, LANDED_EVENTS_SCHEMA, initial_rows), delivery=0)
    lines_df = make_event_lines_df(
        spark,
        "2024-04-16",
        HEADER,
        *(make_event_line(ident=ident) for ident in (1, 2, "", "x")),
    )

    with stopped_after(KeyedTable, "replace_partitions"):
        events.merge_lines(lines_df, delivery=1)
    events.merge_lines(lines_df, delivery=1)

    latest_df = events.latest.read().select(
        "ident", "amount", "country", "num_versions"
    )
    assert_same_rows(latest_df, [(1, Decimal(1), None, 2), (2, Decimal(8), "NA", 2)])
    assert (events.without_ident.read().count(), events.bad_lines.read().count()) == (
        2,
        1,
    )


def test_small_delivery_rewrites_only_affected_ident_partitions(spark, tmp_path):
    idents = [-(2**63), *range(2**40, 2**40 + 3200), 2**63 - 1]
    events_df = make_df(
        spark, LANDED_EVENTS_SCHEMA, [make_event(MON, ident=ident) for ident in idents]
    )
    CorrectedEvents(
        spark, str(tmp_path), IdentRanges.suited_to(events_df)
    ).merge_events(events_df, delivery=0)
    mtimes_before = get_file_mtimes(tmp_path / "latest")
    reopened = CorrectedEvents(spark, str(tmp_path))

    reopened.merge_events(events_df.filter(f"ident = {2**40 + 3100}"), delivery=1)

    rewritten_files = [
        str(path)
        for path in get_file_mtimes(tmp_path / "latest").keys() - mtimes_before
        if path.suffix == ".parquet"
    ]
    assert spark.read.parquet(*rewritten_files).count() < len(idents) / 10
    assert_same_rows(
        reopened.latest.read().groupBy("num_versions").count(),
        [(1, len(idents) - 1), (2, 1)],
    )


def test_event_merge_shuffles_new_rows_once_and_skips_unchanged_rows(spark, tmp_path):
    rng = random.Random(1)
    events = CorrectedEvents(spark, str(tmp_path), IdentRanges(width=250))
    rows = [
        make_event(MON, ident=ident, source=rng.randbytes(1000).hex())
        for ident in range(1000)
    ]
    payload_bytes = sum(len(row["source"]) for row in rows)

    insert_metrics = measure_shuffle(
        spark,
        lambda: events.merge_events(
            make_df(spark, LANDED_EVENTS_SCHEMA, rows), delivery=0
        ),
    )
    update_metrics = measure_shuffle(
        spark,
        lambda: events.merge_events(
            make_df(spark, LANDED_EVENTS_SCHEMA, rows[::100]), delivery=1
        ),
    )

    assert (
        insert_metrics["bytes"] < 1.5 * payload_bytes
        and update_metrics["bytes"] < 0.2 * payload_bytes
    )
    assert_same_rows(
        events.latest.read().groupBy("num_versions").count(), [(1, 990), (2, 10)]
    )


def test_event_merge_handles_many_versions_and_redelivered_events(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = [make_event(MON, ident=1, amount=str(n)) for n in range(1500)] + [
        make_event(MON, ident=2),
        make_event(MON, ident=3),
    ]
    events = CorrectedEvents(spark, str(tmp_path))
    events.merge_events(make_df(spark, LANDED_EVENTS_SCHEMA, rows), delivery=0)
    events.merge_events(make_df(spark, LANDED_EVENTS_SCHEMA, rows[:-1]), delivery=1)
    expected = [(1, Decimal(1499), 3000), (2, Decimal(1), 2), (3, Decimal(1), 1)]
    assert_same_rows(
        events.latest.read().select("ident", "amount", "num_versions"), expected
    )


def test_rate_merge_is_idempotent(spark, tmp_path):
    rate_table = RateTable(spark, str(tmp_path))
    rate_table.start_from(
        make_df(
            spark,
            RATES_SCHEMA,
            [(day(MON), 1, "SFL"), (day(MON), 2, "SFL"), (day(MON), 7, "OLD")],
        )
    )
    revisions_df = make_rate_response_df(spark, MON, SFL=3, NEW=5)

    with stopped_after(KeyedTable, "replace_partitions"):
        rate_table.merge(revisions_df, revision=1)
    expected_first = [
        ("SFL", 3.0, 2.0, "updated"),
        ("NEW", 5.0, None, "inserted"),
        ("OLD", 7.0, 7.0, "kept"),
    ]
    assert_same_rows(
        rate_table.merge(revisions_df, revision=1).drop("date"), expected_first
    )
    expected_second = [
        (symbol, rate, rate, "kept") for symbol, rate, *_ in expected_first
    ]
    assert_same_rows(
        rate_table.merge(revisions_df, revision=2).drop("date"), expected_second
    )
    with pytest.raises(ValueError, match="numbered from 1"):
        rate_table.merge(revisions_df, revision=0)


def test_restatements_are_cumulative_and_update_only_affected_rows(spark, tmp_path):
    volume = RestatedVolume(spark, str(tmp_path))
    events = [
        make_event(MON, amount="8"),
        make_event(MON, "ZORVA", "3", project_id=2),
        make_event(TUE, amount="6"),
    ]
    rates = [(day(MON), 2, "SFL"), (day(MON), 1, "ZORVA")]
    volume.start_from(
        make_df(spark, LANDED_EVENTS_SCHEMA, events),
        make_df(spark, RATES_SCHEMA, rates),
    )

    assert collect_tuples(
        volume.restate(make_rate_response_df(spark, MON, SFL=4, ZORVA=1), 1)
    ) == [(day(MON), 1, 1, 4.0, 2.0)]
    with stopped_after(KeyedTable, "replace_partitions"):
        volume.restate(make_rate_response_df(spark, MON, SFL=8), 2)
    assert collect_tuples(
        volume.restate(make_rate_response_df(spark, MON, SFL=8), 2)
    ) == [(day(MON), 1, 1, 2.0, 1.0)]

    assert_same_rows(
        volume.volume.read(),
        [(day(MON), 1, 1, 1.0), (day(MON), 2, 1, 3.0), (day(TUE), 1, 1, None)],
    )
    assert volume.changes.read().count() == 2
