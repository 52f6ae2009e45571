import pytest

from tests.landing import get_file_mtimes
from tests.stopping import stopped_after
from tests.support import assert_same_rows, at, day, make_event, make_df
from tradetally.schemas import LANDED_EVENTS_SCHEMA
from tradetally.sinks.events import EventTable
from tradetally.sinks.tables import BatchTable, KeyedTable

APRIL = day("2024-04-01")
OLD = [
    make_event("2024-03-20", amount="1e18", landed_at=at(time))
    for time in ("2024-01-05", "2024-02-29 23:59:59.999999")
]
FRAGMENTED_EVENTS = [
    make_event("2024-03-20", amount="0.5", landed_at=at("2024-03-01"), ident=ident)
    for ident in range(2)
]
COMPACTED_EVENT = make_event(None, None, None, landed_at=at("2024-03-09"))
TOTALS = [
    (day("2024-03-20"), 1, "SFL", 2, 2, 1, 2 * 10**18),
    (None, 1, None, 1, 0, None, None),
]


@pytest.fixture
def table(spark, tmp_path):
    event_table = EventTable(spark, str(tmp_path / "events"))
    for batch_id, rows in enumerate(
        [[*OLD, FRAGMENTED_EVENTS[0]], [FRAGMENTED_EVENTS[1], COMPACTED_EVENT]]
    ):
        event_table.append(make_df(spark, LANDED_EVENTS_SCHEMA, rows), batch_id)
    return event_table


def test_maintenance_rolls_up_expired_events_and_compacts_only_fragmented_partitions(
    spark, table, tmp_path
):
    compacted_mtimes = get_file_mtimes(tmp_path / "events/landed_on=2024-03-09")
    table.keep_up(day("2024-03-31"))
    assert table.read().count() == 4
    table.keep_up(APRIL)

    assert_same_rows(table.kept_and_expired(), TOTALS)
    assert_same_rows(
        table.read(),
        make_df(spark, LANDED_EVENTS_SCHEMA, [*FRAGMENTED_EVENTS, COMPACTED_EVENT]),
    )
    assert len(list(tmp_path.glob("events/landed_on=2024-03-01/*.parquet"))) == 1
    all_mtimes = get_file_mtimes(tmp_path)
    assert compacted_mtimes and compacted_mtimes.items() <= all_mtimes.items()
    table.keep_up(APRIL)
    assert get_file_mtimes(tmp_path) == all_mtimes


@pytest.mark.parametrize(
    "stop", [(BatchTable, "append"), (KeyedTable, "replace_partitions")]
)
def test_interrupted_maintenance_does_not_lose_or_double_count_events(table, stop):
    with stopped_after(*stop):
        table.keep_up(day("2024-03-01"))
    table.keep_up(APRIL)
    assert_same_rows(table.kept_and_expired(), TOTALS)


def test_uncommitted_append_is_not_expired_and_can_be_retried(spark, table, tmp_path):
    (tmp_path / "events/_ended/0").unlink()
    table.keep_up(APRIL)
    assert table.expired_totals().isEmpty()

    table.append(make_df(spark, LANDED_EVENTS_SCHEMA, [*OLD, FRAGMENTED_EVENTS[0]]), 0)
    table.keep_up(APRIL)
    assert_same_rows(table.kept_and_expired(), TOTALS)
