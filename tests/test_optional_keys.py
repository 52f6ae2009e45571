"""Check that rows with null join keys stay unmatched and do not cause partition skew."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_event, make_df, collect_tuples
from tradetally.models.unusual_trades import score_unusual_trades
from tradetally.operators import joins
from tradetally.schemas import LANDED_EVENTS_SCHEMA, RATES_SCHEMA


def test_null_counterparties_do_not_skew_scoring(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        make_event("2024-04-15", ident=n, user_id=f"user{n}", item=1)
        for n in range(800)
    ]
    rows += [
        make_event("2024-04-15", user_id="ann", counterparty=counterparty, item=1)
        for counterparty in "abcddd"
    ]
    scored_df = score_unusual_trades(
        make_df(spark, LANDED_EVENTS_SCHEMA, rows), make_df(spark, RATES_SCHEMA, [])
    )
    partition_ids = [
        partition_id
        for partition_id, *_ in collect_tuples(
            scored_df.select(F.spark_partition_id(), "*")
        )
    ]
    assert (
        len(partition_ids) == len(rows)
        and max(map(partition_ids.count, set(partition_ids))) < len(rows) / 4
    )


def test_null_join_keys_never_match(spark):
    df = make_df(
        spark, "a long, b long", [(1, 1), (1, 1), (1, None), (None, None), (2, 2)]
    )
    lookup_df = make_df(
        spark,
        "a long, b long, found string",
        [(1, 1, "yes"), (1, None, "no"), (None, None, "no")],
    )
    expected = [
        (1, 1, "yes"),
        (1, 1, "yes"),
        (1, None, None),
        (None, None, None),
        (2, 2, None),
    ]
    assert_same_rows(joins.join_sparse_keys(df, lookup_df, ["a", "b"]), expected)
