"""Test parsing and validation of event and rate files. The malformed lines are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.landing import HEADER, make_event_line, write_landing_file, make_rate_line
from tests.support import assert_same_rows, day, make_df, collect_tuples
from tradetally.errors import DataQualityError
from tradetally.schemas import EVENTS
from tradetally.sinks.scratch import ScratchSpace
from tradetally.sources import rate_files
from tradetally.sources.deliveries import validate_files, list_deliveries
from tradetally.sources.event_files import EVENT_FILES, parse_event_lines
from tradetally.sources.rate_files import RATE_FILES, parse_rate_lines


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


def get_rejection_reasons(spark, parse, lines):
    return dict(
        collect_tuples(
            parse(make_df(spark, "line string", [(line,) for line in lines])).select(
                "line", "reason"
            )
        )
    )


def test_string_fields_round_trip_in_both_quoting_styles(spark):
    rng = random.Random(3)
    typed_cols = {"ts", "project_id", "ident", "props", "nums"}
    tokens = [
        '"',
        '""',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\uffff",
        "NA",
        "07",
        "null",
        "🎲",
    ]

    def make_field(column):
        return (
            None
            if column in typed_cols
            else "".join(rng.choices(tokens, k=rng.randrange(4))) or None
        )

    rows = [tuple(map(make_field, EVENTS.names)) for _ in range(500)]
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(row)
        lines.append((buffer.getvalue(),))

    parsed_df = parse_event_lines(make_df(spark, "line string", lines))

    assert collect_tuples(parsed_df.select(*EVENTS.names, "reason")) == [
        (*row, None) for row in rows
    ]


def test_malformed_event_line_reports_first_rejection_reason(spark):
    expected = {
        make_event_line(): None,
        make_event_line(amount="n/a"): None,
        "," * 14 + "null,[]": None,
        make_event_line() + ",": "shape",
        make_event_line()[:-1]: "shape",
        make_event_line() + " ": "shape",
        'sh"op' + "," * 15: "shape",
        "," * 14: "shape",
        HEADER: "ts",
        make_event_line(project="p-1", ident="x"): "project_id",
        make_event_line(ident=2**63): "ident",
        "," * 14 + "{} x,{a}": "props",
        "," * 15 + "NaN": "nums",
    }
    assert get_rejection_reasons(spark, parse_event_lines, expected) == expected


def test_malformed_rate_line_reports_rejection_reason(spark):
    expected = {
        make_rate_line(): None,
        '{"Rate":"ignored","symbol":null}': None,
        '{"rate":"4"}': "json",
        make_rate_line()[:-1]: "json",
        f"[{make_rate_line()}]": "json",
        make_rate_line(date="2024-4-15"): "date",
        '{"symbol":137}': "symbol",
    }
    assert get_rejection_reasons(spark, parse_rate_lines, expected) == expected


def test_only_first_line_is_skipped_regardless_of_content(scratch, tmp_path):
    write_landing_file(
        tmp_path,
        "events/headed.csv",
        HEADER,
        make_event_line(ident=1),
        "",
        make_event_line(ident=1),
        line_end="\r\n",
    )
    write_landing_file(
        tmp_path,
        "events/headless.csv",
        make_event_line(ident=2),
        make_event_line(ident=2),
        make_event_line(ident=3),
    )
    write_landing_file(tmp_path, "events/blank first.csv", "", make_event_line(ident=4))
    write_landing_file(tmp_path, "events/2024/only [header] 100%+.csv", HEADER)
    write_landing_file(tmp_path, "events/notes.txt", "not", "an event file")

    result = validate_files(scratch, str(tmp_path), EVENT_FILES)

    assert_same_rows(result.rows.select("ident"), [(1,), (1,), (2,), (3,), (4,)])
    record_counts = {
        "headed.csv": 2,
        "headless.csv": 2,
        "blank first.csv": 1,
        "2024/only [header] 100%+.csv": 0,
    }
    file_names = [f"raw/events/{name}" for name in record_counts]
    expected = [
        (name, count, 0, True, None, None)
        for name, count in zip(file_names, record_counts.values())
    ]
    assert_same_rows(result.verdicts, expected)
    assert_same_rows(
        validate_files(scratch, str(tmp_path), EVENT_FILES, file_names).verdicts,
        expected,
    )
    deliveries_df = list_deliveries(scratch.spark, str(tmp_path), EVENT_FILES)
    assert_same_rows(
        deliveries_df.select("file_name"), [(name,) for name in file_names]
    )


@pytest.mark.parametrize(
    ("bad_line", "reason"),
    [(HEADER, "ts"), (" ", "shape"), (make_event_line(ident="x"), "ident")],
)
def test_malformed_line_rejects_entire_file_without_affecting_others(
    scratch, tmp_path, bad_line, reason
):
    write_landing_file(tmp_path, "events/good.csv", HEADER, make_event_line(ident=1))
    write_landing_file(
        tmp_path, "events/bad.csv", HEADER, make_event_line(ident=2), bad_line
    )

    result = validate_files(scratch, str(tmp_path), EVENT_FILES)

    assert collect_tuples(result.rows.select("ident")) == [(1,)]
    assert collect_tuples(result.refused) == [
        ("raw/events/bad.csv", 2, 1, False, reason, bad_line)
    ]


def test_multi_split_file_skips_only_its_first_line(scratch, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    lines = [make_event_line(ident=ident) for ident in range(300)]
    write_landing_file(tmp_path, "events/headless.csv", *lines)
    write_landing_file(tmp_path, "events/spoiled.csv", HEADER, *lines, "cut")

    result = validate_files(scratch, str(tmp_path), EVENT_FILES)

    assert_same_rows(result.rows.select("ident"), [(ident,) for ident in range(1, 300)])
    assert collect_tuples(
        result.refused.select("num_records", "num_bad", "bad_line")
    ) == [(301, 1, "cut")]


def test_daily_rates_load_from_file_or_directory_and_are_rejected_as_a_unit(
    scratch, tmp_path
):
    write_landing_file(
        tmp_path,
        "exchange-rates/2024-04-15.json",
        make_rate_line(rate=1),
        "",
        make_rate_line(rate=1),
    )
    write_landing_file(
        tmp_path, "exchange-rates/2024-04-16/part-0.json", make_rate_line(rate=None)
    )
    write_landing_file(
        tmp_path,
        "exchange-rates/snapshot_date=2024-04-17/part-0.txt",
        make_rate_line(rate=3),
    )
    write_landing_file(
        tmp_path, "exchange-rates/snapshot_date=2024-04-17/part-1.txt", "SFL,3"
    )
    write_landing_file(tmp_path, "exchange-rates/README", "no rates here")

    result = validate_files(scratch, str(tmp_path), RATE_FILES)

    assert_same_rows(
        result.rows, [(day("2024-04-15"), rate, "SFL") for rate in (1.0, 1.0, None)]
    )
    assert collect_tuples(result.refused.select("file_name")) == [
        ("raw/exchange-rates/snapshot_date=2024-04-17",)
    ]


def test_hidden_files_are_reported_as_rejected(scratch, tmp_path):
    hidden_files = ["raw/events/_b.csv", "raw/events/2024/04/.c 100%+.csv"]
    for name in [*hidden_files, "raw/events/a.csv", "raw/events/_SUCCESS"]:
        write_landing_file(
            tmp_path, name.removeprefix("raw/"), HEADER, make_event_line()
        )

    result = validate_files(scratch, str(tmp_path), EVENT_FILES)

    assert result.rows.count() == 1
    assert_same_rows(
        result.refused.select("file_name", "reason"),
        [(name, "hidden_name") for name in hidden_files],
    )
    assert_same_rows(
        list_deliveries(scratch.spark, str(tmp_path), EVENT_FILES),
        result.deliveries.select("file_name", "num_bytes", "landed_at"),
    )
    with pytest.raises(DataQualityError, match="_b.csv"):
        validate_files(
            scratch, str(tmp_path), EVENT_FILES, hidden_files[:1], fail_fast=True
        )


def test_byte_order_mark_is_rejected_in_rate_file_but_skipped_with_csv_header(
    scratch, tmp_path
):
    write_landing_file(
        tmp_path,
        "exchange-rates/2024-04-15.json",
        f"\ufeff{make_rate_line()}",
        make_rate_line(),
        line_end="\r\n",
    )
    write_landing_file(
        tmp_path,
        "exchange-rates/2024-04-16.json",
        f"\ufeff{make_rate_line()}",
        line_end="",
    )
    write_landing_file(
        tmp_path, "exchange-rates/2024-04-17.json", '{"symbol":"€🎲"}', line_end=""
    )
    write_landing_file(tmp_path, "events/a.csv", f"\ufeff{HEADER}", make_event_line())

    rates = validate_files(scratch, str(tmp_path), RATE_FILES)

    assert collect_tuples(rates.rows) == [(None, None, "€🎲")]
    rejected_df = rates.refused.select("num_records", "num_bad", "reason")
    assert_same_rows(
        rejected_df, [(2, 1, "byte_order_mark"), (1, 1, "byte_order_mark")]
    )
    assert validate_files(scratch, str(tmp_path), EVENT_FILES).rows.count() == 1


def test_missing_directory_raises(scratch, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        validate_files(scratch, str(tmp_path), EVENT_FILES)


def test_rate_line_fast_path_matches_and_bypasses_strict_parser(spark, monkeypatch):
    rates = [
        "1.5",
        "-0.0",
        "4.9E-324",
        "1.0E999",
        "0.1234567890123456789",
        "01.5",
        "1.",
        "-0",
        '"1.5"',
        "null",
    ]
    cases = [
        (symbol, rate, "2024-04-15")
        for symbol in ("SFL", "", " a.b-", "\\u0041", 'a"b')
        for rate in rates
    ]
    cases += [
        ("SFL", "1.5", date)
        for date in ("2024-02-30", "0001-01-01", "0000-01-01", "----------")
    ]
    lines = [
        f'{{"symbol":"{symbol}","rate":{rate},"date":"{date}"}}'
        for symbol, rate, date in cases
    ]

    def parse_lines(raw_lines):
        return collect_tuples(
            parse_rate_lines(
                make_df(spark, "line string", [(line,) for line in raw_lines])
            ).drop("line")
        )

    assert repr(parse_lines(lines)) == repr(parse_lines(f" {line}" for line in lines))
    monkeypatch.setattr(
        rate_files,
        "parse_object",
        lambda text, object_schema: F.lit(None).cast(object_schema),
    )
    assert parse_lines(lines[:1]) == [(day("2024-04-15"), 1.5, "SFL", None)]
