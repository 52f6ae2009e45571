"""Small synthetic tables with many nulls, ties, duplicates, boundary values and malformed records."""

import csv
import datetime as dt
import io
import json
import math
import random

from tests.support import at, make_event
from tradetally.schemas import EVENTS

START = at("2024-01-25")
SYMBOLS = [
    "MATIC",
    "MATIC",
    "SFL",
    "SFL",
    "USDC.E",
    "USDCE",
    "s.f.l",
    "RARE",
    "NEVER",
    "МATIC",
    "",
    None,
]
USERS = ["ann", "Ann", "bob", "cy", "dee", "", " ", "é", "\uffff", "🎲", None]
AMOUNTS = [
    "5",
    "5",
    120,
    0.25,
    "300",
    "-5",
    "0",
    "2e18",
    "7000000000000000001",
    " 1.5 ",
    "n/a",
    True,
    ["4"],
    None,
]
EDGE_CASE_CELLS = [
    None,
    "null",
    "[]",
    "{}",
    '{"currencySymbol":"SFL"} x',
    '{"currencySymbol":1.50,"item":1.0}',
    "{'a':1}",
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "market_events": [
            *_make_events(rng, 900),
            *_make_trade_burst(),
            make_event("0001-01-02", project_id=9, user_id="ann"),
        ],
        "exchange_rates": _make_rates(rng),
        "event_csv_lines": _make_event_lines(rng),
        "rate_json_lines": _make_rate_lines(rng),
        "rate_responses": _make_responses(rng),
        "rate_requests": list(
            enumerate(
                [
                    *(str(_random_date(rng)) for _ in range(40)),
                    None,
                    "2024-2-1",
                    "2024-02-30",
                ]
            )
        ),
        "symbol_rules": [
            ("MATIC", None, 17),
            ("s.f.l", "SFL", None),
            ("", "RARE", -1),
            ("RARE", "SFL", 40),
        ],
    }


def _random_date(rng: random.Random) -> dt.date:
    return (START + dt.timedelta(days=rng.randrange(42))).date()


def _random_timestamp(rng: random.Random) -> dt.datetime:
    """Sample a timestamp from a coarse grid, so many are equal or exactly 30 minutes, two days or a week apart."""
    minutes = rng.choice([0, 0, 30, 60, 90, 1410])
    microseconds = rng.choice([0, 0, 0, 1, -1])
    return START + dt.timedelta(
        days=rng.randrange(42), minutes=minutes, microseconds=microseconds
    )


def _make_events(rng: random.Random, count: int) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(count):
        row = make_event(
            _random_timestamp(rng) if rng.random() < 0.95 else None,
            choice(SYMBOLS),
            item=choice([1, 1, "1", 2, None]),
            counterparty=choice(USERS),
            event=choice(
                ["purchase", "purchase", "sale", "sale", " Sale", "refund", "", None]
            ),
            project_id=choice([1, 1, 1, 2, -3, 2**63 - 1, None]),
            ident=choice([None, rng.randrange(300), -(2**63), 2**63 - 1]),
            user_id=choice(USERS),
            source=choice(["web", "sdk", "", None]),
            app=choice(["shop", None]),
            country=choice(["de", " DE ", "NA", "ß", " ", None]),
            device_type=choice(["Mobile", "mobile", "İ", None]),
            device_os=choice(["a", "b", None]),
            landed_at=_random_timestamp(rng),
        )
        row["session_id"] = choice(
            [None, "", f"{row['user_id']}-{rng.randrange(9)}", str(rng.randrange(6000))]
        )
        row["nums"] = json.dumps(
            {"currencyValueDecimal": choice(AMOUNTS), "baseUnits": choice(AMOUNTS)}
        )
        if rng.random() < 0.06:
            row[choice(["props", "nums"])] = choice(EDGE_CASE_CELLS)
        rows += [row] * choice([1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_trade_burst() -> list[dict]:
    """Build a burst of trades by one user within a minute, late enough for the project to have prior history."""
    burst_start = START + dt.timedelta(days=35)
    return [
        make_event(
            burst_start + dt.timedelta(seconds=n),
            amount="30",
            project_id=2,
            user_id="bot",
        )
        for n in range(40)
    ]


def _make_rates(rng: random.Random) -> list[tuple]:
    invalid_rates = [None, 0.0, -2.0, math.inf, math.nan]
    symbols = ["MATIC", "MATIC", "SFL", "SFL", "USDCE", "sfl", "", None]
    rows = [
        (
            _random_date(rng),
            rng.choice([rng.choice(invalid_rates), 2.0, rng.uniform(1.5, 2.5)]),
            rng.choice(symbols),
        )
        for _ in range(520)
    ]
    rare_symbol_rows = [(_random_date(rng), 3.0, "RARE") for _ in range(3)]
    return [
        *rows,
        *rare_symbol_rows,
        (None, 1.0, "SFL"),
        (dt.date.min, 1.0, "SFL"),
        (_random_date(rng), 90.0, "MATIC"),
    ]


def _make_event_lines(rng: random.Random) -> list[tuple]:
    invalid_fields = [
        ("ts", "2024-02-30 00:00:00"),
        ("project_id", " 1"),
        ("ident", str(2**63)),
        ("nums", "{a:1}"),
    ]
    rows = []
    for file_index in range(14):
        lines = [rng.choice([",".join(EVENTS.names), ""])] if file_index % 4 else []
        for row in _make_events(rng, file_index):
            row = row | dict(
                [rng.choice(invalid_fields)] if rng.random() < 0.05 else []
            )
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
                row.get(name) for name in EVENTS.names
            )
            lines.append(buffer.getvalue())
        lines += {
            3: [""],
            5: [" "],
            7: ['a"b' + "," * 15],
            9: ["," * 15],
            11: ["," * 15],
        }.get(file_index, [])
        rows += [
            (f"raw/events/{file_index} +%.csv", n, _random_timestamp(rng), line)
            for n, line in enumerate(lines, start=1)
        ]
    return rows


def _make_rate_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        "",
        "{}",
        '{"rate":null,"other":[1]}',
        '{"symbol":"","rate":0,"date":"0001-01-01"}',
    ]
    invalid_lines = [
        " ",
        "[]",
        "null",
        '{"rate":"1"}',
        '{"symbol":5}',
        '{"date":"2024-2-1"}',
        '{"rate":1} x',
        '{"rate":NaN}',
    ]
    lines = [
        json.dumps(
            {"date": str(_random_date(rng)), "symbol": "SFL", "rate": rng.randrange(4)}
        )
        for _ in range(60)
    ]
    return [
        (n, _random_date(rng), line)
        for n, line in enumerate([*lines, *valid_lines, *valid_lines, *invalid_lines])
    ]


def _make_responses(rng: random.Random) -> list[tuple]:
    timezones = [
        dt.UTC,
        dt.timezone(dt.timedelta(hours=-5)),
        dt.timezone(dt.timedelta(hours=5, minutes=30)),
    ]
    edge_case_bodies = [
        None,
        "",
        "{bad",
        "[]",
        "{}",
        '{"rates":null}',
        '{"rates":[]}',
        '{"rates":{}}',
        '{"rates":[{}]} x',
    ]
    edge_case_quotes = [
        {},
        None,
        7,
        {"rate": "1"},
        {"asset_id_quote": 5},
        {"time": "2024-02-01 00:00:00"},
        {"rate": None},
    ]
    rows = []
    for response_id in range(220):
        quotes = [
            {
                "time": _random_timestamp(rng)
                .astimezone(rng.choice(timezones))
                .isoformat(),
                "asset_id_quote": rng.choice(SYMBOLS),
                "rate": rng.choice([2, 2.0, 0.5, 0, -1]),
            }
            for _ in range(rng.randrange(1, 6))
        ]
        quotes += [rng.choice(edge_case_quotes)] if rng.random() < 0.2 else []
        body = (
            rng.choice(edge_case_bodies)
            if rng.random() < 0.15
            else json.dumps({"rates": quotes})
        )
        status = rng.choice([200] * 8 + [299, 300, None])
        page_key = _random_date(rng), rng.randrange(2)
        rows.append(
            (
                response_id,
                *page_key,
                START + dt.timedelta(rng.randrange(2)),
                status,
                body,
            )
        )
    return rows
