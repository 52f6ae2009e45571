"""Helpers for building small landing directories and API responses in tests."""

import json
from pathlib import Path

from tests.support import at, day
from tradetally.schemas import EVENTS

HEADER = ",".join(EVENTS.names)


def make_event_line(
    ts: str = "2024-04-15 10:00:00",
    project: object = 1,
    amount: str = "8",
    ident: object = 1,
) -> str:
    props = '"{""currencySymbol"":""SFL""}"'
    numeric_props = f'"{{""currencyValueDecimal"":""{amount}""}}"'
    return f"shop,{ts},purchase,{project},web,{ident},u1,s1,NA,desktop,linux,07,corvid,1.0,{props},{numeric_props}"


def make_rate_line(
    date: str = "2024-04-15", rate: float | None = 4, symbol: str = "SFL"
) -> str:
    return json.dumps({"symbol": symbol, "rate": rate, "date": date})


def write_landing_file(
    landing_dir: Path, name: str, *lines: str, line_end: str = "\n"
) -> Path:
    path = landing_dir / "raw" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return path


def make_response_body(date: str, **rates: float) -> str:
    quotes = [
        {"time": f"{date}T12:00:00Z", "asset_id_quote": symbol, "rate": rate}
        for symbol, rate in rates.items()
    ]
    return json.dumps({"rates": quotes})


def make_response(
    response_id: int,
    date: str,
    body: str | None,
    *,
    page: int = 1,
    status: int | None = 200,
) -> tuple:
    return response_id, day(date), page, at("2024-05-01"), status, body


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
