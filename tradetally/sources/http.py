"""HTTP GET with retries. This module runs on executors, so it depends only on the standard library."""

import datetime as dt
import time
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# Takes a URL, headers and a timeout in seconds; returns (status, body) or raises OSError.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). Headers contain the API key, so they are dropped on redirect."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


def attempts(
    get: Callable[[], tuple[int, str]], max_attempts: int, first_pause: float
) -> Iterator[tuple[dt.datetime, int | None, str | None]]:
    """Yield (timestamp, status, body) for each attempt; status and body are None on a timeout or transport error.

    Timeouts, transport errors, throttling (429) and server errors (5xx) are retried with exponential backoff.
    """
    for attempt in range(max_attempts):
        if attempt:
            time.sleep(first_pause * 2 ** (attempt - 1))
        try:
            status, body = get()
        except (OSError, HTTPException):
            status, body = None, None
        yield dt.datetime.now(dt.UTC), status, body
        if status is not None and status != 429 and status < 500:
            return
