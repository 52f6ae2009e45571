"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import contextlib
from collections.abc import Iterator

import pytest


class InjectedFailure(Exception):
    pass


@contextlib.contextmanager
def stopped_after(owner: object, name: str, calls: int = 1) -> Iterator[None]:
    """Raise `InjectedFailure` once `owner.name` has returned `calls` times, and assert that it aborts the block."""
    original = getattr(owner, name)
    completed_calls = []

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        completed_calls.append(name)
        if len(completed_calls) == calls:
            raise InjectedFailure("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield
