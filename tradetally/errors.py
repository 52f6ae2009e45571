"""Exceptions for expected job failures."""


class JobError(RuntimeError):
    """Raised when a job cannot continue. The message describes what to fix."""


class DataQualityError(JobError):
    """Raised in fail-fast mode on a malformed line, an invalid date or a day without a usable response."""


class TableNotEmptyError(JobError):
    """Raised when a write-once table or dataset already contains rows."""
