"""Exceptions that abort a job before it publishes any output."""

from collections.abc import Sequence


class GradyieldError(Exception):
    """Base class for this library's exceptions."""


class EmptyDataError(GradyieldError):
    """Raised when a required batch or table is empty."""


class MissingColumnsError(GradyieldError):
    """Raised when an input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str], source: str):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


class TooManyRowsError(GradyieldError):
    """Raised when a result expected to be small, such as a batch's loads, has too many rows."""


class ConcurrentWriteError(GradyieldError):
    """Raised when another run published the same table while this one was writing."""


class ChangedLoadError(GradyieldError):
    """Raised when late-arriving lines have the timestamp of a load that was already applied."""


class MalformedFileError(GradyieldError):
    """Raised when a file cannot be split into records unambiguously."""
