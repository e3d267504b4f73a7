"""Exceptions that abort a job."""

from collections.abc import Collection, Iterable


class JobError(RuntimeError):
    """A job was aborted to prevent data loss or corruption."""


class IncompleteFolderError(JobError):
    """A folder is missing, or the job that was writing it did not finish."""


class FolderConflictError(JobError):
    """Writing to a folder would overwrite or corrupt other data."""


class MissingColumnError(JobError):
    """A source is missing columns required by its schema."""


class QualityError(JobError):
    """A load failed its data quality checks, and the caller asked to stop on failure."""


class CopyMismatchError(JobError):
    """A copy does not contain the same rows as its source."""


class ConvergenceError(JobError):
    """A model fit reached its iteration limit without converging."""


def require_columns(
    required: Iterable[str], present: Collection[str], source: str
) -> None:
    """Raise :class:`MissingColumnError` listing any required columns missing from the source."""
    if missing := [name for name in required if name not in present]:
        raise MissingColumnError(
            f"{source} lacks the required column(s): {', '.join(missing)}"
        )
