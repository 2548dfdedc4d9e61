"""Exceptions raised when a job cannot produce a valid result."""


class InputError(ValueError):
    """An input is missing, empty or lacks a required column."""


class DamagedCaptureError(InputError):
    """A capture file is malformed."""


class ModelNotFoundError(LookupError):
    """The registry has no loadable version of the requested model."""


class CommitConflictError(RuntimeError):
    """A concurrent writer modified the store while a commit was being prepared."""
