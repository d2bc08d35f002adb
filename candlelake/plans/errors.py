"""Exceptions raised by batch jobs."""


class NoDataError(RuntimeError):
    """Raised when a job has no input data for the requested period."""


class VerificationError(RuntimeError):
    """Raised when data read back after a write does not match the expected output."""
