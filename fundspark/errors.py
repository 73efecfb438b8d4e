"""Exceptions that abort a job."""


class JobAbortedError(RuntimeError):
    """A required input is missing or invalid. Downstream stages have not run."""


class FeedUnavailableError(JobAbortedError):
    """The daily feed could not be downloaded."""


class RequestLimitError(JobAbortedError):
    """A download reached its request limit. Progress is saved so the next run can resume."""
