"""User-facing job exceptions with actionable error messages."""


class JobError(Exception):
    """Base class for errors that prevent a job from continuing."""


class SettingsError(JobError):
    """A setting is missing, unknown or out of range."""


class DataError(JobError):
    """The input data is invalid for the job, e.g. a missing column, a class with too few rows or an unknown name."""


class RunStopped(JobError):
    """A run was cancelled before it completed."""
