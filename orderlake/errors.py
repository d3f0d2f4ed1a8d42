"""The two error classes: bad data, and a job that cannot run."""


class DataValidationError(ValueError):
    """Input data does not satisfy its typed contract (missing column, bad value)."""


class JobError(RuntimeError):
    """A job cannot run: a required input file is missing, nothing is left to
    process, or an option is not supported."""
