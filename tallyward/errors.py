"""Exceptions that jobs report to the user."""


class TallywardError(Exception):
    """Base class for all errors that the library raises explicitly."""


class MissingInputError(TallywardError):
    """A required table or file does not exist or was only partially written."""


class SchemaError(TallywardError):
    """A declared column is missing from the input or has an incompatible type."""


class UnreadableDateError(TallywardError):
    """An appointment date is missing or cannot be parsed in strict mode."""


class StorageError(TallywardError):
    """No safe write location is available."""


class ConvergenceError(TallywardError):
    """An iterative computation did not converge within the iteration limit."""
