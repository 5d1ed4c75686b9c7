"""Exceptions raised when a job cannot produce a meaningful result from its input."""


class AirweftError(Exception):
    """Base class for all airweft exceptions."""


class NoUsableRowsError(AirweftError, ValueError):
    """Raised when no rows remain after cleaning, labelling or splitting."""


class MissingInputError(AirweftError, FileNotFoundError):
    """Raised when none of a job's candidate input paths exists."""


class ModelTooLargeError(AirweftError, ValueError):
    """Raised when a model has too many nodes to broadcast to the executors."""
