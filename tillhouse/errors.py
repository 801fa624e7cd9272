"""Exceptions for job failures that an operator can act on."""


class TillhouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class RawZoneError(TillhouseError):
    """The raw zone is missing or can't be listed."""


class MissingFeedError(RawZoneError):
    """A feed has no file with a header, so loading it would truncate its table."""


class TableError(TillhouseError):
    """A table is missing, partially written or read-only, or has an invalid name."""


class SchemaError(TillhouseError):
    """A table or feed doesn't have the columns that a job requires."""


class DuplicateKeyError(TillhouseError):
    """A key that must be unique has duplicate values."""


class ControlTotalError(TillhouseError):
    """A published table doesn't reconcile with its source table."""


class RunConflictError(TillhouseError):
    """Another run holds the lock on the target lakehouse."""
