"""Exceptions that callers may want to handle separately."""


class SourceError(Exception):
    """A source file is missing or unreadable. Other sources are unaffected."""


class ChangedDeliveryError(Exception):
    """A run was retried with source files that differ from the original attempt."""


class MissingTableError(LookupError):
    """A job requires a table that was never loaded."""


class IntegrityError(Exception):
    """Rows violate a key constraint."""
