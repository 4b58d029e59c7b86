"""Exceptions raised by Tallyhawk jobs."""


class TallyhawkError(Exception):
    """Base class of every error raised by this library."""


class ConfigurationError(TallyhawkError):
    """A required setting is missing or invalid."""


class MissingInputError(TallyhawkError):
    """An input file or table does not exist."""


class EmptyInputError(TallyhawkError):
    """An input is empty, and processing it would mask an upstream outage."""


class SchemaMismatchError(TallyhawkError):
    """The data's columns or types do not match the table's declared schema."""


class IncompleteWrite(TallyhawkError):
    """A table is missing some of the rows written to it."""


class ServiceUnavailableError(TallyhawkError):
    """The member service is unavailable, so no member histories were requested."""


class PersonalDataExposureError(TallyhawkError):
    """A release would expose a personal tax id."""
