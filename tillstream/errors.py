"""User-actionable exceptions. The CLI prints these without a traceback."""


class TillstreamError(Exception):
    """Base class for all tillstream exceptions."""


class ConfigurationError(TillstreamError):
    """A setting or argument is unknown, malformed or incompatible with the job."""


class MissingInputError(TillstreamError):
    """A required table, directory or file does not exist."""


class SchemaMismatchError(TillstreamError):
    """The stored schema does not match the declared schema."""


class UnsafeTargetError(TillstreamError):
    """Writing to the target would lose, hide or duplicate rows."""


class VerificationError(TillstreamError):
    """A job's output failed post-write validation."""
