"""Custom exceptions raised by jobs."""


class TillstarError(Exception):
    """Base class for all tillstar errors."""


class ConfigurationError(TillstarError):
    """A required setting is missing or invalid."""


class SchemaError(TillstarError):
    """A table is missing or does not match its declared schema."""


class BadInputError(TillstarError):
    """The input is missing, or it is malformed and the run is configured to fail on bad input."""


class IntegrityError(TillstarError):
    """The star schema has a duplicate key or an orphaned foreign key."""


class ReconciliationError(TillstarError):
    """Row counts or monetary totals do not match between two pipeline stages."""


class RejectedRecordsError(TillstarError):
    """A database rejected some records. ``reasons`` maps each position to its error message."""

    def __init__(self, table: str, reasons: dict[int, str]) -> None:
        super().__init__(f"{table} refuses the records at these positions: {reasons}")
        self.reasons = reasons
