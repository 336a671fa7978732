"""Non-retryable errors."""


class DataQualityError(Exception):
    """A table failed a check that must pass before it is written or published."""


class IncompleteTableError(Exception):
    """A stored table is missing, or its last write did not complete."""
