"""Exceptions raised for data problems, as opposed to programming errors."""


class DataError(Exception):
    """A job rejected its input. Previously stored data is unchanged, unless the message says otherwise."""


class LoadFailedError(DataError):
    """At least one delivery of extracts did not load completely."""


class BlockedAccountsError(DataError):
    """A strict balance run found accounts that it cannot roll forward."""


class StaleInputsError(DataError):
    """A build depends on days of a mart that were never built, or whose source data has since changed."""


class ImportRefused(DataError):
    """A strict CSV import failed validation and loaded no rows."""


class ConstraintViolationError(ImportRefused):
    """The rows being imported violate the table constraint named by `rule`."""

    def __init__(self, source: str, rule: str) -> None:
        super().__init__(f"{source} is refused: it breaks the rule {rule}")
        self.rule = rule


class IncompleteTransferError(DataError):
    """The rows in the target database do not match the rows that were sent."""


class LowRecallError(DataError):
    """An approximate search missed too many of the links found by its brute-force audit."""
