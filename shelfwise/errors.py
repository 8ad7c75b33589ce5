"""Exception types that callers can handle separately."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class NothingToScoreError(ValueError):
    """Raised when a model's training or test set is empty."""


class BadRequestError(ValueError):
    """Raised when a recommendation request has an invalid numeric argument."""


class MissingDatasetError(FileNotFoundError):
    """Raised when a delivery has no files for one or more required datasets."""

    def __init__(self, path: str, datasets: Iterable[str]):
        super().__init__(f"{path} has no files of {', '.join(datasets)}")
