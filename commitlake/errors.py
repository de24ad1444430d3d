"""Exceptions for expected job failures. The CLI reports these without a stack trace."""


class LakeError(Exception):
    """The lake or the input does not meet a job's preconditions."""


class InvalidLogQueryError(LakeError, ValueError):
    """A log query uses an unknown label or requests too many entries."""


class NoCommitsError(LakeError):
    """An ingestion run received no commits."""

    def __init__(self, failures: int):
        super().__init__(
            f"No repository delivered a commit; {failures} requests failed"
        )
        self.failures = failures


class SnapshotNotFoundError(LakeError):
    """The raw store has no snapshot to load."""


class CorruptSnapshotError(LakeError):
    """A snapshot file is not a single complete JSON array, or the snapshot folder is missing data."""


class RelationNotFoundError(LakeError):
    """The requested table or view does not exist in the warehouse."""


class QualityGateError(LakeError):
    """A table failed the quality gate."""


class ModelNotFoundError(LakeError):
    """The requested model version is not in the registry."""


class BackupNotFoundError(LakeError):
    """The backup to restore is unspecified, missing or incomplete."""
