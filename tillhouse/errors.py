"""Exception types that let a scheduler distinguish between job failures."""


class JobError(Exception):
    """Base class for job failures with a known cause."""


class MissingSourceError(JobError, FileNotFoundError):
    """An input file or table was not found."""


class LostBronzeError(JobError):
    """Bronze files are missing or modified for a batch that has not been withdrawn."""


class SchemaChangeError(JobError, ValueError):
    """A schema change would lose or corrupt data."""


class PublishConflictError(JobError):
    """A concurrent writer published the table while this change was being prepared."""


class QualityGateError(JobError):
    """A blocking data quality check failed."""


class DuplicateKeyError(JobError):
    """A gold table contains duplicate business keys."""


class FreshnessBreachError(JobError):
    """The gold layer missed its freshness deadline."""
