"""Exceptions raised when a job's preconditions are not met."""


class JobPreconditionFailed(RuntimeError):
    """The job cannot run with the given inputs or configuration."""


class ModelUnavailable(JobPreconditionFailed):
    """No usable saved model was found."""


class FeatureMismatch(JobPreconditionFailed):
    """The input features do not match those the model expects."""


class NotEnoughData(JobPreconditionFailed):
    """There are too few labelled rows to train on."""


class IngestFailed(JobPreconditionFailed):
    """No city could be ingested."""


class OutOfOrder(JobPreconditionFailed):
    """Late-arriving rows precede rows that the stream has already processed."""
