"""The result type returned by jobs."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and the counts to log.

    `published` is false if there was nothing to write and the previous output was left unchanged.
    A count named after a finding is the number of rows that `Workspace.finding` returns for it.
    """

    rows: DataFrame
    counts: dict[str, int | str | None] = field(default_factory=dict)
    published: bool = True

    def with_counts(self, counts: dict[str, int | str | None]) -> "JobResult":
        return replace(self, counts=self.counts | counts)
