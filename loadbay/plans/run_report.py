"""Run reports that jobs log and return to their callers."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

LOG = logging.getLogger("loadbay")
LOGGED_EXAMPLES = 10


class Outcome(str, Enum):
    """The final status of a run. Only a published run modifies a table."""

    PUBLISHED = "published"
    NOTHING_TO_DO = "nothing_to_do"
    REFUSED = "refused"


@dataclass(frozen=True)
class RunReport:
    """The result of a single job run.

    `violations` holds the violation count per rule. `set_aside` lists all rejected or skipped files, documents,
    batches or runs; only the first few are logged. Each job that returns `details` documents their contents.
    """

    job: str
    outcome: Outcome
    counts: Mapping[str, int] = field(default_factory=dict)
    violations: Mapping[str, int] = field(default_factory=dict)
    set_aside: DataFrame | None = None
    details: DataFrame | None = None

    def followed_by(self, next_report: RunReport) -> RunReport:
        """Return the next step's report with this report's counts merged in. Its own counts take precedence."""
        return replace(next_report, counts={**self.counts, **next_report.counts})

    def stage_row_counts(self, spark: SparkSession) -> DataFrame:
        """Return the counts collected during the job's writes as (`stage`, `n_rows`) rows for a run log."""
        return spark.createDataFrame(
            list(self.counts.items()), "stage string, n_rows long"
        )

    def logged(self) -> RunReport:
        """Log the report and return it."""
        LOG.info("%s: %s %s", self.job, self.outcome.value, dict(self.counts))
        if self.violations:
            LOG.warning("%s: broken rules %s", self.job, dict(self.violations))
        if self.set_aside is not None and LOG.isEnabledFor(logging.WARNING):
            examples = [row.asDict() for row in self.set_aside.take(LOGGED_EXAMPLES)]
            LOG.warning(
                "%s: set aside, showing up to %d: %s",
                self.job,
                LOGGED_EXAMPLES,
                examples,
            )
        return self
