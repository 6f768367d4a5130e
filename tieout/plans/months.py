"""Change detection and resume planning for tables built incrementally by month."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.functions.text import fingerprint
from tieout.sinks.stored_table import StoredTable


@dataclass(frozen=True)
class ResumePlan:
    """The resume point and input fingerprints for an incremental run.

    Attributes:
        after: the last stored month that is still valid, or None if nothing is stored.
        months: a fingerprint of each month's input, to be committed as the table's progress.
    """

    after: date | None
    months: dict[str, str]

    @property
    def through(self) -> date | None:
        """The last month in the table once the run completes."""
        return max(map(date.fromisoformat, self.months), default=None)


def plan_resume(
    table: StoredTable, df: DataFrame, reprocess_after: date | None = None
) -> ResumePlan:
    """Plan a run starting at the first month of ``df`` that is new or has a changed fingerprint.

    This detects late-arriving rows, corrections and backfilled months of a new business. A month
    that is entirely absent from the input is treated as unchanged. ``reprocess_after`` moves the
    resume point further back if needed, and makes the input authoritative for all months after it.

    Raises:
        ValueError: if stored months need reprocessing but are missing from the input.
    """
    by_month = df.groupBy(col("tax_period").cast("string")).agg(
        fingerprint(*df.columns)
    )
    incoming = dict(by_month.collect())
    committed = table.progress().get("months")
    if not committed:
        return ResumePlan(None, incoming)

    changed_months = (
        date.fromisoformat(month)
        for month in incoming
        if incoming[month] != committed.get(month)
    )
    preceding_months = (
        (month - timedelta(days=1)).replace(day=1) for month in changed_months
    )
    after = min(
        date.fromisoformat(max(committed)),
        reprocess_after or date.max,
        *preceding_months,
    )
    retained = {
        month: digest
        for month, digest in committed.items()
        if month <= after.isoformat()
    }
    required_through = (reprocess_after or date.max).isoformat()
    if missing := sorted(
        month
        for month in committed.keys() - retained - incoming.keys()
        if month <= required_through
    ):
        raise ValueError(
            f"rows after {after} have changed, so the input must also hold {missing}"
        )
    return ResumePlan(after, retained | incoming)
