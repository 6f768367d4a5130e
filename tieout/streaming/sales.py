"""Streaming alerts for booked sales that are not filed on the portal by their deadline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from tieout.operators.groups import salted_lookup
from tieout.rules import SalesRules
from tieout.sales.check import match_key
from tieout.sales.ledger import sales_ledger
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sinks.stored_table import scope_partition_columns
from tieout.sources.tables import SALES_TABLES, stream_tables
from tieout.streaming.runner import run_batches

__all__ = ["stream_sales_overdue"]

_MICROS_PER_WEEK = 7 * 24 * 3_600_000_000


def stream_sales_overdue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
    interval: str | None = None,
    grace_hours: int = 720,
) -> DataFrame:
    """Maintain ``overdue_sales``: booked sales with no exact portal match by their ``due_at``.

    A sale is due ``grace_hours`` after it was loaded. The watermark is the latest portal
    ``loaded_at``, so a stalled portal feed raises no alerts. If a matching portal row arrives
    later, the alert is updated with its ``filed_at``, or deleted if that row was loaded on time.
    """
    tracker = _FilingTracker(JobOutput(spark, out_dir), rules, grace_hours)
    ledger = sales_ledger(
        *stream_tables(spark, data_dir, *SALES_TABLES), rules, keep=["loaded_at"]
    )
    stream = ledger.select("is_local", "line_id", *match_key(rules), "loaded_at")
    return run_batches(stream, tracker.alerts, tracker.take_batch, interval)


class _FilingTracker:
    """Track filing status across micro-batches using state tables.

    ``filed`` stores the portal rows received so far. ``awaited`` stores booked sales with no known
    on-time filing. It is written last, so it holds the previous state until the batch commits.
    Both are partitioned by scope. ``calendar`` is a weekly index of the scopes with sales due.
    """

    def __init__(self, output: JobOutput, rules: SalesRules, grace_hours: int) -> None:
        self.scope = rules.scope
        self.key = match_key(rules)
        self.grace_micros = grace_hours * 3_600_000_000
        partition_cols = scope_partition_columns(self.scope)
        self.filed = output.table("filed_sales", partition_by=partition_cols)
        self.awaited = output.table(
            "awaited_sales", [*self.scope, "line_id"], partition_cols
        )
        self.calendar = output.table("sales_due", partition_by=["week"])
        self.alerts = output.table("overdue_sales", ["line_id"])

    def take_batch(self, batch_df: DataFrame, batch: int) -> None:
        if self.awaited.has_batch(batch):
            return
        batch_df = materialize(batch_df)
        filings = batch_df.where("not is_local").select(*self.key, "loaded_at")
        self.filed.append(filings, batch)
        prev_watermark = self.awaited.progress().get("portal_micros")
        [watermark] = filings.agg(
            greatest(F.max(unix_micros("loaded_at")), lit(prev_watermark))
        ).first()

        due_at = timestamp_micros(unix_micros("loaded_at") + self.grace_micros)
        sales = batch_df.where("is_local").select(
            "line_id", *self.key, due_at.alias("due_at")
        )
        if self.awaited.exists():
            to_recheck = self._to_revisit(filings, prev_watermark, watermark)
            sales = sales.union(to_recheck)
            known_filings = self.filed.read_matching(sales.select(*self.key))
        else:
            to_recheck = None
            known_filings = self.filed.read()

        first_filings = known_filings.groupBy(*self.key).agg(
            F.min("loaded_at").alias("filed_at")
        )
        sales = salted_lookup(sales, first_filings, self.key, "line_id", "left")
        unfiled = materialize(sales.where("filed_at is null or filed_at > due_at"))
        alert_cols = ("line_id", *self.scope, "invoice_no", "due_at", "filed_at")
        self.alerts.replace(
            unfiled.where(_is_overdue(watermark)).select(*alert_cols), keys=to_recheck
        )
        self.calendar.append(
            self._due_weeks(unfiled.where(~_is_overdue(watermark))), batch
        )
        self.awaited.replace(
            unfiled.drop("filed_at"), to_recheck, batch=batch, portal_micros=watermark
        )

    def _to_revisit(
        self, filings: DataFrame, prev_watermark: int | None, watermark: int | None
    ) -> DataFrame:
        """Return pending sales that match a new filing or became overdue in this batch."""
        to_recheck = self.awaited.read_matching(filings.select(*self.key))
        if watermark != prev_watermark:
            weeks = self.calendar.read().where(
                col("week") <= watermark // _MICROS_PER_WEEK
            )
            if prev_watermark is not None:
                weeks = weeks.where(col("week") >= prev_watermark // _MICROS_PER_WEEK)
            due_scopes = weeks.where(
                _is_overdue(watermark, "first_due")
                & ~_is_overdue(prev_watermark, "last_due")
            )
            pending = self.awaited.read_matching(
                due_scopes.select(*self.scope, "gstin")
            )
            to_recheck = to_recheck.union(
                pending.where(_is_overdue(watermark) & ~_is_overdue(prev_watermark))
            )
        return materialize(to_recheck.distinct())

    def _due_weeks(self, sales: DataFrame) -> DataFrame:
        week = floor(unix_micros("due_at").cast("decimal(19)") / _MICROS_PER_WEEK).cast(
            "long"
        )
        return sales.groupBy(*self.scope, "gstin", week.alias("week")).agg(
            F.min("due_at").alias("first_due"), F.max("due_at").alias("last_due")
        )


def _is_overdue(micros: int | None, due_col: str = "due_at") -> Column:
    """Return whether a sale is overdue as of ``micros``; false if None (no portal rows yet)."""
    return lit(False) if micros is None else unix_micros(due_col) < micros
