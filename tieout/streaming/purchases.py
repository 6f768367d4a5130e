"""Streaming jobs for purchase totals, reconciliation exceptions and ingestion metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tieout.functions.dates import to_utc_timestamp_ntz
from tieout.functions.money import to_yes_no, total, total_where, within_tolerance
from tieout.purchases.check import purchase_exceptions, drop_null_gstins
from tieout.purchases.ledger import purchase_ledger
from tieout.rules import PurchaseRules
from tieout.sides import SIDES
from tieout.sinks.output import JobOutput
from tieout.sinks.stored_table import scope_partition_columns
from tieout.sources.tables import PURCHASE_TABLES, stream_tables
from tieout.streaming.runner import upsert_aggregate, run_batches

__all__ = [
    "stream_daily_intake",
    "stream_purchase_exceptions",
    "stream_supplier_totals",
]

# A tax period is reconciled the following month, so rows loaded this many months on are late.
LATE_AFTER_MONTHS = 2


def stream_supplier_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
    interval: str | None = None,
) -> DataFrame:
    """Upsert each supplier-month's totals and match status into ``live_supplier_totals``."""
    sum_exprs = [
        total_where(side_filter, amount).alias(
            f"{amount.removesuffix('_value')}_{side}"
        )
        for amount in ("taxable_value", "tax")
        for side, side_filter in SIDES.items()
    ]
    is_match = within_tolerance(
        rules.tolerance,
        expr("taxable_local - taxable_gov"),
        expr("tax_local - tax_gov"),
    )
    totals_df = (
        drop_null_gstins(_build_ledger_stream(spark, data_dir, rules))
        .groupBy(*rules.supplier_key)
        .agg(*sum_exprs, F.max("loaded_at").alias("last_loaded_at"))
    )
    match_status_df = totals_df.select(
        *totals_df.columns[:-1], to_yes_no(is_match).alias("is_same"), "last_loaded_at"
    )
    result_table = JobOutput(spark, out_dir).table(
        "live_supplier_totals", rules.supplier_key
    )
    return upsert_aggregate(match_status_df, result_table, interval)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
    interval: str | None = None,
) -> DataFrame:
    """Upsert total and late-arriving row counts per source and UTC day into ``daily_intake``."""
    daily_df = (
        _build_ledger_stream(spark, data_dir, rules)
        .withColumn("load_day", to_utc_timestamp_ntz("loaded_at").cast("date"))
        .groupBy("source", "load_day")
        .agg(
            count("*").alias("row_count"),
            expr(
                f"count_if(load_day >= add_months(tax_period, {LATE_AFTER_MONTHS})) late_rows"
            ),
            total("taxable_value").alias("taxable_value"),
            F.min("tax_period").alias("oldest_period"),
        )
    )
    result_table = JobOutput(spark, out_dir).table(
        "daily_intake", ["source", "load_day"]
    )
    return upsert_aggregate(daily_df, result_table, interval)


def stream_purchase_exceptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
    interval: str | None = None,
) -> DataFrame:
    """Keep in ``live_purchase_exceptions`` what the purchase check gives for the rows seen so far.

    One new row can raise or withdraw exceptions for all earlier rows of its supplier-month, so
    those are checked again, and no others. The rows seen are kept in a table and not in streaming
    state, where one large supplier would have to fit into a single task.
    """
    output = JobOutput(spark, out_dir)
    ingested_table = output.table(
        "live_purchase_rows", partition_by=scope_partition_columns(rules.scope)
    )
    result_table = output.table("live_purchase_exceptions", rules.supplier_key)

    def recompute_exceptions(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = ingested_table.append(batch_df, batch_id).select(
            *rules.supplier_key
        )
        ledger_df = (
            ingested_table.read_matching(affected_keys_df)
            if result_table.exists()
            else ingested_table.read()
        )
        result_table.replace(
            purchase_exceptions(ledger_df, rules), keys=affected_keys_df
        )

    stream_df = drop_null_gstins(_build_ledger_stream(spark, data_dir, rules)).drop(
        "trade_name", "loaded_at"
    )
    return run_batches(stream_df, result_table, recompute_exceptions, interval)


def _build_ledger_stream(
    spark: SparkSession, data_dir: str, rules: PurchaseRules
) -> DataFrame:
    source_dfs = stream_tables(spark, data_dir, *PURCHASE_TABLES)
    return purchase_ledger(*source_dfs, rules, keep=["loaded_at"])
