"""Jobs that analyze suppliers and trading partners across all businesses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators.joins import semi_join
from tieout.plans.inputs import read_portal_purchases, read_purchases
from tieout.plans.months import plan_resume
from tieout.purchases.ledger import ROW_ID
from tieout.rules import PurchaseRules
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sources.tables import SALES_TABLES, read_table, read_tables
from tieout.suppliers import conduct, identity, names, network

__all__ = [
    "counterparty_cross_check",
    "gstin_validation",
    "similar_supplier_names",
    "supplier_identity_clusters",
    "supplier_name_history",
    "supplier_names",
    "supplier_scorecard",
    "unfiled_return_exposure",
]


def supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a supplier directory with the latest portal name for each GSTIN."""
    return names.build_supplier_directory(read_portal_purchases(spark, data_dir))


def supplier_name_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    after: date | None = None,
) -> DataFrame:
    """Update ``name_history``, an SCD Type 2 table of suppliers' portal names, and return it whole.

    A run merges every month from the first with new, late or changed rows onward, and always
    includes the months later than ``after``. Records of superseded names are end-dated.
    """
    table = JobOutput(spark, out_dir).table("name_history", ["gstin"])
    portal = read_portal_purchases(spark, data_dir)
    plan = plan_resume(
        table, portal.select(*ROW_ID, "tax_period", "gstin", "trade_name"), after
    )
    after = plan.after
    pending_rows = portal.where(col("tax_period") > after) if after else portal
    monthly_names = materialize(names.get_monthly_names(pending_rows))
    affected_gstins = None
    if after:
        history = table.read()
        is_retained = col("valid_from") <= after
        affected_gstins = monthly_names.select("gstin").union(
            history.where(~is_retained).select("gstin")
        )
        retained_history = semi_join(history.where(is_retained), affected_gstins)
        monthly_names = monthly_names.union(
            retained_history.select(*monthly_names.columns)
        )
    table.replace(
        names.build_name_history(monthly_names),
        keys=affected_gstins,
        months=plan.months,
    )
    return table.read()


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similar portal name for each supplier name that appears only in the books."""
    register = read_table(spark, data_dir, "purchase_register")
    return names.suggest_portal_names(register, read_portal_purchases(spark, data_dir))


def gstin_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and checksum of every GSTIN in the purchase and sales registers."""
    table_names = ("purchase_register", "sales_register")
    return identity.validate_gstins(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster GSTINs that likely belong to one supplier: typos, extra registrations, successors."""
    register = read_table(spark, data_dir, "purchase_register")
    return identity.build_identity_clusters(
        register, read_portal_purchases(spark, data_dir)
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Score every supplier on failure rate, rate of absence from the portal and filing delay."""
    invoices = read_table(spark, data_dir, "portal_invoices")
    return conduct.build_scorecard(
        read_purchases(spark, data_dir, rules), invoices, rules
    )


def counterparty_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller and buyer books directly, without the portal, when both are in the dataset."""
    tables = read_tables(
        spark, data_dir, "businesses", "sales_register", "purchase_register"
    )
    return network.compute_counterparty_totals(*tables)


def unfiled_return_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and indirect buyers of each business with an unfiled monthly return."""
    tables = read_tables(
        spark, data_dir, "businesses", "purchase_register", *SALES_TABLES
    )
    return network.unfiled_return_exposure(*tables)
