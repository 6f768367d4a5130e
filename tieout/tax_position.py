"""Net tax position per business and month, computed from sales and purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.functions.money import TOTAL, from_paise, total_where
from tieout.operators.joins import union_all
from tieout.rules import SCOPE
from tieout.sides import SIDES


def compute_tax_position(
    sales_ledger: DataFrame, purchase_ledger: DataFrame
) -> DataFrame:
    """Compute output, input and net tax separately for the books and the portal.

    Output tax is taxable value times rate, rounded once after summing. Rows without a GSTIN are
    included.
    """
    entries = union_all(
        [
            sales_ledger.selectExpr(
                *SCOPE, "is_local", "exact_taxable * tax_rate as paise_due"
            ),
            purchase_ledger.select(*SCOPE, "is_local", "tax"),
        ]
    )
    output_tax = [
        from_paise(f"nvl(sum(if({condition}, paise_due, null)), 0)", TOTAL).alias(
            f"output_{side}"
        )
        for side, condition in SIDES.items()
    ]
    input_tax = [
        total_where(condition, "tax").alias(f"input_{side}")
        for side, condition in SIDES.items()
    ]
    net_tax = {
        f"net_{side}": expr(f"output_{side} - input_{side}").cast(TOTAL)
        for side in SIDES
    }
    return (
        entries.groupBy(*SCOPE)
        .agg(*output_tax, *input_tax)
        .withColumns(net_tax)
        .withColumn("net_gap", expr("net_local - net_gov").cast(TOTAL))
    )
