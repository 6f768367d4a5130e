"""Configuration for the purchase and sales checks."""

import json
from dataclasses import asdict, dataclass
from decimal import Decimal

# Rows are only ever compared within one scope: one business and one month.
SCOPE = ("business_id", "tax_period")

# Spark datetime patterns, tried in order. Purchase dates are day first. An ambiguous sales date is
# parsed month first, so swap the last two patterns for registers that use day-first dates.
PURCHASE_DATE_FORMATS = ("d/M/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
SALES_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "d-MMM-yyyy",
    "d-MMM-yy",
    "M/d/yyyy",
    "d/M/yyyy",
)

# Maximum difference, in rupees, at which two totals still match.
TOLERANCE = 10


@dataclass(frozen=True)
class PurchaseRules:
    """Matching rules for the purchase check.

    Attributes:
        tolerance: maximum difference between a supplier's totals, in rupees, inclusive.
        rounding_step: rows match if their taxable values round to the same multiple of this.
        credit_label: the exact ``doc_type`` of the portal notes whose amounts are negated.
        scope: the columns that partition the comparison; if empty, all rows are compared together.
    """

    tolerance: Decimal | int = TOLERANCE
    rounding_step: int = 10
    credit_label: str = "Credit Note"
    scope: tuple[str, ...] = SCOPE

    def __post_init__(self) -> None:
        if self.tolerance < 0:
            raise ValueError(f"tolerance must not be negative, got {self.tolerance}")
        if self.rounding_step < 1:
            raise ValueError(
                f"rounding_step must be 1 or more, got {self.rounding_step}"
            )

    @property
    def supplier_key(self) -> list[str]:
        """The key columns that identify a supplier-month."""
        return [*self.scope, "gstin"]

    @property
    def bucket_key(self) -> list[str]:
        """The key columns on which purchase rows are matched."""
        return [*self.supplier_key, "bucket"]

    @property
    def tolerance_paise(self) -> int:
        """The tolerance in paise (hundredths of a rupee)."""
        return int(self.tolerance * 100)


@dataclass(frozen=True)
class SalesRules:
    """Matching rules for the sales check.

    Attributes:
        date_formats: Spark datetime patterns; the first that parses to a valid date is used.
        scope: the columns that partition the comparison; if empty, all rows are compared together.
    """

    date_formats: tuple[str, ...] = SALES_DATE_FORMATS
    scope: tuple[str, ...] = SCOPE

    def __post_init__(self) -> None:
        if not self.date_formats:
            raise ValueError("date_formats must name at least one pattern")


def to_canonical_string(rules: PurchaseRules | SalesRules) -> str:
    """Serialize rules to JSON, normalizing the tolerance so equal rules give the same string."""
    settings = asdict(rules)
    if "tolerance" in settings:
        settings["tolerance"] = f"{Decimal(settings['tolerance']).normalize():f}"
    return json.dumps(settings)
