"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.plans import (
    consolidation,
    ingest,
    learning,
    month_end,
    purchase_analysis,
    purchases,
    sales,
    suppliers,
)
from tieout.streaming import edits as live_edits
from tieout.streaming import purchases as live_purchases
from tieout.streaming import sales as live_sales
from tieout.streaming import uploads as live_uploads

_MODULES = (
    month_end,
    ingest,
    consolidation,
    purchases,
    purchase_analysis,
    sales,
    suppliers,
    learning,
    live_uploads,
    live_purchases,
    live_sales,
    live_edits,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
