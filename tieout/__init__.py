"""Reconcile businesses' purchase and sales ledgers with the tax portal's records, on Spark."""

import sys

from pyspark import cloudpickle

from tieout.rules import SCOPE, PurchaseRules, SalesRules

__all__ = ["SCOPE", "PurchaseRules", "SalesRules"]

# Pickle task-side helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
