"""Test physical plans: scans, shuffles and data skew across tasks."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from tests.support.compare import collect_sorted_tuples
from tieout import PurchaseRules, SalesRules
from tieout.operators import joins
from tieout.operators.groups import HOT_GROUP_SETTING, salted_lookup, split_hot_groups
from tieout.plans.inputs import read_purchases, read_sales
from tieout.purchases.check import (
    purchase_exceptions,
    compute_supplier_gaps,
    compute_supplier_totals,
)
from tieout.sales import screen
from tieout.sales.check import sales_exceptions
from tieout.scratch import materialize

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def skewed(spark, configure):
    """Return 60,000 rows, half of which share the same key and subkey."""
    configure(NO_BROADCAST_OR_COALESCE_CONF | {HOT_GROUP_SETTING: 2_000})
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, null, id % 999) as key",
        "if(id % 2 = 0, 0, id % 7) as subkey",
    )


@pytest.mark.parametrize(
    "check", [purchase_exceptions, compute_supplier_totals, sales_exceptions]
)
def test_checks_use_one_shuffle_and_no_python_udfs_or_joins(spark, small_dir, check):
    if check is sales_exceptions:
        plan = get_executed_plan(check(read_sales(spark, small_dir, SalesRules())))
    else:
        plan = get_executed_plan(
            check(read_purchases(spark, small_dir, PurchaseRules()))
        )
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


def test_skewed_suppliers_add_no_scan_to_final_plan(spark, small_dir, hot_groups):
    """Skew detection and hot-row materialization run before this plan, for three scans in total."""
    plan = get_executed_plan(
        purchase_exceptions(read_purchases(spark, small_dir, PurchaseRules()))
    )
    assert "Union" in plan and plan.count("purchase_register.parquet") == 1


@pytest.mark.parametrize("most_blocks", [5, 0])
def test_sales_bloom_filter_shuffles_only_hashes(
    spark, small_dir, configure, monkeypatch, most_blocks
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_blocks)
    rules = SalesRules()
    ledger = read_sales(spark, small_dir, rules).where("tax_period < '2022-08-01'")
    slices = screen.plan_month_slices(ledger)
    bloom_filters = materialize(
        screen.build_bloom_filters(ledger.where("not is_local"), slices, rules)
    )
    unmatched_df = screen.find_definitely_unmatched(
        ledger.where("is_local"), bloom_filters, slices, rules
    ).select("line_id")
    shuffle_keys = set(
        re.findall(r"Exchange hashpartitioning\((\w+)", get_executed_plan(unmatched_df))
    )
    assert shuffle_keys == (
        set() if most_blocks else {"block"}
    ) and "Sort" not in get_executed_plan(unmatched_df)
    expected_df = sales_exceptions(ledger).where("side = 'local_only'")
    assert collect_sorted_tuples(unmatched_df) == collect_sorted_tuples(
        expected_df, "line_id"
    )


def test_totals_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_executed_plan(
        compute_supplier_gaps(read_purchases(spark, small_dir, PurchaseRules()))
    )
    assert plan.count("PushedFilters: [IsNotNull(gstin)]") == 3
    assert not re.search("invoice_date|invoice_no|particulars|trade_name", plan)


def test_hot_group_totals_avoid_partition_skew(skewed):
    groups = split_hot_groups(skewed, ["key"]).with_totals(["key"], size=count("*"))
    result_df = groups.with_totals(["key", "subkey"], subsize=count("*")).rows()
    assert largest_task_share(result_df) < 0.1
    assert result_df.where("size = 30000 and subsize = 30000").count() == 30_000


def test_salted_lookup_spreads_hot_key_across_partitions(skewed):
    joined_df = salted_lookup(skewed, skewed.groupBy("key").count(), ["key"], "id")
    assert largest_task_share(joined_df) < 0.3
    assert joined_df.count() == 60_000


def test_aqe_skew_join_splits_unsalted_lookup(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    assert (
        largest_task_share(joins.lookup(skewed, skewed.groupBy("key").count(), ["key"]))
        < 0.2
    )


def test_broadcasts_only_small_tables(skewed, monkeypatch):
    def is_broadcast() -> bool:
        lookup_df = joins.broadcast_if_small(skewed.groupBy("key").count())
        return "Broadcast" in get_executed_plan(
            joins.lookup(skewed, lookup_df, ["key"])
        )

    assert is_broadcast()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 500)
    assert not is_broadcast()
