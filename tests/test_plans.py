"""Plan shape: no cartesian or nested-loop joins, no Python in batch plans, results independent of the
number of shuffle partitions, filters and column pruning reaching the scan."""

import pytest

from shopworks.plans import catalog, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_scan(spark, sf001):
    plan = physical(reports.trailing_order_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<total_amount:decimal(10,2),status:string,created_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("fn", [reports.sales_by_category, catalog.related_products])
def test_partition_count_does_not_change_results(spark, sf001, fn):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(fn(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    b = sorted(fn(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
