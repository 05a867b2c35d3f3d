"""Plan checks: jobs stay in the JVM, never form a Cartesian product, and push filters to scans."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larder.plans import  exports, orders


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_carts_filter_reaches_the_scan(spark, sf001):
    p = plan_of(exports.export_carts_incremental(spark, sf001))
    cart_scans = [line for line in p.split("\n") if "FileScan parquet" in line and "cart.parquet" in line
                  and "last_update" in line]
    assert any("GreaterThanOrEqual(last_update" in line for line in cart_scans)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from oracle import rows_of
    before = sorted(rows_of(exports.export_users_all(spark, sf001)), key=repr)
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(rows_of(exports.export_users_all(spark, sf001)), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert before == after


def test_carts_are_ranked_without_the_texts_of_their_items(spark, sf001):
    """Tasks that sort carts by user would have to hold the names and pictures of eight items per cart."""
    plan = orders.latest_cart_per_user(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS total_products" in plan and "name_1" not in plan and "picture_1" not in plan


def test_items_of_carts_are_not_sorted_to_be_joined(spark, sf001):
    """Items are by far the largest side, and a merge join sorts them in as few tasks as there are cores."""
    plan = orders.abandoned_cart_items(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_incremental_abandoned_carts_are_the_latest_of_all(spark, sf001):
    since = datetime(2024, 1, 30, 12, tzinfo=timezone.utc).timestamp()
    every = exports.export_abandoned(spark, sf001).where(F.unix_seconds("last_update") >= int(since)).collect()
    assert every and sorted(exports.export_abandoned(spark, sf001, mode="incremental").collect(), key=lambda r: r.user_id) == sorted(every, key=lambda r: r.user_id)
