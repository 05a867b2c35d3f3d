"""The profile of changed users is the full profile, filtered; and very large accounts are split."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from larder.functions.time import hour_floor, midnight, to_epoch
from larder.operators.skew import frequent_values, split_join
from larder.plans import exports, orders
from larder.session import SAMPLE_AS_OF
from larder.sources.tables import Tables


def filtered_profile(spark, root, mode):
    """Full profile first, then the activity rule on its dates, user by user."""
    t, now = Tables(spark, root), SAMPLE_AS_OF
    span = {"incremental": timedelta(hours=6), "day": timedelta(days=1), "month": timedelta(days=30)}[mode]
    hour = to_epoch(hour_floor(now - span))
    since = hour if mode == "incremental" else to_epoch(midnight(now) - span)
    last = orders.kept_carts(t).groupBy("user_id").agg(F.max("last_update").alias("deal"), F.max("date_delivered").alias("delivery"))
    rows = t.read("app_user").select(F.col("id").alias("user_id"), "date_registered", "last_access") \
        .join(last, "user_id", "left").join(orders.recent_referrers(t), "user_id", "left")
    active = {r.user_id for r in rows.collect()
              if max(r.deal or 0, r.delivery or 0, r.date_registered or 0) >= since or (r.last_access or 0) >= hour
              or (r.date_mgm and (r.date_mgm.toordinal() - 719163) * 86400 >= hour)}
    return [r for r in exports.export_users(spark, root, mode="all").collect() if r.user_id in active]


@pytest.mark.parametrize("mode", ["incremental", "day", "month"])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_changed_profile_equals_filtered_full_profile(spark, request, mode, data):
    root = request.getfixturevalue(data)
    got = exports.export_users(spark, root, mode=mode).collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, filtered_profile(spark, root, mode)))


def test_profile_reads_only_carts_of_changed_users(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    changed = exports.changed_users(t, "incremental", SAMPLE_AS_OF, orders.recent_referrers(t))
    part = exports.tables_of_users(t, changed, str(tmp_path))
    owners = part.read("cart").join(part.read("cash_order").select(F.col("id").alias("cash_order_id"), "user_id"), "cash_order_id")
    ids = {r.user_id for r in changed.collect()}
    assert {r.user_id for r in owners.select("user_id").distinct().collect()} <= ids
    assert 0 < part.read("cart_product").count() < t.read("cart_product").count()


def test_frequent_user_is_dealt_to_several_tasks(spark):
    """A made-up account with 6,000 of 10,000 rows, and rows without an account."""
    rows = spark.range(10_000).select("id", F.when(F.col("id") < 6000, 7).when(F.col("id") < 9990, F.col("id")).alias("user"))
    users = spark.createDataFrame([(7, "a"), (7, "b"), (6001, "c"), (None, "d")], "user bigint, name string")
    frequent = frequent_values(rows, "user", share=0.01, least=10)
    assert frequent == {7: 60}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = split_join(rows, users, "user", frequent, F.col("id"), "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.task for r in got if r.user == 7}) == 4
    plain = rows.join(users, "user", "left").collect()
    assert sorted(repr((r.id, r.user, r.name)) for r in got) == sorted(repr((r.id, r.user, r.name)) for r in plain)


def test_metrics_with_a_split_account_stay_the_same(spark, sf001):
    """The corporate account of the sample, split into many parts, against plain joins."""
    plain, split = Tables(spark, sf001), Tables(spark, sf001)
    split.frequent_users = frequent_values(split.read("cash_order"), "user_id", least=50)
    assert not plain.frequent_users and max(split.frequent_users.values()) > 5
    for metric in (orders.cart_facts, orders.last_order_per_user, orders.days_without_order):
        assert sorted(map(repr, metric(split).collect())) == sorted(map(repr, metric(plain).collect()))
