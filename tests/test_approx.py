"""Approximate and learned results stay within their stated accuracy."""

import math
import os

import pytest
from pyspark.sql import functions as F

from larder.plans import analytics, exports, orders, propensity
from larder.sources.tables import Tables


def test_delivery_quantiles_are_observed_values_near_the_exact_rank(spark, sf001):
    got = {r.city: r for r in analytics.delivery_time_quantiles(spark, sf001).collect()}
    t = Tables(spark, sf001)
    c = analytics._delivered_geo(t).where(F.col("co_finish_datetime").isNotNull()) \
        .withColumn("m", (F.col("date_delivered") - F.col("co_finish_datetime")).cast("double") / 60.0)
    groups = {}
    for r in c.select("city", "m").collect():
        groups.setdefault(r.city, []).append(r.m)
    assert set(got) == set(groups)
    for city, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[city].n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[city].p50), (0.9, got[city].p90), (0.99, got[city].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol


def test_reorder_propensity_ranks_reorders_first(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = propensity.reorder_propensity(spark, root)
    labels = propensity.propensity_frame(Tables(spark, root)).select("user_id", "label")
    j = scores.join(labels, "user_id")
    assert j.count() >= 1000
    assert j.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(j)
    assert auc >= 0.65


def test_bundle_rejects_unknown_mode(spark, sf001):
    with pytest.raises(ValueError):
        exports.export_bundle(spark, sf001, mode="weekly")


def test_bundle_writes_three_files(spark, sf001, tmp_path):
    out = exports.export_bundle(spark, sf001, mode="incremental", out_dir=str(tmp_path))
    counts = dict((r.file, r.row_count) for r in out.collect())
    assert set(counts) == {"carts", "abandoned", "users"}
    assert counts["carts"] == exports.export_carts_incremental(spark, sf001).count()
    for name in counts:
        assert len([f for f in os.listdir(tmp_path / name) if f.endswith(".csv")]) == 1


def test_incremental_modes_are_subsets_of_all(spark, sf001):
    full = {r.user_id for r in exports.export_users_all(spark, sf001).select("user_id").collect()}
    for fn in (exports.export_users_incremental, exports.export_users_day, exports.export_users_month):
        assert {r.user_id for r in fn(spark, sf001).select("user_id").collect()} <= full
    inc = {r.user_id for r in exports.export_users_incremental(spark, sf001).select("user_id").collect()}
    assert inc == {r.user_id for r in exports.users_changed_since(spark, sf001).collect()}


def test_open_conversations_by_mailbox_adds_up(spark, sf001):
    from larder.plans import helpdesk
    per = helpdesk.open_conversations_by_mailbox(spark, sf001).collect()
    table = helpdesk.load_conversations(spark, sf001)
    assert sum(r.conversations for r in per) == table.count()
    assert sum(r.open_conversations for r in per) == table.where(F.col("status").isin("active", "pending")).count()
