"""Reorder propensity: score each past customer's chance of a delivered order in the 30 days
before as_of from history before that window.

Features are recency, frequency and monetary facts of delivered carts, recent-activity counts,
undelivered carts and ratings, all from rows dated before the cutoff. A logistic regression
(Spark ML, trained where the data lives) maps them to a probability.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from larder.functions.time import to_epoch
from larder.plans import orders as O
from larder.session import resolve_as_of
from larder.sources.tables import Tables

WINDOW_DAYS = 30
DAY = 86400.0
FEATURES = ["recency_days", "log_orders", "tenure_days", "log_gmv", "orders_30d", "orders_90d", "other_carts",
            "avg_rating", "rated", "mean_gap_days"]


def propensity_frame(t: Tables, as_of=None) -> DataFrame:
    """Population (user_id), features and label."""
    as_of = resolve_as_of(t.spark, as_of)
    cutoff = to_epoch(as_of - timedelta(days=WINDOW_DAYS))
    end = to_epoch(as_of)
    kept = O._amounts(O.kept_carts(t, cart_cols=O.AMOUNT_CART_COLS + ["date_delivered", "last_update"]))
    delivered = kept.where((F.col("status") == "delivered") & F.col("date_delivered").isNotNull())
    hist = delivered.where(F.col("date_delivered") < cutoff)
    n = F.count(F.lit(1))
    feats = hist.groupBy("user_id").agg(
        ((F.lit(cutoff) - F.max("date_delivered")) / DAY).alias("recency_days"),
        F.log1p(n).alias("log_orders"),
        ((F.lit(cutoff) - F.min("date_delivered")) / DAY).alias("tenure_days"),
        F.log1p(F.greatest(F.sum("gmv_p").cast("double"), F.lit(0.0))).alias("log_gmv"),
        F.count_if(F.col("date_delivered") >= cutoff - 30 * 86400).cast("double").alias("orders_30d"),
        F.count_if(F.col("date_delivered") >= cutoff - 90 * 86400).cast("double").alias("orders_90d"),
        (((F.max("date_delivered") - F.min("date_delivered")) / DAY) / F.greatest(n - 1, F.lit(1))).alias("mean_gap_days"))
    other = kept.where((F.col("status") != "delivered") & (F.col("last_update") < cutoff)) \
        .groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("other_carts"))
    bills = O.rated_bills(t).where(F.col("date") < cutoff).groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).cast("double").alias("rated"))
    label = delivered.where((F.col("date_delivered") >= cutoff) & (F.col("date_delivered") <= end)) \
        .select("user_id").distinct().withColumn("label", F.lit(1.0))
    df = feats.join(other, "user_id", "left").join(bills, "user_id", "left").join(label, "user_id", "left")
    return df.fillna({"other_carts": 0.0, "avg_rating": 0.0, "rated": 0.0, "label": 0.0})


def reorder_propensity(spark, root: str, as_of=None) -> DataFrame:
    """(user_id, score in [0, 1]) for every user with a delivered order before the window. Where all or
    none of them ordered again there is nothing to learn, and that share is everybody's score."""
    t = Tables(spark, root)
    df = propensity_frame(t, as_of).persist()
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(df)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    seen = df.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        return df.select("user_id", F.lit(seen[0]).cast("double").alias("score"))
    model = lr.fit(scaled)
    scored = model.transform(scaled)
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))
