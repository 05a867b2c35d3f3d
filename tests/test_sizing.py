"""Large tables are dealt to more tasks as they grow."""

from larder.operators.sizing import dealt, maybe_in


def test_tasks_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = 100 * (cores + 1)
    assert dealt(spark.range(rows), rows, "id", 100).rdd.getNumPartitions() == cores + 1
    assert dealt(spark.range(2 * rows), 2 * rows, "id", 100).rdd.getNumPartitions() == 2 * (cores + 1)


def test_rows_that_may_be_wanted(spark):
    keys = spark.range(40_000).selectExpr("xxhash64(id) AS key", "id")
    wanted = keys.where("id % 100 = 0").select("key")
    kept = {r.id for r in maybe_in(keys, "key", wanted).collect()}
    assert kept >= set(range(0, 40_000, 100)) and len(kept) < 5_000
    assert maybe_in(keys, "key", wanted, 2**15).where("id % 100 = 0").count() == 400
    assert maybe_in(keys, "key", wanted.where("false")).count() == 0
