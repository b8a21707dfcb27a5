"""Sharding: stability under growth, weights, gapless slots."""

from pyspark.sql import functions as F

from tradewind.llm import sharding


def test_growth_moves_rows_only_into_the_new_shard(spark):
    df = spark.range(20000).select(
        "id",
        sharding.rendezvous_shard(["id"], [1.0] * 7).alias("old"),
        sharding.rendezvous_shard(["id"], [1.0] * 8).alias("new"),
    )
    assert df.where("new != old and new != 7").count() == 0
    moved = df.where("new != old").count()
    assert 0.105 < moved / 20000 < 0.145


def test_weights_set_the_shares(spark):
    rows = spark.range(30000).groupBy(sharding.rendezvous_shard(["id"], [1.0, 0.0, 3.0]).alias("s")).count()
    share = {r["s"]: r["count"] / 30000 for r in rows.collect()}
    assert set(share) == {0, 2} and abs(share[2] - 0.75) < 0.015


def test_slots_are_gapless_with_odd_rows(spark):
    rows = [(None, "a"), (None, "a"), (1, ""), (1, None), (2, "x" * 100000)]
    df = spark.createDataFrame(rows, "k bigint, text string").withColumn("slot", F.lit("taken"))
    got = sharding.assign_shards(df, ["k"], [1.0, 1.0])
    assert got.count() == 5
    for _, slots in {r["shard"]: r["s"] for r in got.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()}.items():
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(df.limit(0), ["k"], [1.0]).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    df = spark.range(100)
    sharding.write_shards(df, ["id"], [1.0, 2.0], str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out")).select("id").distinct().count() == 100
