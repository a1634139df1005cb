import numpy as np
from pyspark.sql import functions as F

from regiolens.llm.sharding import jump, write_shards
from regiolens.session import work_dir


def _one_by_one(key, shards):
    """The shard of one key, adding shards one at a time: a new shard takes a key with probability 1 / shards."""
    shard, ahead = -1, 0
    while ahead < shards:
        shard, key = ahead, (key * 2862933555777941757 + 1) % (1 << 64)
        ahead = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_moves_keys_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 20_000, np.uint64)
    assert jump(keys[:500], 24).tolist() == [_one_by_one(int(k), 24) for k in keys[:500]]
    for shards in (1, 2, 24):
        now, then = jump(keys, shards), jump(keys, shards + 1)
        moved = now != then
        assert (then[moved] == shards).all()
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(now, minlength=shards).min() > 0.8 * len(keys) / shards


def test_shards_hold_every_row_once_with_gapless_slots(spark, documents):
    rows = [(i, f"text {i % 7}" * (i % 50)) for i in range(30_000)] + [(5, None), (5, ""), (None, "a"), (None, None), (7, "b"), (7, "b")]
    table = documents(rows).withColumn("slot", F.lit("own"))
    placed = write_shards(table, 3, work_dir(spark, "test-shards"))
    assert placed.select("document.*").exceptAll(table).count() == table.exceptAll(placed.select("document.*")).count() == 0
    for r in placed.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.min("slot").alias("low"),
                                         F.max("slot").alias("high")).collect():
        assert (r.low, r.high, r.slots) == (0, r.n - 1, r.n)
    assert placed.groupBy("document.doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    again = write_shards(table.repartition(5), 3, work_dir(spark, "test-shards"))
    columns = ["shard", "slot", "document.doc_id", "document.text"]
    assert placed.select(*columns).exceptAll(again.select(*columns)).count() == 0
    assert write_shards(table.limit(0), 3, work_dir(spark, "test-shards")).count() == 0
