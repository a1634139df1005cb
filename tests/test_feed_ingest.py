from regiolens.operators.feed import duplicate_audit, normalize_feed
from regiolens.session import work_dir
from regiolens.streaming.feed_ingest import TABLES, read_duplicate_audit, read_table, start_feed_ingest
from tests.conftest import alias_frame, feed_frame

# Feed rows invented for the test; the URL is a placeholder.
ROWS = [{"time_start": f"2024-05-{day:02} 04:00", "model": "Shahed", "launched": str(day), "source": "https://posts.example/7",
         "affected_region": region} for day, region in enumerate(["Amber", "Basalt, Kobalt", "Atlantis", None, "amber"], 1)]


def test_successive_runs_equal_one_batch_job(spark):
    root = work_dir(spark, "ingest-test")
    arriving = [[0, 1, 1], [1, 2, 0], [0, 3], [3, 0], [4]]  # copies within a file, in the next one and after a restart
    state_store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")

    def ingest(parts):
        for part in parts:
            feed_frame(spark, [ROWS[i] for i in part]).coalesce(1).write.mode("append").parquet(f"{root}/source")
        start_feed_ingest(spark, f"{root}/source", feed_frame(spark, []).schema, alias_frame(spark), f"{root}/target",
                          f"{root}/checkpoint").awaitTermination()

    ingest(arriving[:2])
    ingest([])
    ingest(arriving[2:])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == state_store

    whole = feed_frame(spark, [ROWS[i] for part in arriving for i in part])
    expected = normalize_feed(whole, alias_frame(spark)).as_dict()
    for name in TABLES:
        found = read_table(spark, f"{root}/target", name)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected[name].collect())), name
    audit = duplicate_audit(whole)
    assert sorted(read_duplicate_audit(spark, f"{root}/target").select(audit.columns).collect()) == sorted(audit.collect())
    # regions are looked up once for all tables
    assert {"_regions", "_unmapped"} <= set(spark.read.parquet(f"{root}/target/parsed").columns)
