import os
import tempfile

import pytest

from regiolens.plans import jobs


def _copy_tables(spark, src, names):
    dst = tempfile.mkdtemp(prefix="regiolens-tables-")
    for n in names:
        spark.read.parquet(f"{src}/{n}.parquet").write.parquet(f"{dst}/{n}.parquet")
    return dst


def test_context_marts_without_incident_input(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    folder = _copy_tables(spark, src, ["strike_feed", "region_aliases", "region_shapes", "alert_intervals"])
    snapshot, status = jobs.build_context_marts(spark, folder)
    rows = {r.source: r for r in status.collect()}
    assert not rows["incidents"].active and rows["incidents"].rows == 0
    assert rows["alerts"].active and rows["events"].active
    assert spark.read.parquet(f"{snapshot}/incident_daily").count() == 0


def test_context_marts_need_boundaries(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    folder = _copy_tables(spark, src, ["strike_feed", "region_aliases", "alert_intervals"])
    with pytest.raises(Exception):
        jobs.build_context_marts(spark, folder)
