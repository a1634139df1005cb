import datetime as dt
import os
import random

from pyspark.sql import functions as F

from regiolens.functions.parsing import parse_instant
from regiolens.operators.coverage_history import coverage_history
from regiolens.plans.monthly_marts import SOURCES, MonthlyStore, update_marts
from regiolens.plans.workspace import Workspace
from regiolens.session import work_dir


def test_updates_equal_whole_marts_and_touch_changed_months_only(spark, data_dir):
    folder, root = os.path.join(data_dir, "sf0.001"), work_dir(spark, "test-marts")
    ws = Workspace(spark, folder)
    late = {name: ws.table(name).where(F.to_date(parse_instant(F.col(start))).isin([dt.date(2024, 2, 3), dt.date(2024, 5, 6)]))
            for name, (start, _) in SOURCES.items()}
    early = {name: ws.table(name).exceptAll(late[name]) for name in SOURCES}
    assert update_marts(Workspace(spark, folder, tables=early), early, root).where("not rewritten").isEmpty()
    store = MonthlyStore(spark, root)
    before = {(r.mart, r.month): r.path for r in store.months().collect()}
    report = {(r.mart, r.month): r for r in update_marts(ws, late, root).collect()}
    after = {(r.mart, r.month): r.path for r in store.months().collect()}
    assert {m for m, r in report.items() if r.rewritten} == {m for m in after if after[m] != before.get(m)}
    assert {m.month for _, m in after if after[_, m] != before.get((_, m))} == {2, 5}
    assert all(r.changed_days == 1 for r in report.values() if r.rewritten)
    for mart in ("daily_totals", "resolution_daily", "region_daily", "incident_daily", "interval_daily"):
        whole = getattr(ws, mart)
        whole = whole.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in whole.dtypes])
        stored = store.read(mart, getattr(ws, mart)).select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in whole.dtypes])
        assert whole.exceptAll(stored).isEmpty() and stored.exceptAll(whole).isEmpty()
    assert update_marts(ws, late, root).where("rewritten or changed_days > 0").isEmpty()


def test_coverage_history_equals_a_look_back_at_each_run(spark):
    pick, first = random.Random(8), dt.datetime(2024, 1, 1, 3)
    events = [(first + dt.timedelta(hours=pick.randrange(200, 24 * 260)), pick.random() < 0.3) for _ in range(300)]
    events += [(first + dt.timedelta(days=70), True), (first + dt.timedelta(days=70) - dt.timedelta(microseconds=1), False)]
    flagged = spark.createDataFrame(events, "started_at timestamp, linked boolean")
    days = {name: sorted({t.date() for t, _ in events[k::3]}) for k, name in enumerate(("events", "incidents", "alerts"))}
    marts = {name: spark.createDataFrame([(d,) for d in own], "day date") for name, own in days.items()}
    found = coverage_history(flagged, marts, first, first + dt.timedelta(days=300)).orderBy("as_of").collect()
    assert len(found) == 43
    for i, row in enumerate(found):
        at = first + dt.timedelta(days=7 * i)
        past = [e for e in events if e[0] < at]
        assert (row.as_of, row.event_rows) == (at, len(past))
        newest = max((t for t, _ in past), default=None)
        recent = [linked for t, linked in past if t >= newest - dt.timedelta(days=90)]
        links = [t for t, linked in past if linked]
        assert abs(row.coverage - (len(links) / len(past) if past else 0)) < 1e-12
        assert abs(row.recent_coverage - (sum(recent) / len(recent) if recent else 0)) < 1e-12
        assert row.lag_days == ((newest - max(links)).days if links else None)
        for name, own in days.items():
            earlier = [d for d in own if d < at.date()]
            assert row[f"{name}_age_days"] == ((at.date() - earlier[-1]).days if earlier else None)
