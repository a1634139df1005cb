"""Named jobs.  Each takes ``(spark, folder)``, where ``folder`` holds the
input tables as ``<name>.parquet``, and returns the result DataFrame.

Jobs only compose operators; the semantics live in ``regiolens.operators``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.operators import alert_spans, context, evidence, features, learning, periods, quality, regions, rollups, verified
from regiolens.operators import feed as feed_ops
from regiolens.operators.coverage_history import coverage_history as coverage_history_of
from regiolens.operators.overview import period_overview
from regiolens.plans import learning_run, publishing
from regiolens.plans.workspace import Workspace
from regiolens.session import work_dir
from regiolens.sources import sinks
from regiolens.sources.geojson import polygon_summary
from regiolens.sources.geojson import region_polygons as region_polygons_of

# Reporting instant used by the readiness score and published snapshots.
REPORT_AS_OF = "2025-01-10 00:00:00"
FIRST_RUN, LAST_RUN = datetime(2023, 1, 9, 3), datetime(2025, 1, 6, 3)
OVERVIEW_PERIODS = ((date(2024, 5, 1), date(2024, 8, 15)), (date(2024, 10, 1), date(2024, 11, 30)))


def _ws(spark: SparkSession, folder: str) -> Workspace:
    """Workspace for jobs that combine several intermediates (materialized once)."""
    return Workspace(spark, folder)


def _lazy(spark: SparkSession, folder: str) -> Workspace:
    """Workspace for single-pass jobs: one plan, nothing written."""
    return Workspace(spark, folder, materialize=False)


# -- raw feed: fingerprints, rules, tokens ----------------------------------------
def record_fingerprint(spark, folder):
    return feed_ops.fingerprints(_lazy(spark, folder).table("strike_feed"))


def feed_duplicate_audit(spark, folder):
    return feed_ops.duplicate_audit(_lazy(spark, folder).table("strike_feed"))


def category_rules(spark, folder):
    return feed_ops.category_rules(_lazy(spark, folder).table("strike_feed"))


def region_token_lists(spark, folder):
    return feed_ops.token_lists(_lazy(spark, folder).table("strike_feed"), "affected_region")


def alias_resolution(spark, folder):
    ws = _lazy(spark, folder)
    return feed_ops.alias_resolution(ws.table("strike_feed"), ws.table("alert_intervals"), ws.aliases)


# -- normalized feed ------------------------------------------------------------
def feed_normalize(spark, folder, output_root: str | None = None):
    """Publish the events and their five companion tables as one snapshot; returns the written events.

    A feed that fails its checks publishes nothing, so readers keep the previous snapshot.
    """
    ws = _ws(spark, folder)
    snapshot = publishing.publish_feed(ws, output_root or work_dir(ws.spark, "normalized-feed"))
    return sinks.read_snapshot_table(ws.spark, snapshot, "events")


def feed_region_links(spark, folder):
    return _lazy(spark, folder).feed.links


def feed_unmapped_tokens(spark, folder):
    return _lazy(spark, folder).feed.unmapped


def feed_measures(spark, folder):
    return feed_ops.measures(_lazy(spark, folder).parsed)


def feed_provenance(spark, folder):
    return feed_ops.provenance(_lazy(spark, folder).parsed)


def possible_duplicates(spark, folder):
    from regiolens.operators.dedup import possible_duplicates as flag
    ws = _lazy(spark, folder)
    return flag(ws.feed.events, ws.aliases)


def calendar_features(spark, folder):
    return features.calendar_features(_lazy(spark, folder).feed.events)


def trailing_event_counts(spark, folder):
    return features.trailing_event_counts(_ws(spark, folder).feed.events)


# -- rollups ----------------------------------------------------------------------
def daily_totals(spark, folder):
    return _ws(spark, folder).daily_totals


def resolution_daily(spark, folder):
    return _ws(spark, folder).resolution_daily


def pair_coverage(spark, folder):
    f = _ws(spark, folder).feed
    return rollups.pair_coverage(f.facts)


def region_daily(spark, folder):
    return _ws(spark, folder).region_daily


def region_summary(spark, folder):
    f = _ws(spark, folder).feed
    return rollups.region_summary(f.linked)


def category_summary(spark, folder):
    return rollups.category_summary(_lazy(spark, folder).feed.events)


def resolution_rates(spark, folder):
    return rollups.resolution_rates(_lazy(spark, folder).resolution_daily)


def category_mix(spark, folder):
    f = _ws(spark, folder).feed
    return rollups.category_mix(f.facts, f.linked)


def period_region_mix(spark, folder, first_day: str = "2024-03-01", last_day: str = "2024-06-30",
                      region: str | None = None):
    """Category mix and resolution rates of a chosen period, for one region or all."""
    f = _ws(spark, folder).feed
    return rollups.period_region_mix(f.facts, f.linked, first_day, last_day, region)


# -- context sources ----------------------------------------------------------------
def region_polygons(spark, folder):
    return polygon_summary(_lazy(spark, folder).polygons)


def aerial_incidents(spark, folder):
    return _lazy(spark, folder).aerial


def point_in_region(spark, folder):
    return _lazy(spark, folder).located.select(*context.INCIDENT_KEY, "region")


def incident_daily(spark, folder):
    return _lazy(spark, folder).incident_daily


def interval_daily(spark, folder):
    return _lazy(spark, folder).interval_daily


def source_coverage(spark, folder):
    return _ws(spark, folder).coverage


# -- periods --------------------------------------------------------------------------
def period_slice(spark, folder):
    ws = _ws(spark, folder)
    return periods.period_slice(ws.spark, ws.daily_totals, ws.incident_daily, ws.interval_daily)


def period_kpis(spark, folder):
    ws = _ws(spark, folder)
    return periods.period_kpis(ws.daily_totals, ws.region_daily, ws.incident_daily, ws.interval_daily)


def period_comparison(spark, folder):
    ws = _ws(spark, folder)
    return periods.period_comparison(ws.daily_totals, ws.region_daily, ws.incident_daily,
                                     ws.interval_daily)


def adaptive_resample(spark, folder):
    return periods.adaptive_resample(_ws(spark, folder).daily_totals)


def activity_calendar(spark, folder):
    ws = _ws(spark, folder)
    return periods.activity_calendar(ws.daily_totals, [ws.daily_totals, ws.incident_daily,
                                                       ws.interval_daily], ws.interval_daily)


# -- regions ---------------------------------------------------------------------------
def region_universe(spark, folder):
    return _ws(spark, folder).universe


def source_consensus(spark, folder):
    return _ws(spark, folder).consensus


def region_comparison(spark, folder):
    ws = _ws(spark, folder)
    return regions.region_comparison(ws.consensus, ws.region_daily, ws.interval_daily)


def recency_weighted_index(spark, folder):
    return _ws(spark, folder).index


def region_leaderboard(spark, folder):
    ws = _ws(spark, folder)
    return regions.region_leaderboard(ws.index, ws.consensus)


def region_day_context(spark, folder):
    ws = _ws(spark, folder)
    return regions.region_day_context(ws.region_daily, ws.incident_daily, ws.interval_daily,
                                      ws.coverage)


# -- quality ----------------------------------------------------------------------------
def validate_events(spark, folder):
    return quality.validate_events(_lazy(spark, folder).feed.events)


def integrity_checks(spark, folder):
    f = _ws(spark, folder).feed
    return quality.integrity_checks(f.events, f.links, f.measures)


def label_coverage(spark, folder):
    f = _ws(spark, folder).feed
    return quality.label_coverage(f.flagged, f.links)


def quality_report(spark, folder, output_root: str | None = None):
    """Write the report as one snapshot and return the written row, whatever its gate says."""
    ws = _ws(spark, folder)
    return publishing.publish_report(ws, output_root or work_dir(ws.spark, "quality-reports"))


def run_quality_gate(spark, folder, output_root: str | None = None):
    """Write the report, then fail when it has blocking errors; the report stays for review."""
    report = quality_report(spark, folder, output_root)
    quality.assert_gate(report)
    return report


def quality_by_source(spark, folder):
    f = _ws(spark, folder).feed
    return quality.quality_by_source(f.flagged, f.links, f.measures, f.unmapped, f.duplicates,
                                     f.provenance)


def serving_readiness(spark, folder):
    return quality.serving_readiness(_ws(spark, folder).report)


def readiness_score(spark, folder, as_of: str = REPORT_AS_OF):
    ws = _ws(spark, folder)
    return publishing.score(ws, learning_run.learning_report(ws), as_of)


def quality_advice(spark, folder, as_of: str = REPORT_AS_OF):
    ws = _ws(spark, folder)
    rep = ws.report
    learn = learning_run.learning_report(ws)
    age = publishing.score(ws, learn, as_of).select(F.max("age_days")).scalar()
    return quality.quality_advice(rep, learn, quality.serving_readiness(rep), age)


def certificate_audit(spark, folder):
    return quality.certificate_defects(_lazy(spark, folder).certificates)


def parse_failures(spark, folder):
    ws = _lazy(spark, folder)
    return quality.parse_failures(ws.table("strike_feed"), ws.table("alert_intervals"),
                                  ws.table("incident_points"))


def unmapped_token_counts(spark, folder):
    f = _ws(spark, folder).feed
    return quality.unmapped_token_counts(f.unmapped, f.events)


# -- panel and features --------------------------------------------------------------------
def dense_panel(spark, folder):
    return _ws(spark, folder).panel


def certified_labels(spark, folder):
    ws = _ws(spark, folder)
    return features.certified_labels(ws.panel, ws.certificates)


def lagged_daily_counts(spark, folder):
    return features.lagged_daily_counts(_ws(spark, folder).panel)


def days_since_last_event(spark, folder):
    return features.days_since_last_event(_ws(spark, folder).panel)


def training_panel(spark, folder):
    return _ws(spark, folder).training_panel


def chronological_split(spark, folder):
    return learning.chronological_split(_ws(spark, folder).training_panel).select(
        "region", "day", "part")


def training_gate(spark, folder):
    return learning.training_gate(_ws(spark, folder).training_panel)


def feature_encoding(spark, folder):
    ws = _ws(spark, folder)
    split = ws.keep(learning.chronological_split(ws.training_panel), "split")
    return learning.feature_encoding(split).select("region", "day", "part", "features")


def classifier_metrics(spark, folder):
    return learning.classifier_metrics(learning_run.logistic_scores(spark, folder))


def prevalence_baseline(spark, folder):
    ws = _ws(spark, folder)
    split = ws.keep(learning.chronological_split(ws.training_panel), "split")
    return learning.classifier_metrics(learning.prevalence_scores(split))


# -- curated cards -----------------------------------------------------------------------------
def verified_feed(spark, folder):
    return verified.verified_feed(_lazy(spark, folder).table("verified_cards"))


def verified_feed_summary(spark, folder):
    return verified.verified_feed_summary(verified.verified_feed(
        _lazy(spark, folder).table("verified_cards")))


def latest_per_region(spark, folder):
    return verified.latest_per_region(verified.verified_feed(
        _lazy(spark, folder).table("verified_cards")))


def explode_media(spark, folder):
    return verified.explode_media(_lazy(spark, folder).table("verified_cards"))


def feed_audit(spark, folder):
    return verified.feed_audit(_lazy(spark, folder).table("verified_cards"))




# -- published outputs -------------------------------------------------------------------------
def _optional_table(ws: Workspace, name: str, schema: str) -> DataFrame:
    """A raw input that may be absent: absent gives an empty table with the same columns."""
    from pyspark.sql.utils import AnalysisException
    try:
        return ws.table(name)
    except AnalysisException:
        return ws.spark.createDataFrame([], schema)


INCIDENT_SCHEMA = ("incident_id bigint, src_file string, datetime string, lon double, lat double, "
                   "place_name string, event_type string, headline string")
ALERT_SCHEMA = "alert_id bigint, region string, started_at string, finished_at string"
ALERT_REQUIRED = ("region", "started_at", "finished_at")


def build_context_marts(spark, folder, output_root: str | None = None) -> tuple[str, DataFrame]:
    """Write incident_daily, interval_daily and the source status as one snapshot.

    Absent or empty incident or alert inputs give empty marts and an inactive
    source; absent boundaries fail.
    """
    from regiolens.sources.tables import require_columns

    ws = _ws(spark, folder)
    shapes = ws.table("region_shapes")
    incidents = _optional_table(ws, "incident_points", INCIDENT_SCHEMA)
    alerts = require_columns(_optional_table(ws, "alert_intervals", ALERT_SCHEMA), ALERT_REQUIRED,
                             "alert intervals")
    if "alert_id" not in alerts.columns:
        alerts = alerts.withColumn("alert_id", F.monotonically_increasing_id())
    polygons = ws.keep(region_polygons_of(shapes), "polygons")
    located = context.incident_regions(context.aerial_incidents(incidents), polygons)
    inc = ws.keep(context.incident_daily(located), "incident-daily")
    alr = ws.keep(context.interval_daily(context.alert_rows(alerts, ws.aliases)), "interval-daily")
    status = periods.source_coverage(ws.daily_totals, inc, alr)
    root = output_root or work_dir(ws.spark, "context-marts")
    snapshot = sinks.publish({"incident_daily": inc, "interval_daily": alr, "source_status": status},
                             status.agg(F.count(F.lit(1)).alias("sources")), root)
    return snapshot, sinks.read_snapshot_table(ws.spark, snapshot, "source_status")


def context_marts(spark, folder):
    return build_context_marts(spark, folder)[1]


def snapshot_publish(spark, folder, generated_at: str = REPORT_AS_OF, output_root: str | None = None,
                     history_root: str | None = None):
    """Publish the marts and a manifest; append the run to the health history.  Returns the manifest row."""
    ws = _ws(spark, folder)
    return publishing.publish_snapshot(ws, generated_at, output_root or work_dir(ws.spark, "snapshots"),
                                       history_root or work_dir(ws.spark, "history"))


def region_period_overview(spark, folder, periods: Sequence[tuple[date, date]] = OVERVIEW_PERIODS, snapshot: str | None = None):
    """The overview of chosen periods from a published ``snapshot``; publishes one first when none is named."""
    ws = _ws(spark, folder)
    if snapshot is None:
        snapshot = sinks.publish(publishing.marts(ws), ws.coverage.select("source", "rows"), work_dir(ws.spark, "snapshots"))
    marts = {name: sinks.read_snapshot_table(ws.spark, snapshot, name) for name in (
        "daily_totals", "region_daily", "incident_daily", "interval_daily", "source_coverage", "region_universe")}
    return period_overview(marts, verified.verified_feed(ws.table("verified_cards")), periods)


# -- evidence and alerts ------------------------------------------------------------------------
def event_evidence(spark, folder):
    f = _ws(spark, folder).feed
    return evidence.event_evidence(f.linked, f.provenance)


def event_warning_times(spark, folder):
    ws = _ws(spark, folder)
    return alert_spans.warning_times(ws.feed.linked, ws.keep(ws.alert_rows, "alerts"))


def coverage_history(spark, folder, first: datetime = FIRST_RUN, last: datetime = LAST_RUN):
    """Label coverage and source ages as every weekly run from ``first`` to ``last`` would have found them."""
    ws = _ws(spark, folder)
    marts = {"events": ws.daily_totals, "incidents": ws.incident_daily, "alerts": ws.interval_daily}
    return coverage_history_of(quality.flag_linked(ws.feed.flagged, ws.feed.links), marts, first, last)
