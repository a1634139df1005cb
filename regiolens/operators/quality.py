"""Data quality: rule violations, integrity counts, coverage, readiness and advice.

Reports are one-row DataFrames built from aggregates, so only the report
row ever reaches the driver.  Gates are separate: ``assert_gate`` raises
after the report has been computed (and, in pipelines, written).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.parsing import instant_status, whole_days_between
from regiolens.functions.text import is_blank, norm_key
from regiolens.functions.urls import host
from regiolens.operators.feed import CONFIDENCE_VALUES

RECENT_HOURS = 90 * 24
MIN_COVERAGE = 0.25
MAX_LAG_DAYS = 14


def _violations(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_events(events: DataFrame) -> DataFrame:
    """(check, event_id) per violation: duplicate_id, null_start, bad_confidence."""
    dup = (events.groupBy("event_id").count().where("count > 1")
           .select(F.lit("duplicate_id").alias("check"), "event_id"))
    null_start = events.where(F.col("started_at").isNull()).select(
        F.lit("null_start").alias("check"), "event_id")
    bad_conf = events.where(F.col("confidence").isNotNull() &
                            ~norm_key(F.col("confidence")).isin(*CONFIDENCE_VALUES)).select(
        F.lit("bad_confidence").alias("check"), "event_id")
    return _violations(dup, null_start, bad_conf)


def integrity_checks(events: DataFrame, links: DataFrame, measures: DataFrame) -> DataFrame:
    ev = events.agg(
        F.count_if(F.col("started_at").isNull()).alias("invalid_event_dates"),
        F.count_if(F.col("category").isNull()).alias("missing_categories"))
    # rows beyond the first per id, NULL counted as one id
    dup_ids = events.groupBy("event_id").count().select(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).scalar()
    orphans = links.join(events.select("event_id").distinct(), "event_id", "left_anti") \
        .select(F.count(F.lit(1))).scalar()
    neg = measures.select(F.count_if((F.col("total") < 0) | (F.col("resolved") < 0))).scalar()
    above = measures.select(F.count_if(F.col("total").isNotNull() & F.col("resolved").isNotNull()
                                       & (F.col("resolved") > F.col("total")))).scalar()
    out = ev.select(
        dup_ids.cast("bigint").alias("duplicate_event_ids"),
        F.col("invalid_event_dates").cast("bigint").alias("invalid_event_dates"),
        F.col("missing_categories").cast("bigint").alias("missing_categories"),
        orphans.cast("bigint").alias("orphan_links"),
        neg.cast("bigint").alias("negative_quantities"),
        above.cast("bigint").alias("resolved_above_total"))
    return out.withColumn("blocking", F.col("duplicate_event_ids") + F.col("invalid_event_dates")
                          + F.col("missing_categories") + F.col("orphan_links")
                          + F.col("negative_quantities"))


def _coverage_figures(flagged: DataFrame, group: list[str]) -> DataFrame:
    """``flagged``: (group..., event_id, started_at, linked).  Coverage per group.

    The recent window of each group is anchored at the group's own newest
    start; the per-group newest start is a small aggregate joined back.
    """
    latest = flagged.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group]).agg(
        F.max("started_at").alias("_latest"))
    cond = [flagged[g].eqNullSafe(latest[f"_g_{g}"]) for g in group]
    f = flagged.join(latest, cond, "left").drop(*[f"_g_{g}" for g in group]).withColumn(
        "_recent", F.col("started_at") >= F.col("_latest") - F.expr(f"INTERVAL {RECENT_HOURS} HOURS"))
    agg = f.groupBy(*group).agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_distinct(F.when(F.col("linked"), F.col("event_id"))).alias("linked_events"),
        F.count_if(F.col("_recent")).alias("recent_rows"),
        F.count_distinct(F.when(F.col("linked") & F.col("_recent"), F.col("event_id"))).alias("recent_linked"),
        F.max("started_at").alias("latest_event_at"),
        F.max(F.when(F.col("linked"), F.col("started_at"))).alias("latest_linked_at"))
    return _finish_coverage(agg, group)


def flag_linked(events: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``linked`` unless the events already carry it."""
    if "linked" in events.columns:
        return events
    linked_ids = links.where(F.col("event_id").isNotNull()).select("event_id").distinct() \
        .withColumn("linked", F.lit(True))
    return (events.join(linked_ids, "event_id", "left")
            .withColumn("linked", F.coalesce("linked", F.lit(False))))


def label_coverage(events: DataFrame, links: DataFrame) -> DataFrame:
    """Overall and recent share of events linked to a region, and how far links lag."""
    flagged = flag_linked(events, links).select("event_id", "started_at", "linked")
    # a one-group aggregate: the recent window uses the global newest start
    latest = events.select(F.max("started_at")).scalar()
    f = flagged.withColumn("_recent", F.col("started_at") >= latest - F.expr(f"INTERVAL {RECENT_HOURS} HOURS"))
    agg = f.agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_distinct(F.when(F.col("linked"), F.col("event_id"))).alias("linked_events"),
        F.count_if(F.col("_recent")).alias("recent_rows"),
        F.count_distinct(F.when(F.col("linked") & F.col("_recent"), F.col("event_id"))).alias("recent_linked"),
        F.max("started_at").alias("latest_event_at"),
        F.max(F.when(F.col("linked"), F.col("started_at"))).alias("latest_linked_at"))
    return _finish_coverage(agg, [])


def _finish_coverage(agg: DataFrame, group: list[str]) -> DataFrame:
    days = whole_days_between(F.col("latest_linked_at"), F.col("latest_event_at"))
    lag = F.when(days.isNotNull(), F.greatest(days, F.lit(0)))

    def ratio(num: str, den: str) -> Column:
        return F.coalesce(F.try_divide(F.col(num).cast("double"),
                                       F.when(F.col(den) > 0, F.col(den))), F.lit(0.0))

    return agg.select(
        *group, "event_rows", "linked_events", ratio("linked_events", "event_rows").alias("coverage"),
        "recent_rows", "recent_linked", ratio("recent_linked", "recent_rows").alias("recent_coverage"),
        "latest_event_at", "latest_linked_at", lag.cast("bigint").alias("lag_days"))


def quality_report(events: DataFrame, links: DataFrame, measures: DataFrame,
                   unmapped: DataFrame, duplicates: DataFrame) -> DataFrame:
    cov = label_coverage(events, links)
    integ = integrity_checks(events, links, measures)
    link_rows = links.select(F.count(F.lit(1))).scalar()
    measure_rows = measures.select(F.count(F.lit(1))).scalar()
    unmapped_rows = unmapped.select(F.count(F.lit(1))).scalar()
    dup_groups = duplicates.select(F.count(F.lit(1))).scalar()
    i = {c: integ.select(F.max(c)).scalar() for c in ("blocking", "resolved_above_total")}
    warnings = (i["resolved_above_total"] + unmapped_rows + dup_groups
                + F.when(F.col("lag_days") > MAX_LAG_DAYS, 1).otherwise(0)
                + F.when(F.col("recent_coverage") < MIN_COVERAGE, 1).otherwise(0))
    return cov.select(
        F.col("event_rows").cast("bigint").alias("event_rows"),
        link_rows.cast("bigint").alias("link_rows"), measure_rows.cast("bigint").alias("measure_rows"),
        "coverage", "recent_coverage", "lag_days", "latest_event_at",
        i["blocking"].cast("bigint").alias("blocking"),
        unmapped_rows.cast("bigint").alias("unmapped_rows"),
        dup_groups.cast("bigint").alias("duplicate_groups"),
        warnings.cast("bigint").alias("warnings"),
        (i["blocking"] == 0).alias("gate_passed"))


def assert_gate(report: DataFrame) -> None:
    """Raise when the (already computed) report has blocking errors."""
    row = report.select("blocking").first()
    if row is None or row["blocking"] is None or row["blocking"] > 0:
        raise RuntimeError(f"quality gate failed: blocking={None if row is None else row['blocking']}")


def quality_by_source(events: DataFrame, links: DataFrame, measures: DataFrame,
                      unmapped: DataFrame, duplicates: DataFrame, provenance: DataFrame) -> DataFrame:
    """Quality figures per source host, so that one bad channel stands out."""
    hosts = provenance.select("event_id", host(F.col("source_reference")).alias("host"))
    flagged = flag_linked(events, links).join(hosts, "event_id", "left")
    cov = _coverage_figures(flagged.select("host", "event_id", "started_at", "linked"), ["host"])
    m = measures.join(hosts, "event_id", "left").groupBy("host").agg(
        F.count_if((F.col("total") < 0) | (F.col("resolved") < 0)).alias("negative_quantities"),
        F.count_if(F.col("total").isNotNull() & F.col("resolved").isNotNull()
                   & (F.col("resolved") > F.col("total"))).alias("resolved_above_total"))
    u = unmapped.join(hosts, "event_id", "left").groupBy("host").agg(
        F.count(F.lit(1)).alias("unmapped_rows"))
    d = duplicates.select(host(F.col("source")).alias("host")).groupBy("host").agg(
        F.count(F.lit(1)).alias("duplicate_groups"))
    # each part has one row per host, also for sources without one, which joins would not match
    parts = cov
    for part in (m, u, d):
        parts = parts.unionByName(part, allowMissingColumns=True)
    out = parts.groupBy("host").agg(*[F.max(c).alias(c) for c in parts.columns if c != "host"])
    zero = F.lit(0).cast("bigint")
    return out.select(
        "host", F.coalesce("event_rows", zero).alias("events"),
        F.coalesce("linked_events", zero).alias("linked_events"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("recent_coverage", F.lit(0.0)).alias("recent_coverage"),
        F.coalesce("negative_quantities", zero).alias("negative_quantities"),
        F.coalesce("resolved_above_total", zero).alias("resolved_above_total"),
        F.coalesce("unmapped_rows", zero).alias("unmapped_rows"),
        F.coalesce("duplicate_groups", zero).alias("duplicate_groups"))


def serving_readiness(report: DataFrame) -> DataFrame:
    """Ready iff both coverages >= 0.25 and the lag is known and <= 14 days; ordered reasons."""
    reasons = F.array_compact(F.array(
        F.when(~(F.col("coverage") >= MIN_COVERAGE), F.lit("low_coverage")),
        F.when(~(F.col("recent_coverage") >= MIN_COVERAGE), F.lit("low_recent_coverage")),
        F.when(F.col("lag_days").isNull(), F.lit("lag_unknown"))
        .when(F.col("lag_days") > MAX_LAG_DAYS, F.lit("lag_over_14_days"))))
    return report.select((F.size(reasons) == 0).alias("ready"), reasons.alias("reasons"))


def freshness(age: Column) -> Column:
    """Freshness weight by whole days of age."""
    return (F.when(age.isNull(), 0.0).when(age <= 3, 1.0).when(age <= 7, 0.75)
            .when(age <= 14, 0.4).otherwise(0.1))


def readiness_score(report: DataFrame, beats_baseline: Column, as_of: Column) -> DataFrame:
    age = whole_days_between(F.col("latest_event_at"), as_of)
    raw = (30.0 * F.when(F.col("blocking") == 0, 1.0).otherwise(0.0)
           + 25.0 * F.least(F.lit(1.0), F.coalesce(F.col("coverage"), F.lit(0.0)) / 0.4)
           + 20.0 * F.least(F.lit(1.0), F.coalesce(F.col("recent_coverage"), F.lit(0.0)) / 0.4)
           + 15.0 * freshness(age)
           + 10.0 * F.when(F.coalesce(beats_baseline, F.lit(False)), 1.0).otherwise(0.0))
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return report.select(age.cast("bigint").alias("age_days"), freshness(age).alias("freshness"),
                         F.bround(clamped, 0).cast("bigint").alias("score"))


# Advice rules: (rule, priority, message); a rule fires by the conditions in quality_advice.
ADVICE_TEXT = {
    "blocking": (100, "Fix blocking integrity errors before any downstream use."),
    "unverified_outcomes": (99, "Certify quiet region-days so that unknown labels become usable."),
    "low_coverage": (95, "Link more events to regions: overall region coverage is low."),
    "low_recent_coverage": (92, "Link recent events to regions: recent coverage is low."),
    "baseline_not_beaten": (90, "The candidate model does not beat the prevalence baseline."),
    "weak_candidate": (68, "The candidate beats the baseline but its average precision is weak."),
    "strong_candidate": (25, "The candidate model is strong; keep monitoring it."),
    "not_ready": (88, "Region labels are not ready for serving a model."),
    "stale": (85, "The newest event is more than a week old; refresh the feed."),
    "unmapped": (75, "Add aliases for unrecognized region spellings."),
    "age_unknown": (70, "The age of the newest event is unknown."),
    "warnings": (55, "Review the quality warnings."),
    "all_clear": (10, "No issue found."),
}


def quality_advice(report: DataFrame, learning: DataFrame, readiness: DataFrame,
                   age_days: Column) -> DataFrame:
    """One row per fired rule, highest priority first.

    A blocked run lacks verified outcomes unless its report counts no unknown rows.
    """
    unknown = F.col("unknown_rows") if "unknown_rows" in learning.columns else F.lit(None)
    unverified = learning.select(F.max(((F.col("status") == "blocked") & (F.coalesce(unknown, F.lit(1)) > 0)).cast("int"))).scalar()
    beats = learning.select(F.max(F.col("beats_baseline").cast("int"))).scalar()
    cand_ap = learning.select(F.max("candidate_ap")).scalar()
    base_ap = learning.select(F.max("baseline_ap")).scalar()
    ready = readiness.select(F.max(F.col("ready").cast("int"))).scalar()

    def num(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    conds = [
        ("blocking", num("blocking") > 0),
        ("unverified_outcomes", F.coalesce(unverified == 1, F.lit(False))),
        ("low_coverage", num("coverage") < MIN_COVERAGE),
        ("low_recent_coverage", num("recent_coverage") < MIN_COVERAGE),
        ("baseline_not_beaten", F.coalesce(beats, F.lit(0)) == 0),
        ("weak_candidate", (F.coalesce(beats, F.lit(0)) == 1) & cand_ap.isNotNull()
         & base_ap.isNotNull() & (cand_ap < 0.25)),
        ("strong_candidate", (F.coalesce(beats, F.lit(0)) == 1) & cand_ap.isNotNull()
         & base_ap.isNotNull() & (cand_ap >= 0.25)),
        ("not_ready", F.coalesce(ready, F.lit(0)) == 0),
        ("stale", F.coalesce(age_days > 7, F.lit(False))),
        ("unmapped", num("unmapped_rows") > 0),
        ("age_unknown", age_days.isNull()),
        ("warnings", num("warnings") > 0),
    ]
    fired = F.array_compact(F.array(*[
        F.when(F.coalesce(c, F.lit(False)),
               F.struct(F.lit(r).alias("rule"), F.lit(ADVICE_TEXT[r][0]).alias("priority"),
                        F.lit(ADVICE_TEXT[r][1]).alias("message"))) for r, c in conds]))
    clear = F.array(F.struct(F.lit("all_clear").alias("rule"), F.lit(10).alias("priority"),
                             F.lit(ADVICE_TEXT["all_clear"][1]).alias("message")))
    rows = F.when(F.size(fired) > 0, fired).otherwise(clear)
    return (report.select(F.explode(rows).alias("r"))
            .select("r.rule", F.col("r.priority").cast("int").alias("priority"), "r.message")
            .orderBy(F.desc("priority"), F.asc("rule")))


def certificate_defects(days: DataFrame) -> DataFrame:
    """(check, region, day) per defect of the observation certificates."""
    from pyspark.sql import Window
    n = F.count(F.lit(1)).over(Window.partitionBy("region", "day"))
    d = days.withColumn("_n", n).withColumn("_first", F.row_number().over(
        Window.partitionBy("region", "day").orderBy(F.lit(1))))
    checks = F.array_compact(F.array(
        F.when(F.date_trunc("day", F.col("day")) != F.col("day"), F.lit("not_midnight")),
        F.when((F.col("_n") > 1) & (F.col("_first") == 1), F.lit("duplicate_key")),
        F.when(~F.coalesce(F.col("observed_complete"), F.lit(False)), F.lit("not_complete")),
        F.when(is_blank(F.col("source_reference")), F.lit("blank_reference"))))
    return d.select(F.explode(checks).alias("check"), "region", "day")


def valid_certificates(days: DataFrame) -> DataFrame:
    """(region, day) certified by at least one valid row (midnight, complete, referenced)."""
    ok = ((F.date_trunc("day", F.col("day")) == F.col("day"))
          & F.coalesce(F.col("observed_complete"), F.lit(False))
          & ~is_blank(F.col("source_reference")))
    return days.where(ok).select("region", F.to_date("day").alias("day")).distinct()


def parse_failures(feed: DataFrame, alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Missing and unparsable counts per raw table and time or coordinate column."""
    def counts(df: DataFrame, table: str, times: list[str], coordinates: list[str]) -> DataFrame:
        """One pass over the table for all of its columns."""
        def figures(c: str, missing: Column, unparsable: Column) -> Column:
            return F.struct(F.lit(c).alias("column_name"), F.count_if(missing).alias("missing"),
                            F.count_if(unparsable).alias("unparsable"))

        found = [figures(c, instant_status(F.col(c)) == "missing", instant_status(F.col(c)) == "unparsable")
                 for c in times]
        found += [figures(c, F.col(c).isNull() | F.isnan(F.col(c)), F.lit(False)) for c in coordinates]
        return (df.agg(F.count(F.lit(1)).alias("rows"), F.array(*found).alias("columns"))
                .select(F.lit(table).alias("table_name"), "rows", F.inline("columns"))
                .select("table_name", "column_name", "rows", "missing", "unparsable"))

    return _violations(counts(feed, "strike_feed", ["time_start", "time_end"], []),
                       counts(alerts, "alert_intervals", ["started_at", "finished_at"], []),
                       counts(incidents, "incident_points", ["datetime"], ["lon", "lat"]))


def unmapped_token_counts(unmapped: DataFrame, events: DataFrame) -> DataFrame:
    return (unmapped.join(events.select("event_id", "started_at"), "event_id", "left")
            .groupBy("raw_region").agg(F.count_distinct("event_id").alias("events"),
                                       F.min("started_at").alias("first_seen"),
                                       F.max("started_at").alias("last_seen"))
            .orderBy(F.desc("events"), F.asc("raw_region")))


# DuckDB statement computing certificate_audit over the observation_days view (UTC session).
CERTIFICATE_AUDIT_SQL = """
SELECT 'not_midnight' AS "check", region, day FROM observation_days
WHERE day <> date_trunc('day', day)
UNION ALL
SELECT 'duplicate_key', region, day FROM observation_days GROUP BY region, day HAVING count(*) > 1
UNION ALL
SELECT 'not_complete', region, day FROM observation_days WHERE observed_complete IS NOT TRUE
UNION ALL
SELECT 'blank_reference', region, day FROM observation_days
WHERE source_reference IS NULL OR regexp_replace(source_reference, '^[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g') = ''
"""


def _parse_failure_sql(table: str, column: str) -> str:
    from regiolens.operators.context import _sql_instant
    from regiolens.operators.feed import SQL_EDGE_SPACE
    blank = f"({column} IS NULL OR regexp_replace({column}, {SQL_EDGE_SPACE}, '', 'g') = '')"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {blank}) AS missing, "
            f"count(*) FILTER (WHERE NOT {blank} AND {_sql_instant(column)} IS NULL) AS unparsable "
            f"FROM {table}")


def _coordinate_sql(column: str) -> str:
    return (f"SELECT 'incident_points' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL OR isnan({column})) AS missing, 0 AS unparsable "
            f"FROM incident_points")


# DuckDB statement computing parse_failures over strike_feed, alert_intervals and incident_points.
PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    [_parse_failure_sql("strike_feed", "time_start"), _parse_failure_sql("strike_feed", "time_end"),
     _parse_failure_sql("alert_intervals", "started_at"), _parse_failure_sql("alert_intervals", "finished_at"),
     _parse_failure_sql("incident_points", "datetime"), _coordinate_sql("lon"), _coordinate_sql("lat")])
