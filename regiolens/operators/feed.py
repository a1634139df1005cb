"""Normalization of the raw weapon-line feed into event tables.

One raw row reports one weapon line of one post.  Normalization:

1. fingerprints every row over all its columns (``record_hash``, ``event_id``);
2. collapses rows with equal fingerprints to one event (one shuffle, keyed
   by ``event_id``) and counts the copies for the duplicate audit;
3. parses times, numbers and the weapon category;
4. parses the region texts into tokens, resolves them against the alias
   dictionary (broadcast) and derives links and unmapped tokens.

Every table is a projection of the same collapsed frame, so the data is
shuffled once; later aggregations by ``event_id`` reuse that partitioning.
Two checks fail the plan: a kept row whose start time does not parse, and
two different fingerprints that share an ``event_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.categories import classify
from regiolens.functions.hashing import id_from_hash, record_hash
from regiolens.functions.parsing import parse_instant, parse_integer
from regiolens.functions.text import region_tokens
from regiolens.operators.aliases import AliasDictionary
from regiolens.session import guard, truncate_lineage
from regiolens.sources.tables import require_columns

REQUIRED_FEED_COLUMNS = ("time_start", "model", "launched", "destroyed", "source")
OPTIONAL_FEED_COLUMNS = ("time_end", "affected_region", "target_main")
DEFAULT_CONFIDENCE = "reported"
CONFIDENCE_VALUES = ("confirmed", "probable", "reported", "unverified")


def _with_optional(raw: DataFrame) -> DataFrame:
    for c in OPTIONAL_FEED_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


def fingerprint(raw: DataFrame) -> DataFrame:
    """Every raw row with its ``record_hash`` and ``event_id`` (repeats kept)."""
    cols = list(raw.columns)
    return raw.withColumn("record_hash", record_hash(cols)).withColumn(
        "event_id", id_from_hash(F.col("record_hash")))


def collapse(raw: DataFrame, arrival: Column | None = None) -> DataFrame:
    """One row per ``event_id``: a representative copy, its hash and copy count.

    With ``arrival``, the time at which a raw row arrives, also the ``first_arrival`` and ``last_arrival`` of its copies.
    """
    require_columns(raw, REQUIRED_FEED_COLUMNS, "strike feed")
    fp = _with_optional(fingerprint(raw))
    # notes and other long texts count in the fingerprint and go no further
    cols = [*REQUIRED_FEED_COLUMNS, *OPTIONAL_FEED_COLUMNS]
    times = []
    if arrival is not None:
        fp = fp.withColumn("_arrival", arrival)
        times = [F.min("_arrival").alias("first_arrival"), F.max("_arrival").alias("last_arrival")]
    agg = fp.groupBy("event_id").agg(
        F.min("record_hash").alias("record_hash"),
        F.max("record_hash").alias("_other_hash"),
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"),
        *times,
    )
    agg = guard(agg, F.col("record_hash") != F.col("_other_hash"),
                F.concat(F.lit("event id collision: "), F.col("event_id").cast("string")))
    return agg.select("*", "_row.*").drop("_other_hash", "_row")


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """One row per fingerprint that several raw rows share, with the values of a copy.

    Only fingerprints are counted over all rows; the texts of repeated rows alone are fetched.
    """
    rows = fingerprint(raw).select("record_hash", "time_start", "model", "source")
    repeated = rows.groupBy("record_hash").agg(F.count(F.lit(1)).alias("duplicate_count")).where("duplicate_count > 1")
    return rows.join(repeated, "record_hash").groupBy("record_hash").agg(
        *[F.min(c).alias(c) for c in ("time_start", "model", "source")], F.max("duplicate_count").alias("duplicate_count"))


def measures(events: DataFrame) -> DataFrame:
    """One measure row per parsed event."""
    return events.select("event_id", "category", F.col("model").alias("type"), "total", "resolved")


def provenance(events: DataFrame) -> DataFrame:
    """Where each parsed event came from."""
    return events.select(
        "event_id", F.col("source").alias("source_reference"),
        F.col("record_hash").alias("source_record_hash"),
        F.col("event_id").cast("string").alias("source_event_id"))


@dataclass
class FeedTables:
    """The normalized tables of one feed snapshot.

    ``full`` has one row per event with every parsed attribute and its
    single recognized region (NULL unless exactly one); ``region_links`` and
    ``unmapped_tokens`` hold the distinct recognized regions and unrecognized
    spellings per event.
    """

    full: DataFrame
    region_links: DataFrame
    unmapped_tokens: DataFrame

    @property
    def events(self) -> DataFrame:
        return self.full.select(
            "event_id", "started_at", "ended_at", "region", "category",
            F.lit(DEFAULT_CONFIDENCE).alias("confidence"), F.col("model").alias("description"))

    @property
    def facts(self) -> DataFrame:
        """One row per event with what the daily rollups add up."""
        return self.full.select("event_id", "started_at", "category", "total", "resolved")

    @property
    def linked(self) -> DataFrame:
        """One row per event and recognized region, with the event's start and category."""
        if "_regions" in self.full.columns:
            return self.full.select("event_id", "started_at", "category", F.explode("_regions").alias("region"))
        return self.region_links.join(self.full.select("event_id", "started_at", "category"), "event_id")

    @property
    def flagged(self) -> DataFrame:
        """The events, and whether each is linked to a region where that is known without a join."""
        if "_regions" not in self.full.columns:
            return self.events
        return self.full.select("event_id", "started_at", "ended_at", "region", "category",
                                F.lit(DEFAULT_CONFIDENCE).alias("confidence"), F.col("model").alias("description"),
                                (F.size("_regions") > 0).alias("linked"))

    @property
    def links(self) -> DataFrame:
        return self.region_links

    @property
    def unmapped(self) -> DataFrame:
        return self.unmapped_tokens

    @property
    def measures(self) -> DataFrame:
        return measures(self.full)

    @property
    def provenance(self) -> DataFrame:
        return provenance(self.full)

    @property
    def duplicates(self) -> DataFrame:
        return (self.full.where("copies > 1")
                .select("record_hash", "time_start", "model", "source",
                        F.col("copies").alias("duplicate_count")))

    def without(self, known: DataFrame) -> FeedTables:
        """The tables of the events whose ``event_id`` is not in ``known``.

        Where events carry their regions, they are compared once and written to the shared folder for all tables.
        """
        full = self.full.join(known, "event_id", "left_anti")
        if "_regions" in full.columns:
            return _tables_from_arrays(truncate_lineage(full.sparkSession, full, "new-events"))
        return FeedTables(full, self.region_links.join(known, "event_id", "left_anti"),
                          self.unmapped_tokens.join(known, "event_id", "left_anti"))

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "events": self.events, "event_regions": self.links,
            "unmapped_regions": self.unmapped, "measures": self.measures,
            "provenance": self.provenance, "source_duplicates": self.duplicates,
        }


EVENT_COLUMNS = ("event_id", "record_hash", "copies", "time_start", "model", "source",
                 "started_at", "ended_at", "category", "total", "resolved")


def parse_events(collapsed: DataFrame) -> DataFrame:
    parsed = collapsed.select(
        "event_id", "record_hash", "copies",
        F.col("time_start"), F.col("model"), F.col("source"),
        parse_instant(F.col("time_start")).alias("started_at"),
        parse_instant(F.col("time_end")).alias("ended_at"),
        classify(F.col("model")).alias("category"),
        parse_integer(F.col("launched")).alias("total"),
        parse_integer(F.col("destroyed")).alias("resolved"),
        F.concat(region_tokens(F.col("affected_region")),
                 region_tokens(F.col("target_main"))).alias("tokens"),
    )
    return guard(parsed, F.col("started_at").isNull(),
                 F.concat(F.lit("unparsable time_start: "),
                          F.coalesce(F.col("time_start"), F.lit("NULL"))))


def _in_row_tables(parsed: DataFrame, aliases: AliasDictionary) -> FeedTables:
    """Resolve tokens inside each row through a small dictionary; each token is looked up once."""
    named = parsed.withColumn("_names", F.transform("tokens", lambda t: F.coalesce(aliases.region_of(F.lower(t)), t)))
    regions = F.array_distinct(F.filter("_names", aliases.is_region))
    unmapped = F.array_distinct(F.filter("tokens", lambda t, i: ~aliases.is_region(F.get("_names", i))))
    full = named.select(*EVENT_COLUMNS, regions.alias("_regions"), unmapped.alias("_unmapped"))
    return _tables_from_arrays(full)


def _tables_from_arrays(full: DataFrame) -> FeedTables:
    events = full.withColumn("region", F.when(F.size("_regions") == 1, F.col("_regions")[0]))
    links = full.select("event_id", F.explode("_regions").alias("region"))
    unmapped = full.select("event_id", F.explode("_unmapped").alias("raw_region"))
    return FeedTables(events, links, unmapped)


def with_region_arrays(parsed: DataFrame, aliases: AliasDictionary) -> DataFrame | None:
    """One row per event with ``_regions`` and ``_unmapped`` arrays (small dictionaries only)."""
    return _in_row_tables(parsed, aliases).full.drop("region") if aliases.small else None


def feed_tables(parsed: DataFrame, aliases: AliasDictionary) -> FeedTables:
    """Resolve every event's tokens into its region, links and unmapped spellings.

    A dictionary within the checked size bound resolves inside each row (no
    join, no regrouping); a larger one goes through ``joined_feed_tables``.
    """
    if "_regions" in parsed.columns:
        return _tables_from_arrays(parsed)
    if aliases.small:
        return _in_row_tables(parsed, aliases)
    return joined_feed_tables(parsed, aliases)


def joined_feed_tables(parsed: DataFrame, aliases: AliasDictionary) -> FeedTables:
    """Resolve each event's tokens into its region, links and unmapped spellings.

    Tokens are exploded and resolved by broadcast joins.  When ``parsed`` is
    partitioned by ``event_id`` (straight from ``collapse``) every regrouping
    below reuses that partitioning, and all aggregation buffers are
    fixed-width (the recognized region travels as a 64-bit id), so Spark
    runs them as hash aggregates.
    """
    exploded = parsed.select(*EVENT_COLUMNS, F.explode_outer("tokens").alias("token"))
    resolved = aliases.resolve(exploded, "token")
    ids = resolved.groupBy(*EVENT_COLUMNS).agg(F.min("canonical_id").alias("_lo"),
                                               F.max("canonical_id").alias("_hi"))
    single = ids.withColumn("_rid", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")))
    full = aliases.name_of(single, "_rid", "region").drop("_lo", "_hi", "_rid")
    links = (resolved.where("recognized").select("event_id", F.col("canonical").alias("region"))
             .distinct())
    unmapped = (resolved.where(~F.col("recognized") & F.col("token").isNotNull())
                .select("event_id", F.col("token").alias("raw_region")).distinct())
    return FeedTables(full, links, unmapped)


def normalize_feed(raw: DataFrame, aliases_df: DataFrame | AliasDictionary) -> FeedTables:
    """All normalized tables of a raw feed, as lazy DataFrames."""
    aliases = aliases_df if isinstance(aliases_df, AliasDictionary) else AliasDictionary(aliases_df)
    return feed_tables(parse_events(collapse(raw)), aliases)


def fingerprints(raw: DataFrame) -> DataFrame:
    """Per raw row: record_hash, event_id and the raw time_start, model, source."""
    return fingerprint(raw).select("record_hash", "event_id", "time_start", "model", "source")


def category_rules(raw: DataFrame) -> DataFrame:
    """One row per distinct raw model label (NULL included) with its category and row count."""
    return raw.groupBy("model").agg(F.count(F.lit(1)).alias("rows")).select(
        "model", classify(F.col("model")).alias("category"), "rows")


def token_lists(raw: DataFrame, column: str = "affected_region") -> DataFrame:
    """One row per distinct region text with its parsed token array."""
    return raw.select(column).distinct().select(column, region_tokens(F.col(column)).alias("tokens"))


def alias_resolution(raw_feed: DataFrame, alerts: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Every raw region spelling of alerts and feed with its canonical name and usage."""
    aliases = AliasDictionary(aliases_df)
    raw_feed = _with_optional(raw_feed)
    alert_spellings = (alerts.where(F.col("region").isNotNull())
                       .groupBy(F.col("region").alias("raw"))
                       .agg(F.count(F.lit(1)).alias("n")))
    feed_rows = raw_feed.select(F.array_distinct(F.concat(
        region_tokens(F.col("affected_region")), region_tokens(F.col("target_main")))).alias("t"))
    feed_spellings = (feed_rows.select(F.explode("t").alias("raw"))
                      .groupBy("raw").agg(F.count(F.lit(1)).alias("n")))
    spellings = (alert_spellings.unionByName(feed_spellings)
                 .groupBy("raw").agg(F.sum("n").alias("occurrences")))
    return aliases.resolve(spellings, "raw").select("raw", "canonical", "recognized", "occurrences")


# Python-style white space for DuckDB's regular expressions.
SQL_EDGE_SPACE = "'^[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$'"


def _sql_strip(col: str) -> str:
    return "coalesce(regexp_replace(" + col + ", " + SQL_EDGE_SPACE + ", '', 'g'), '')"


_FEED_COLUMNS_BY_NAME = ("affected_region", "carrier", "destroyed", "launch_place", "launched", "model",
                         "note", "source", "target_main", "time_end", "time_start")

# DuckDB statement computing record_fingerprint over the strike_feed view.
RECORD_FINGERPRINT_SQL = (
    "WITH h AS (SELECT sha256(concat_ws('\\x1f', "
    + ", ".join(f"'{c}=' || {_sql_strip(c)}" for c in _FEED_COLUMNS_BY_NAME)
    + ")) AS record_hash, time_start, model, source FROM strike_feed) "
    "SELECT record_hash, CAST(('0x' || substr(record_hash, 1, 15))::UBIGINT AS BIGINT) AS event_id, "
    "time_start, model, source FROM h"
)

# DuckDB statement computing feed_duplicate_audit over the strike_feed view.
FEED_DUPLICATE_AUDIT_SQL = (
    "WITH f AS (" + RECORD_FINGERPRINT_SQL + ") "
    "SELECT record_hash, min(time_start) AS time_start, min(model) AS model, min(source) AS source, "
    "count(*) AS duplicate_count FROM f GROUP BY record_hash HAVING count(*) > 1"
)

# DuckDB statement computing category_rules over the strike_feed view.
CATEGORY_RULES_SQL = """
SELECT model,
       CASE WHEN lower(coalesce(model, '')) SIMILAR TO '.*(uav|shahed|geran|gerbera|drone).*' THEN 'uav'
            WHEN lower(coalesce(model, '')) SIMILAR TO '.*(kab|guided bomb).*' THEN 'guided_bomb'
            ELSE 'missile' END AS category,
       count(*) AS rows
FROM strike_feed
GROUP BY model
"""

# DuckDB statement computing category_summary: distinct events (fingerprints) per category.
CATEGORY_SUMMARY_SQL = (
    "WITH f AS (" + RECORD_FINGERPRINT_SQL + "), "
    "c AS (SELECT event_id, CASE "
    "WHEN lower(coalesce(model, '')) SIMILAR TO '.*(uav|shahed|geran|gerbera|drone).*' THEN 'uav' "
    "WHEN lower(coalesce(model, '')) SIMILAR TO '.*(kab|guided bomb).*' THEN 'guided_bomb' "
    "ELSE 'missile' END AS category FROM f) "
    "SELECT category, count(DISTINCT event_id) AS events FROM c GROUP BY category"
)


def _sql_integer(col: str) -> str:
    t = "regexp_replace(" + col + ", " + SQL_EDGE_SPACE + ", '', 'g')"
    v = "CASE WHEN regexp_full_match(" + t + r", '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') " \
        "THEN try_cast(" + t + " AS DOUBLE) END"
    return f"CASE WHEN ({v}) = floor({v}) THEN try_cast({v} AS BIGINT) END"


def _feed_events_sql() -> str:
    from regiolens.operators.context import _sql_instant
    payload = ", ".join(f"'{c}=' || {_sql_strip(c)}" for c in _FEED_COLUMNS_BY_NAME)
    return (
        "WITH h AS (SELECT sha256(concat_ws('\\x1f', " + payload + ")) AS record_hash, * FROM strike_feed), "
        "e AS (SELECT DISTINCT ON (record_hash) "
        "CAST(('0x' || substr(record_hash, 1, 15))::UBIGINT AS BIGINT) AS event_id, model, "
        + _sql_instant("time_start") + " AS started_at, "
        + _sql_integer("launched") + " AS total, " + _sql_integer("destroyed") + " AS resolved, "
        "CASE WHEN lower(coalesce(model, '')) SIMILAR TO '.*(uav|shahed|geran|gerbera|drone).*' THEN 'uav' "
        "WHEN lower(coalesce(model, '')) SIMILAR TO '.*(kab|guided bomb).*' THEN 'guided_bomb' "
        "ELSE 'missile' END AS category FROM h ORDER BY record_hash) "
    )


# DuckDB statement computing feed_measures over the strike_feed view.
FEED_MEASURES_SQL = _feed_events_sql() + "SELECT event_id, category, model AS type, total, resolved FROM e"

# DuckDB statement computing daily_totals over the strike_feed view.
DAILY_TOTALS_SQL = _feed_events_sql() + (
    "SELECT CAST(started_at AS DATE) AS day, count(DISTINCT event_id) AS events, "
    "coalesce(sum(total), 0) AS total, coalesce(sum(resolved), 0) AS resolved, "
    "count(DISTINCT event_id) FILTER (WHERE category = 'uav') AS uav_events, "
    "count(DISTINCT event_id) FILTER (WHERE category = 'guided_bomb') AS guided_bomb_events, "
    "count(DISTINCT event_id) FILTER (WHERE category = 'missile') AS missile_events "
    "FROM e GROUP BY 1"
)

_VALID_PAIR_SQL = "total IS NOT NULL AND resolved IS NOT NULL AND resolved >= 0 AND resolved <= total"

# DuckDB statement computing resolution_daily over the strike_feed view.
RESOLUTION_DAILY_SQL = _feed_events_sql() + (
    "SELECT CAST(started_at AS DATE) AS day, category, sum(total) AS total, sum(resolved) AS resolved, "
    "sum(total) - sum(resolved) AS difference, count(*) AS rows FROM e WHERE " + _VALID_PAIR_SQL
    + " GROUP BY 1, 2"
)

# DuckDB statement computing pair_coverage over the strike_feed view.
PAIR_COVERAGE_SQL = _feed_events_sql() + (
    "SELECT count(*) AS measure_rows, count(*) FILTER (WHERE " + _VALID_PAIR_SQL + ") AS comparable_rows, "
    "count(*) - count(*) FILTER (WHERE " + _VALID_PAIR_SQL + ") AS excluded_rows FROM e"
)

# DuckDB statement computing calendar_features over the strike_feed view.
CALENDAR_FEATURES_SQL = _feed_events_sql() + (
    "SELECT event_id, CAST(hour(started_at) AS INTEGER) AS hour, "
    "CAST(isodow(started_at) - 1 AS INTEGER) AS weekday, CAST(month(started_at) AS INTEGER) AS month "
    "FROM e WHERE started_at IS NOT NULL"
)

# DuckDB statement computing feed_provenance over the strike_feed view.
FEED_PROVENANCE_SQL = (
    "WITH f AS (SELECT DISTINCT record_hash, event_id, source FROM ("
    "SELECT sha256(concat_ws('\\x1f', "
    + ", ".join(f"'{c}=' || {_sql_strip(c)}" for c in _FEED_COLUMNS_BY_NAME)
    + ")) AS record_hash, source FROM strike_feed) "
    "CROSS JOIN LATERAL (SELECT CAST(('0x' || substr(record_hash, 1, 15))::UBIGINT AS BIGINT) AS event_id)) "
    "SELECT event_id, min(source) AS source_reference, record_hash AS source_record_hash, "
    "CAST(event_id AS VARCHAR) AS source_event_id FROM f GROUP BY event_id, record_hash"
)
