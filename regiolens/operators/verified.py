"""Curated event cards: rolling feed, featured cards, media rows and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.functions.text import is_blank
from regiolens.functions.urls import is_official_https, pipe_items
from regiolens.operators.ranking import number_rows

WINDOW_DAYS = 30
MEDIA_PER_CARD = 3
SHOWN_CARDS = 4
FEATURED = 3
DEFAULT_CAPTION = "Event photo"
# Official hosts end with this suffix; repository media paths start with the prefix.
OFFICIAL_HOST_SUFFIX = ".gov.example"
REPOSITORY_MEDIA_PREFIX = "assets/events/"


def verified_feed(cards: DataFrame, days: int = WINDOW_DAYS, region: str | None = None) -> DataFrame:
    """Verified cards of the last ``days`` days, newest first, with place numbers; of one ``region`` or all."""
    v = cards.distinct().where(F.coalesce(F.col("is_verified"), F.lit(False)))
    end = v.select(F.max("date")).scalar()
    win = v.where((F.col("date") >= F.date_sub(end, days - 1)) & (F.col("date") <= end))
    if region is not None:
        win = win.where(F.col("oblast") == region)
    shown = win.select("event_id", "date", "oblast", "title", "source_name",
                       F.size(pipe_items(F.col("image_urls"))).cast("int").alias("media"))
    return number_rows(shown, [F.desc("date"), F.asc("event_id")]).select(
        F.col("place").cast("int").alias("place"), *shown.columns).orderBy("place")


def verified_feed_summary(feed: DataFrame, shown: int = SHOWN_CARDS) -> DataFrame:
    return feed.agg(F.count(F.lit(1)).alias("cards"),
                    F.count_distinct("source_name").alias("sources"),
                    F.coalesce(F.sum(F.when(F.col("place") <= shown, F.col("media"))), F.lit(0))
                    .cast("bigint").alias("media_shown"))


def latest_per_region(feed: DataFrame, k: int = FEATURED) -> DataFrame:
    w = Window.partitionBy("oblast").orderBy("place")
    first = feed.where(F.col("media") > 0).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return first.orderBy("place").limit(k).select("place", "event_id", "oblast", "date")


def explode_media(cards: DataFrame, per_card: int = MEDIA_PER_CARD) -> DataFrame:
    c = cards.distinct().select("event_id", pipe_items(F.col("image_urls")).alias("_u"),
                                pipe_items(F.col("image_alts")).alias("_a"))
    rows = c.select("event_id", "_a", F.posexplode(F.slice("_u", 1, per_card)).alias("position", "url"))
    return rows.select(
        "event_id", F.col("position").cast("int").alias("position"), "url",
        F.coalesce(F.get(F.col("_a"), F.col("position")), F.lit(DEFAULT_CAPTION)).alias("caption"),
        F.when(F.col("url").startswith(REPOSITORY_MEDIA_PREFIX), "repository")
        .otherwise("remote").alias("kind"))


def feed_audit(cards: DataFrame) -> DataFrame:
    """(check, event_id) per violation of the curated card contract."""
    dup = (cards.groupBy("event_id").count().where("count > 1")
           .select(F.lit("duplicate_id").alias("check"), "event_id"))
    urls = pipe_items(F.col("image_urls"))
    alts = pipe_items(F.col("image_alts"))
    safe = F.forall(urls, lambda u: u.startswith(REPOSITORY_MEDIA_PREFIX)
                    | is_official_https(u, OFFICIAL_HOST_SUFFIX))
    checks = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("is_verified"), F.lit(False)), "unverified"),
        F.when(~is_official_https(F.col("source_url"), OFFICIAL_HOST_SUFFIX), "bad_source"),
        F.when(~safe, "bad_media"),
        F.when(is_blank(F.col("title")) | is_blank(F.col("summary")), "empty_text"),
        F.when(F.size(urls) != F.size(alts), "caption_mismatch")))
    per_card = cards.select(F.explode(checks).alias("check"), "event_id")
    return dup.unionByName(per_card).distinct()


def _sql_items(col: str) -> str:
    from regiolens.operators.feed import SQL_EDGE_SPACE
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), '|'), "
            "lambda x: regexp_replace(x, " + SQL_EDGE_SPACE + ", '', 'g')), lambda x: x <> '')")


# DuckDB statement computing verified_feed over the verified_cards view.
VERIFIED_FEED_SQL = f"""
WITH cards AS (SELECT DISTINCT * FROM verified_cards WHERE is_verified),
     win AS (SELECT * FROM cards WHERE date >= (SELECT max(date) FROM cards) - INTERVAL 29 DAY)
SELECT CAST(row_number() OVER (ORDER BY date DESC, event_id) AS INTEGER) AS place,
       event_id, date, oblast, title, source_name,
       CAST(len({_sql_items('image_urls')}) AS INTEGER) AS media
FROM win
"""

# DuckDB statement computing verified_feed_summary over the verified_cards view.
VERIFIED_FEED_SUMMARY_SQL = f"""
WITH feed AS ({VERIFIED_FEED_SQL})
SELECT count(*) AS cards, count(DISTINCT source_name) AS sources,
       coalesce(sum(CASE WHEN place <= 4 THEN media END), 0) AS media_shown
FROM feed
"""

# DuckDB statement computing explode_media over the verified_cards view.
EXPLODE_MEDIA_SQL = f"""
WITH cards AS (SELECT DISTINCT event_id, {_sql_items('image_urls')} AS u, {_sql_items('image_alts')} AS a
               FROM (SELECT DISTINCT * FROM verified_cards)),
     items AS (SELECT event_id, a, unnest(u[1:3]) AS url, unnest(range(0, len(u[1:3]))) AS position FROM cards)
SELECT event_id, CAST(position AS INTEGER) AS position, url,
       coalesce(a[position + 1], 'Event photo') AS caption,
       CASE WHEN starts_with(url, 'assets/events/') THEN 'repository' ELSE 'remote' END AS kind
FROM items
"""

# DuckDB statement computing latest_per_region over the verified_cards view.
LATEST_PER_REGION_SQL = f"""
WITH feed AS ({VERIFIED_FEED_SQL}),
     firsts AS (SELECT *, row_number() OVER (PARTITION BY oblast ORDER BY place) AS r
                FROM feed WHERE media > 0)
SELECT place, event_id, oblast, date FROM firsts WHERE r = 1 ORDER BY place LIMIT 3
"""
