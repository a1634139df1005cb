"""Daily and summary rollups of the normalized feed.

Quantities belong to events, not to links.  National rollups read *facts*, one row
per event with its quantities, so an event linked to three regions never triples its
totals.  Regional rollups read *linked* events, one row per event and region, and
count events but never add quantities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.functions.categories import CATEGORIES
from regiolens.session import guard


def checked_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
                 validate: str = "m:1") -> DataFrame:
    """Equi-join that fails when the right side repeats a key ('m:1') or either side does ('1:1')."""
    keys = [on] if isinstance(on, str) else list(on)

    def unique(df: DataFrame, side: str) -> DataFrame:
        from pyspark.sql import Window
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        df = df.withColumn("_key_rows", n)
        return guard(df, F.col("_key_rows") > 1,
                     f"join key {keys} is not unique on the {side} side").drop("_key_rows")

    if validate in ("m:1", "1:1"):
        right = unique(right, "right")
    if validate == "1:1":
        left = unique(left, "left")
    return left.join(right, keys, how)


def event_facts(events: DataFrame, measures: DataFrame) -> DataFrame:
    """What the rollups below add up, from separately stored tables.

    Fails when an event or the measure of an event is repeated, because either
    would count quantities twice.
    """
    quantities = measures.select("event_id", F.col("category").alias("_category"), "total", "resolved")
    joined = checked_join(quantities, events.select("event_id", "started_at", "category"), "event_id", "right",
                          validate="1:1")
    return joined.withColumn("category", F.coalesce("_category", "category")).drop("_category")


def linked_facts(events: DataFrame, links: DataFrame) -> DataFrame:
    """One row per event and region, from separately stored tables."""
    return links.where(F.col("region").isNotNull()).select("event_id", "region").distinct().join(
        events.select("event_id", "started_at", "category"), "event_id")


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("event_id").isNotNull() & F.col("started_at").isNotNull()).withColumn(
        "day", F.to_date("started_at"))


def _category_counts():
    return [F.count_if(F.col("category") == c).alias(f"{c}_events") for c in CATEGORIES]


def daily_totals(facts: DataFrame) -> DataFrame:
    return _dated(facts).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("resolved"), F.lit(0)).cast("bigint").alias("resolved"),
        *_category_counts())


def valid_pair(total: str = "total", resolved: str = "resolved"):
    t, r = F.col(total), F.col(resolved)
    return F.coalesce(t.isNotNull() & r.isNotNull() & (r >= 0) & (r <= t), F.lit(False))


def resolution_daily(facts: DataFrame) -> DataFrame:
    return (_dated(facts).where(valid_pair()).groupBy("day", "category")
            .agg(F.sum("total").alias("total"), F.sum("resolved").alias("resolved"),
                 F.count(F.lit(1)).alias("rows"))
            .select("day", "category", "total", "resolved",
                    (F.col("total") - F.col("resolved")).alias("difference"), "rows"))


def pair_coverage(facts: DataFrame) -> DataFrame:
    return (_dated(facts).agg(F.count(F.lit(1)).alias("measure_rows"), F.count_if(valid_pair()).alias("comparable_rows"))
            .withColumn("excluded_rows", F.col("measure_rows") - F.col("comparable_rows")))


def region_daily(linked: DataFrame) -> DataFrame:
    return _dated(linked).groupBy("day", "region").agg(F.count(F.lit(1)).alias("events"), *_category_counts())


def region_summary(linked: DataFrame) -> DataFrame:
    """Regions by events; days are counted over the daily rollup, which is small."""
    return (region_daily(linked).groupBy("region").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("active_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        *[F.sum(f"{c}_events").alias(f"{c}_events") for c in CATEGORIES])
        .orderBy(F.desc("events"), F.asc("region")))


def category_summary(events: DataFrame) -> DataFrame:
    return (events.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count_distinct("event_id").alias("events"))
            .orderBy(F.desc("events"), F.asc("category")))


def resolution_rates(daily: DataFrame) -> DataFrame:
    """Overall (category NULL) and per-category resolved share from ``resolution_daily``."""
    per = daily.groupBy("category").agg(F.sum("total").alias("total"),
                                        F.sum("resolved").alias("resolved"))
    overall = daily.agg(F.lit(None).cast("string").alias("category"),
                        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
                        F.coalesce(F.sum("resolved"), F.lit(0)).cast("bigint").alias("resolved"))
    rows = overall.unionByName(per.where(F.col("total") > 0))
    return rows.withColumn("rate", F.try_divide(F.col("resolved").cast("double"),
                                                F.when(F.col("total") != 0, F.col("total"))))


def category_mix(facts: DataFrame, linked: DataFrame) -> DataFrame:
    """Category shares: launched quantities nationally, linked events per region."""
    nat = (_dated(facts).where(F.coalesce(F.col("total"), F.lit(0)) >= 0)
           .groupBy("category").agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("value"))
           .select(F.lit("national").alias("scope"), "category", "value"))
    reg = (_dated(linked).where(F.col("category").isNotNull())
           .groupBy(F.col("region").alias("scope"), "category").agg(F.count(F.lit(1)).alias("value")))
    both = nat.unionByName(reg).where(F.col("value") > 0)
    from pyspark.sql import Window
    scope_total = F.sum("value").over(Window.partitionBy("scope"))
    return both.withColumn("share_pct", 100.0 * F.col("value") / scope_total)


def period_region_mix(facts: DataFrame, linked: DataFrame, first_day: str, last_day: str,
                      region: str | None = None) -> DataFrame:
    """``category_mix`` and ``resolution_rates`` of the events that start from first to last day.

    Covers the nation and one region, or all regions when none is named; category
    ``all`` sums up a scope.  Resolution is known per event only, so its figures are
    national in every scope.
    """
    from pyspark.sql import Window

    inside = F.to_date("started_at").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    facts, linked = facts.where(inside), linked.where(inside)
    if region is not None:
        linked = linked.where(F.col("region") == region)
    mix = (category_mix(facts, linked).withColumn("category", F.explode(F.array("category", F.lit("all"))))
           .groupBy("scope", "category").agg(F.sum("value").alias("value")))

    def of_scope(category: str):
        return F.max(F.when(F.col("category") == category, F.col("value"))).over(Window.partitionBy("scope"))

    rates = (resolution_rates(resolution_daily(facts)).where("total > 0")
             .withColumn("category", F.coalesce("category", F.lit("all"))))
    return (mix.withColumn("share_pct", 100.0 * F.col("value") / of_scope("all"))
            .withColumn("per_missile", F.col("value") / of_scope("missile"))
            .join(rates, "category", "left")
            .select("scope", "category", "value", "share_pct", "per_missile", "total", "resolved", "rate"))
