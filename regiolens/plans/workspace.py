"""Lazily built, shared intermediate DataFrames of one job over one table folder.

A job asks the workspace for what it needs (the normalized feed, a mart,
the panel); each intermediate is defined once.  With ``materialize`` on
(the default), the normalized feed and every mart are written once to the
shared checkpoint folder and read back: later steps scan small Parquet
files instead of re-running the feed normalization inside every subquery,
and a lost executor never forces the whole lineage to be recomputed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.operators import context, features, periods, quality, regions, rollups
from regiolens.operators.aliases import AliasDictionary
from regiolens.operators.feed import FeedTables, collapse, feed_tables, parse_events, with_region_arrays
from regiolens.session import truncate_lineage, utc
from regiolens.sources.geojson import region_polygons
from regiolens.sources.tables import read_table


class Workspace:
    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True,
                 tables: dict[str, DataFrame] | None = None):
        """``tables`` take the place of those of the folder."""
        self.spark = utc(spark)
        self.folder = folder
        self.materialize = materialize
        self.tables = tables or {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return truncate_lineage(self.spark, df, name) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.folder, name)

    # -- primary feed ---------------------------------------------------------
    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("region_aliases")

    @cached_property
    def dictionary(self) -> AliasDictionary:
        return AliasDictionary(self.aliases)

    @cached_property
    def parsed(self) -> DataFrame:
        """The events of the feed before their regions are resolved."""
        return parse_events(collapse(self.table("strike_feed")))

    @cached_property
    def feed(self) -> FeedTables:
        full = with_region_arrays(self.parsed, self.dictionary)
        return feed_tables(self.keep(self.parsed if full is None else full, "feed-events"), self.dictionary)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return self.keep(rollups.daily_totals(self.feed.facts), "daily-totals")

    @cached_property
    def region_daily(self) -> DataFrame:
        return self.keep(rollups.region_daily(self.feed.linked), "region-daily")

    @cached_property
    def resolution_daily(self) -> DataFrame:
        return rollups.resolution_daily(self.feed.facts)

    @cached_property
    def report(self) -> DataFrame:
        f = self.feed
        return self.keep(quality.quality_report(f.flagged, f.links, f.measures, f.unmapped, f.duplicates), "quality-report")

    # -- context sources ------------------------------------------------------
    @cached_property
    def polygons(self) -> DataFrame:
        return region_polygons(self.table("region_shapes"))

    @cached_property
    def aerial(self) -> DataFrame:
        return context.aerial_incidents(self.table("incident_points"))

    @cached_property
    def located(self) -> DataFrame:
        return context.incident_regions(self.aerial, self.polygons)

    @cached_property
    def incident_daily(self) -> DataFrame:
        return self.keep(context.incident_daily(self.located), "incident-daily")

    @cached_property
    def alert_rows(self) -> DataFrame:
        return context.alert_rows(self.table("alert_intervals"), self.dictionary)

    @cached_property
    def interval_daily(self) -> DataFrame:
        return self.keep(context.interval_daily(self.alert_rows), "interval-daily")

    @cached_property
    def coverage(self) -> DataFrame:
        return self.keep(periods.source_coverage(self.daily_totals, self.incident_daily,
                                                  self.interval_daily), "coverage")

    # -- region views ---------------------------------------------------------
    @cached_property
    def universe(self) -> DataFrame:
        return self.keep(regions.region_universe(self.polygons.select("name"), self.region_daily,
                                                 self.incident_daily, self.interval_daily), "universe")

    @cached_property
    def consensus(self) -> DataFrame:
        return regions.source_consensus(self.universe, self.interval_daily)

    @cached_property
    def index(self) -> DataFrame:
        return regions.recency_weighted_index(self.universe, self.region_daily, self.interval_daily)

    # -- panel ----------------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        return self.keep(features.dense_panel(self.feed.linked), "panel")

    @cached_property
    def certificates(self) -> DataFrame:
        return self.table("observation_days")

    @cached_property
    def training_panel(self) -> DataFrame:
        return self.keep(features.training_panel(self.panel, self.certificates), "training-panel")
