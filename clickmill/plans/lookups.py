"""Persisted lookup tables used to enrich clicks and scoring candidates with features."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from clickmill.operators import apps, enrichment, trailing
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.schemas import SEGMENTS
from clickmill.session import run_concurrently
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable


class LookupStore:
    """App, rank and device lookup tables, stored alongside the corresponding market statistics."""

    def __init__(self, statistics: MarketStatistics):
        self.spark = statistics.spark
        self.statistics = statistics
        self.root = f"{statistics.root}/lookups_{statistics.country}"
        self.apps = StoredTable(
            self.spark,
            f"{self.root}/apps",
            "plat int, app_id string, category_idx int, rate double, price double, size_mb double",
        )
        self.ranks = StoredTable(
            self.spark,
            f"{self.root}/ranks",
            "country string, app_id string, app_rank int",
        )
        self.device_profiles = StoredTable(
            self.spark,
            f"{self.root}/device_profiles",
            f"{statistics.device_log.schema}, converted_categories array<array<int>>",
        )

    def write_app_facts(
        self, clicks: DataFrame, catalog: DataFrame, ranks: DataFrame
    ) -> enrichment.AppLookups:
        """Write the app and rank lookups, and compute value ranges over the apps referenced by ``clicks``."""

        def write_apps() -> int:
            lookup = apps.app_lookup(catalog)
            self.apps.replace(lookup.apps)
            return lookup.category_cnt

        category_cnt, ranges, _ = run_concurrently(
            self.spark,
            [
                write_apps,
                partial(enrichment.app_ranges, clicks, apps.get_latest_apps(catalog)),
                partial(self.ranks.replace, apps.rank_lookup(ranks)),
            ],
        )
        return enrichment.AppLookups(
            self.apps.read(), self.ranks.read(), category_cnt, ranges
        )

    def build(
        self,
        clicks: DataFrame,
        catalog: DataFrame,
        ranks: DataFrame,
        *,
        days: Sequence[date] | None = None,
        with_statistics: bool = True,
        device_log: DataFrame | None = None,
    ) -> enrichment.Lookups:
        """Write and return the lookups for ``days``, which defaults to the two latest days in ``clicks``.

        Disable ``with_statistics`` if the statistics stage has already run on the same clicks. Passing a
        ``device_log``, for example from ``DictionaryFiles``, overrides the one produced by that stage.
        """
        days = trailing.get_target_days(clicks) if days is None else days
        write_tasks = [
            partial(
                self.write_app_facts, trailing.filter_days(clicks, days), catalog, ranks
            )
        ]
        if with_statistics:
            write_tasks.append(
                partial(self.statistics.write_segment_stats, clicks, days)
            )
        if with_statistics and device_log is None:
            write_tasks.append(partial(self.statistics.write_device_log, clicks, days))
        app_lookups, *_ = run_concurrently(self.spark, write_tasks)
        device_log = (
            self.statistics.device_log.read() if device_log is None else device_log
        )
        self.device_profiles.replace(
            enrichment.device_profiles(device_log, app_lookups.apps)
        )

        metadata = {
            "days": days,
            "category_cnt": app_lookups.category_cnt,
            "ranges": app_lookups.ranges.to_document(),
        }
        storage.write_document(self.spark, f"{self.root}/defaults.json", metadata)
        return self._lookups(days, app_lookups)

    def load(self) -> enrichment.Lookups:
        """Load the lookups written by a previous ``build``."""
        metadata = storage.read_required_json_document(
            self.spark, f"{self.root}/defaults.json"
        )
        ranges = enrichment.AppRanges.from_document(metadata["ranges"])
        app_lookups = enrichment.AppLookups(
            self.apps.read(), self.ranks.read(), metadata["category_cnt"], ranges
        )
        return self._lookups(
            [date.fromisoformat(day) for day in metadata["days"]], app_lookups
        )

    def _lookups(
        self, days: Sequence[date], app_lookups: enrichment.AppLookups
    ) -> enrichment.Lookups:
        stats = {
            segment: self.statistics.segment_stats.read([segment])
            for segment in SEGMENTS
        }
        return enrichment.Lookups(days, app_lookups, self.device_profiles.read(), stats)
