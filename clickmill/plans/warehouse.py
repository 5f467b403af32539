"""The nightly warehouse job, which builds the wide model's training tables from raw logs.

Every step is idempotent: it overwrites whole partitions or whole tables, so reruns do not duplicate rows.
"""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, unix_date
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.days import DayRange
from clickmill.operators import attribution, decay, training_sample, vocabulary
from clickmill.operators.apps import CATALOG_FIELDS
from clickmill.plans.click_index import ClickIndex
from clickmill.plans.steps import run_steps
from clickmill.session import run_concurrently, with_settings, with_max_partition_bytes
from clickmill.sources import catalog, storage
from clickmill.sources.tables import (
    WRITE_SPLIT_SETTINGS,
    StoredTable,
    read_table,
    plan_write_splits,
)

STEPS = ("attribution", "counts", "apps", "state", "sample")

# The large tables are mostly hexadecimal ids, which Spark's default codec compresses poorly.
_ID_COMPRESSION = "zstd"

# Each write task sorts its clicks by hour. They expand several times when decompressed, so small splits avoid spills.
_CLICK_SPLIT_BYTES = 16 << 20


@dataclass(frozen=True)
class Logs:
    """Inputs of the nightly job. ``initial_state`` is the moving average from before the first run."""

    clicks: DataFrame
    callbacks: DataFrame
    bundle_counts: DataFrame
    initial_state: DataFrame
    catalog: DataFrame

    TABLES = (
        "click_log",
        "callback_log",
        "device_bundle_counts",
        "device_bundle_state",
        "app_catalog",
    )

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Logs":
        return cls(*(read_table(spark, source, name) for name in cls.TABLES))


def _fields(table: str, names: Collection[str]) -> list:
    schema = StructType.fromDDL(schemas.TABLES[table])
    return [schema[name] for name in names]


class Warehouse:
    """The warehouse tables under ``root``, and the steps that refresh them.

    If ``namespace`` is given, the tables are registered in the session catalog, and the namespace is created at
    ``root`` if it does not exist. Run metadata is always written under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rule: attribution.AttributionRule = attribution.DEFAULT_RULE,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.rule = rule
        if namespace:
            catalog.ensure_namespace(spark, namespace, root)

        def make_table(name: str, *args, **kwargs) -> StoredTable:
            if namespace:
                return catalog.CatalogTable(
                    spark, f"{namespace}.{name}", *args, **kwargs
                )
            return StoredTable(spark, f"{root}/{name}", *args, **kwargs)

        attributed_fields = (
            _fields("click_log", attribution.CLICK_COLUMNS)
            + _fields("callback_log", attribution.CALLBACK_COLUMNS)
            + _fields("click_log", ["ymd", "h"])
        )
        self.attributed = make_table(
            "attributed",
            StructType(attributed_fields),
            ("ymd", "h"),
            compression=_ID_COMPRESSION,
        )
        self.click_index = ClickIndex(spark, f"{root}/click_index", rule)
        self.counts = {
            kind: make_table(
                f"{kind}_counts", f"{kind} string, click_cnt bigint, convert_cnt bigint"
            )
            for kind in vocabulary.COUNTED_KINDS
        }
        self.apps = make_table(
            "apps", StructType(_fields("app_catalog", CATALOG_FIELDS))
        )
        self.state = make_table(
            "state",
            schemas.TABLES["device_bundle_state"],
            ("ymd",),
            compression=_ID_COMPRESSION,
        )
        self.sample = make_table(
            "sample",
            "click_id string, device_id string, model string, app_id string, country string, "
            "conversion bigint, media_bundle string, cnt double, r double, ymd date",
            partition_by=("ymd",),
            order_by=("r",),
            compression=_ID_COMPRESSION,
        )

    @contextmanager
    def _attribute(
        self, clicks: DataFrame, callbacks: DataFrame, days: DayRange
    ) -> Iterator[DataFrame]:
        """Yield the attributed clicks, distributed for an hour-partitioned write inside the ``with`` block.

        If the log is already clustered by hour, as it is in arrival order, only the rows moved by the join are
        shuffled, and large row groups are split across tasks to avoid sort spills. Otherwise all rows are
        rebalanced, so that tasks do not each write a small file to every hourly partition.
        """
        clicks = clicks.select(*attribution.CLICK_COLUMNS, "ymd", "h")
        partition_cols = self.attributed.partition_by
        epoch_hour = 24 * unix_date("ymd").cast("bigint") + col("h")
        with with_max_partition_bytes(self.spark, _CLICK_SPLIT_BYTES), with_settings(
            self.spark, WRITE_SPLIT_SETTINGS
        ):
            tracked_clicks = clicks.filter(self.rule.is_tracked() & days.covers())
            if write_splits := plan_write_splits(
                tracked_clicks, epoch_hour, spread_by=["click_id", "ts"]
            ):
                yield attribution.attribute_clicks(
                    clicks,
                    callbacks,
                    days,
                    self.rule,
                    regroup_by=partition_cols,
                    shares=write_splits,
                )
            else:
                yield attribution.attribute_clicks(
                    clicks, callbacks, days, self.rule
                ).hint("rebalance", *partition_cols)

    def refresh_attribution(
        self, clicks: DataFrame, callbacks: DataFrame, days: DayRange
    ) -> None:
        """Recompute attribution from the current callbacks and overwrite the partitions for ``days``."""
        with self._attribute(clicks, callbacks, days) as attributed:
            self.attributed.replace_partitions(attributed, days)

    def merge_night(
        self,
        clicks: DataFrame,
        callbacks: DataFrame,
        run_day: date,
        *,
        indexed: bool = False,
    ) -> None:
        """Incrementally update the attributed table as of ``run_day``, ignoring data that arrived later.

        Only the hourly partitions that changed since the last merge are rewritten. They are recomputed from the
        logs and the checkpoint is written last, so an interrupted run is safe to retry. If ``indexed``, changed
        hours are found through ``click_index``, and clicks from other hours are not read.
        """
        days = self.rule.open_days(run_day)
        known_callbacks = callbacks.filter(col("ymd") <= run_day)
        checkpoint_path = f"{self.root}/runs/last_merged_night.json"
        checkpoint = storage.read_json_document(self.spark, checkpoint_path)
        last_merged = checkpoint and date.fromisoformat(checkpoint)
        if last_merged is None or last_merged > run_day:
            self.refresh_attribution(clicks, known_callbacks, days)
        else:
            if indexed:
                changed_clicks = clicks.filter(
                    self.click_index.changed_since(
                        clicks, known_callbacks, days, last_merged
                    )
                )
            else:
                changed_hours = storage.materialize(
                    attribution.find_changed_hours(
                        clicks, known_callbacks, days, last_merged, self.rule
                    )
                )
                changed_clicks = clicks.join(
                    broadcast(changed_hours), ["ymd", "h"], "left_semi"
                )
            with self._attribute(changed_clicks, known_callbacks, days) as attributed:
                self.attributed.replace_touched(attributed)
        storage.write_document(self.spark, checkpoint_path, run_day)

    def refresh_counts(self, attributed: DataFrame) -> None:
        """Overwrite the click and conversion count tables for media bundles, device models and apps."""
        counts = storage.materialize(vocabulary.count_conversions(attributed))
        write_tasks = [
            partial(
                table.replace,
                counts.filter(col("kind") == kind).withColumnRenamed("entry", kind),
            )
            for kind, table in self.counts.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def read_counts(self) -> DataFrame:
        """Union the three count tables, with each table's key column name as ``kind`` and its value as ``entry``."""
        count_dfs = (
            table.read().select(
                lit(kind).alias("kind"),
                col(kind).alias("entry"),
                "click_cnt",
                "convert_cnt",
            )
            for kind, table in self.counts.items()
        )
        return reduce(DataFrame.union, count_dfs)

    def load_apps(self, apps: DataFrame) -> None:
        """Overwrite the app table, for example with the result of ``read_database_table``."""
        self.apps.replace(apps)

    def advance_state(
        self, counts: DataFrame, initial_state: DataFrame, start: date, days: DayRange
    ) -> None:
        """Write the moving average for the last of ``days``, and backfill any others that are missing.

        Resumes from the latest usable day in the warehouse, falling back to ``initial_state`` as of ``start``.
        A day is never derived from its own stored state, so a rerun does not apply the decay twice.
        """
        stored_days = [day for day in self.state.days() if start <= day < days.last]
        first_missing = next(
            (day for day in days if day >= start and day not in stored_days), days.last
        )
        if prior_days := [day for day in stored_days if day < first_missing]:
            initial_state, start = self.state.read(prior_days[-1:]), prior_days[-1]
        missing_days = DayRange(first_missing, days.last)
        self.state.replace_partitions(
            decay.advance(initial_state, counts, start, missing_days), missing_days
        )

    def refresh_sample(
        self,
        attributed: DataFrame,
        state: DataFrame,
        days: DayRange,
        negative_chance: float = training_sample.NEGATIVE_SAMPLE_RATE,
    ) -> None:
        """Rebuild the training sample partitions for ``days`` from their attributed clicks and state."""
        self.sample.replace_partitions(
            training_sample.build_sample(attributed, state, negative_chance), days
        )

    def run_night(
        self,
        logs: Logs,
        run_day: date,
        *,
        skip: Collection[str] = (),
        resume: bool = False,
        negative_chance: float = training_sample.NEGATIVE_SAMPLE_RATE,
    ) -> dict[str, dict]:
        """Run all ``STEPS`` for a day, and return their durations. See ``run_steps`` for ``skip`` and ``resume``."""
        days = self.rule.open_days(run_day)

        def advance_state() -> None:
            start = decay.get_starting_day(logs.initial_state, logs.bundle_counts)
            self.advance_state(logs.bundle_counts, logs.initial_state, start, days)

        steps = {
            "attribution": lambda: self.refresh_attribution(
                logs.clicks, logs.callbacks, days
            ),
            "counts": lambda: self.refresh_counts(self.attributed.read(days)),
            "apps": lambda: self.load_apps(logs.catalog),
            "state": advance_state,
            "sample": lambda: self.refresh_sample(
                self.attributed.read(days), self.state.read(days), days, negative_chance
            ),
        }
        return run_steps(
            self.spark, steps, f"{self.root}/runs/{run_day}.json", skip, resume
        )

    def totals(self, run_day: date) -> DataFrame:
        """Return each table's row count and control total, computed from the data stored for ``run_day``."""
        audit_inputs = self._measured(self.rule.open_days(run_day), [run_day])
        total_dfs = (
            df.agg(lit(name).alias("table_name"), *_control_total_exprs(column))
            for name, df, column in audit_inputs
        )
        return reduce(DataFrame.union, total_dfs)

    def inventory(self, state_days: Iterable[date] | None = None) -> DataFrame:
        """Like ``totals``, but per non-empty partition. ``ymd`` and ``h`` are null for tables without that column."""
        total_dfs = []
        for name, df, column in self._measured(None, state_days):
            partition_cols = (
                col(key) if key in df.columns else lit(None).cast(data_type).alias(key)
                for key, data_type in (("ymd", "date"), ("h", "int"))
            )
            tagged = df.select(lit(name).alias("table_name"), *partition_cols, column)
            total_dfs.append(
                tagged.groupBy("table_name", "ymd", "h").agg(
                    *_control_total_exprs(column)
                )
            )
        return reduce(DataFrame.union, total_dfs)

    def _measured(
        self, days: Iterable[date] | None, state_days: Iterable[date] | None
    ) -> list[tuple]:
        """Return a (table name, rows to audit, control total column) tuple for each table."""
        return [
            ("attributed", self.attributed.read(days), "revenue"),
            *(
                (kind, table.read(), "convert_cnt")
                for kind, table in self.counts.items()
            ),
            ("apps", self.apps.read(), "price"),
            ("state", self.state.read(state_days), "cnt"),
            ("sample", self.sample.read(days).filter(col("conversion") > 0), "cnt"),
        ]


def _control_total_exprs(column: str) -> list[Column]:
    return [
        count("*").alias("row_cnt"),
        coalesce(F.sum(column).cast("double"), lit(0.0)).alias("total"),
    ]
