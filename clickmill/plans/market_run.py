"""End-to-end pipeline for one country, from the raw click dump to a trained model and its scores."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.learning.settings import Boosting
from clickmill.operators import cleaning, enrichment, sampling, trailing
from clickmill.plans import daily_model, handover, text_inputs
from clickmill.plans.dictionary_files import DictionaryFiles
from clickmill.plans.export import MarketExport
from clickmill.plans.lookups import LookupStore
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.plans.steps import run_steps
from clickmill.sources.dictionaries import write_json_dictionary
from clickmill.sources.tables import write_table

STAGES = ("clean", "statistics", "enrich", "encode", "train")


class MarketPipeline:
    """Runs the stages and writes their outputs under ``root``. Stages share data only through those outputs."""

    def __init__(self, spark: SparkSession, root: str, country: str = cleaning.COUNTRY):
        self.spark = spark
        self.root = root
        self.country = country.lower()
        self.export = MarketExport(spark, f"{root}/export", country)
        self.statistics = MarketStatistics(spark, f"{root}/statistics", country)
        self.lookups = LookupStore(self.statistics)

    def run(
        self,
        lines: DataFrame | None,
        catalog: DataFrame,
        ranks: DataFrame,
        *,
        start_at: str = STAGES[0],
        model_id: str = "stumps",
        settings: Boosting = daily_model.STUMPS,
        inputs: daily_model.Inputs = None,
        cleaned: bool = False,
        dictionaries: str | None = None,
    ) -> dict[str, dict]:
        """Run ``STAGES`` starting from ``start_at``, and return each stage's duration and row counts.

        Only the first stage reads ``lines``, which come from the raw dump or, if ``cleaned``, from the country file.
        ``dictionaries`` is an optional ``DictionaryFiles`` folder from which enrichment reads the device log.
        """
        steps = {
            "clean": lambda: (
                self._read_cleaned(lines) if cleaned else self._clean(lines)
            ),
            "statistics": self._gather_statistics,
            "enrich": lambda: self._enrich(catalog, ranks, dictionaries),
            "encode": self._encode,
            "train": lambda: self._train(model_id, settings, inputs),
        }
        skipped_stages = STAGES[: STAGES.index(start_at)]
        return run_steps(
            self.spark,
            steps,
            f"{self.root}/reports/stages_{self.country}.json",
            skip=skipped_stages,
        )

    def output(self, name: str) -> DataFrame:
        """Read a stage output by name: 'clicks' (typed), 'enriched', 'encoded', or 'scores' (test day only)."""
        return self.spark.read.parquet(self._path(name))

    def hand_over(self, catalog: DataFrame, ranks: DataFrame, folder: str) -> None:
        """Export a completed run's feature files, lookups, statistics and missing app lists as text."""
        statistics = self.statistics
        segment_stats = self.statistics.segment_stats.read()
        clicks = trailing.filter_days(self.output("clicks"), self.lookups.load().days)
        handover.write_feature_files(self.output("enriched"), folder, self.country)
        handover.write_missing_apps(
            clicks,
            handover.write_app_lookup(catalog, folder),
            handover.write_rank_lookup(ranks, folder),
            folder,
        )
        handover.write_device_log(
            statistics.device_log.read(), statistics.bundle_scores.read(), folder
        )
        handover.write_offers(statistics.offers.read(), folder)
        dictionaries = {
            "devices": (statistics.devices.read(), ["device_id"]),
            "con_types": (statistics.con_types.read(), ["idx"]),
            "segment_stats": (segment_stats, trailing.KEY),
            "segment_maxima": (
                trailing.compute_segment_maxima(segment_stats, clicks),
                ["seg", "stat"],
            ),
        }
        for name, (df, keys) in dictionaries.items():
            write_json_dictionary(df, f"{folder}/{name}_json", keys)

    def write_dictionaries(self, folder: str) -> None:
        """Write a run's device and offer dictionaries, and its device log, as single-line JSON files."""
        statistics = self.statistics
        tables = (
            statistics.devices,
            statistics.offers,
            statistics.device_log,
            statistics.bundle_scores,
        )
        DictionaryFiles(self.spark, folder, self.country).write(
            *(table.read() for table in tables)
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}_{self.country}"

    def _store(
        self, name: str, output_df: DataFrame, input_df: DataFrame
    ) -> dict[str, object]:
        return {
            "rows_read": input_df.count(),
            "rows_kept": write_table(output_df, self._path(name)).count(),
        }

    def _clean(self, lines: DataFrame) -> dict[str, object]:
        self.export.clean(lines)
        return self._store("clicks", cleaning.cast_fields(self.export.cleaned()), lines)

    def _read_cleaned(self, lines: DataFrame) -> dict[str, object]:
        return self._store(
            "clicks", text_inputs.read_market_file(lines, self.export.root), lines
        )

    def _gather_statistics(self) -> dict[str, object]:
        totals = self.statistics.run(self.output("clicks"))
        return {"rows_read": totals["request_cnt"], "rows_kept": totals["stat_cnt"]}

    def _enrich(
        self, catalog: DataFrame, ranks: DataFrame, dictionaries: str | None
    ) -> dict[str, object]:
        clicks = self.output("clicks")
        device_log = (
            DictionaryFiles(self.spark, dictionaries, self.country).device_log()
            if dictionaries
            else None
        )
        lookups = self.lookups.build(
            clicks, catalog, ranks, with_statistics=False, device_log=device_log
        )
        return self._store("enriched", enrichment.enrich(clicks, lookups), clicks)

    def _encode(self) -> dict[str, object]:
        enriched = self.output("enriched")
        return self._store(
            "encoded", daily_model.examples(enriched, self.lookups.load()), enriched
        )

    def _train(
        self, model_id: str, settings: Boosting, inputs: daily_model.Inputs
    ) -> dict[str, object]:
        encoded = self.output("encoded")
        ranges = self.lookups.load().app_facts.ranges
        trained = daily_model.train_for_market(
            encoded, ranges, self._path("models"), model_id, settings, inputs
        )
        scores = sampling.filter_split(trained.scores, "test").drop("data_set")
        return {**self._store("scores", scores, encoded), "model": trained.path}
