"""Read and write the statistics stage's dictionaries as single-line JSON files, each loadable in one call.

=============  ===========================================================================================
device_dict    {device id: device index}
device_info    {device index: {"pf": platform, "br": brand, "md": model, "os": OS version}}
app_info       {app: {advertiser network: {advertiser: clicks}}}
device_log     {yyyyMMdd: {device index: [days since active, active days, [converted apps], {bundle: score}]}}
=============  ===========================================================================================
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    count_distinct,
    get,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from clickmill.functions.text import format_day, to_day
from clickmill.operators import devices
from clickmill.operators.cleaning import COUNTRY
from clickmill.operators.dictionaries import DEVICE_ATTRIBUTES, OFFER_KEY
from clickmill.session import run_concurrently
from clickmill.sources import storage
from clickmill.sources.dictionaries import write_one_line
from clickmill.sources.json_ranges import read_json_values

DICTIONARY_NAMES = ("device_dict", "device_info", "app_info", "device_log")

# JSON keys for the device attributes.
_ATTRIBUTE_KEYS = ("pf", "br", "md", "os")


class DictionaryFiles:
    """Reader and writer for one country's four dictionary files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, country: str = COUNTRY):
        self.spark = spark
        self.folder = folder
        self.country = country.lower()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}_{self.country}.json"

    def write(
        self,
        device_dict_df: DataFrame,
        offers_df: DataFrame,
        log_df: DataFrame,
        scores_df: DataFrame,
    ) -> None:
        """Overwrite the files from the stored device dictionary, the offer counts, the device log and its scores."""
        attribute_cols = (
            coalesce(F.col(name).cast("string"), lit("")) for name in DEVICE_ATTRIBUTES
        )
        attributes_json = to_json(
            struct(
                *(col.alias(key) for col, key in zip(attribute_cols, _ATTRIBUTE_KEYS))
            )
        )
        items_df = devices.format_log_items(log_df, scores_df).join(
            device_dict_df, "device_id"
        )
        output_dfs = [
            device_dict_df.select("device_id", "device_idx"),
            device_dict_df.select("device_idx", attributes_json),
            offers_df.select(*OFFER_KEY, "click_cnt"),
            items_df.select(format_day(F.col("ymd")), "device_idx", "items"),
        ]
        write_tasks = [
            partial(write_one_line, df, self.path(name))
            for name, df in zip(DICTIONARY_NAMES, output_dfs)
        ]
        run_concurrently(self.spark, write_tasks)

    def values(self) -> DataFrame:
        """Return every string and number in the files, keyed by ``dictionary`` and JSON pointer (RFC 6901).

        Also reports each dictionary's top-level entry count as a metric.
        """
        values_df = self._read(DICTIONARY_NAMES)
        kind = F.col("kind")
        entry_counts = dict(
            values_df.groupBy("dictionary")
            .agg(count_distinct(get("path", 0)))
            .collect()
        )
        storage.report_metrics(
            self.spark, self.folder, f"entries_{self.country}", entry_counts
        )

        def to_pointer_segment(token):
            return concat(
                lit("/"), regexp_replace(regexp_replace(token, "~", "~0"), "/", "~1")
            )

        return values_df.filter(kind != "other").select(
            "dictionary",
            array_join(transform("path", to_pointer_segment), "").alias("path"),
            when(kind == "string", F.col("value")).alias("text_value"),
            when(kind == "number", F.col("value").cast("double")).alias("number_value"),
        )

    def device_log(self) -> DataFrame:
        """Load the device log in the schema that enrichment expects, using only its file and the device dictionary."""
        values_df = self._read(["device_dict", "device_log"])
        dictionary = F.col("dictionary")
        device_dict_df = values_df.filter(dictionary == "device_dict").select(
            get("path", 0).alias("device_id"), "value"
        )
        day, device_idx, item_idx, value = *(
            get("path", depth) for depth in range(3)
        ), F.col("value")
        log_values_df = values_df.filter(
            (dictionary == "device_log")
            & (F.col("kind") != "other")
            & item_idx.isin("0", "1", "2")
        )
        log_df = log_values_df.groupBy(
            to_day(day).alias("ymd"), device_idx.alias("device_idx")
        ).agg(
            F.max(when(item_idx == "0", value)).cast("int").alias("did_last"),
            F.max(when(item_idx == "1", value)).cast("int").alias("did_cnt"),
            sort_array(collect_list(when(item_idx == "2", value))).alias(
                "converted_apps"
            ),
        )
        joined_df = log_df.join(
            device_dict_df.withColumnRenamed("value", "device_idx"), "device_idx"
        )
        return joined_df.select(*devices.KEY, "did_last", "did_cnt", "converted_apps")

    def _read(self, names: Sequence[str]) -> DataFrame:
        values_df = read_json_values(self.spark, list(map(self.path, names)))
        return values_df.withColumn(
            "dictionary", substring_index(substring_index("file", "/", -1), "_", 2)
        )
