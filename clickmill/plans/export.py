"""Jobs on the raw click dump: cleaning it for one country and splitting it into shards with a fixed line count."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, floor, format_string, row_number

from clickmill.operators import cleaning
from clickmill.operators.ordering import add_row_numbers, find_range_index
from clickmill.schemas import MARKET_FIELDS
from clickmill.session import run_concurrently
from clickmill.sources import sinks, storage
from clickmill.sources.tables import StoredTable

LINES_PER_SHARD = 10240

# Maximum number of groups of consecutive shards. Each group's first line number is sent to every task.
MAX_SHARD_GROUPS = 100_000

CLEANED_SCHEMA = ", ".join(
    ["line_no bigint", *(f"{name} string" for name in MARKET_FIELDS)]
)


class MarketExport:
    """Exports one country's rows of the dump under ``root`` as a table, a CSV file and a device list."""

    def __init__(self, spark: SparkSession, root: str, country: str = cleaning.COUNTRY):
        self.spark = spark
        self.root = root
        self.country = country.lower()
        self._rows = StoredTable(spark, f"{root}/rows_{self.country}", CLEANED_SCHEMA)
        self.text_path = f"{root}/clicks_{self.country}.csv"
        self.devices_path = f"{root}/devices_{self.country}.csv"

    def clean(self, lines: DataFrame, *, in_order: bool = False) -> dict[str, int]:
        """Parse the dump once, write all three outputs, and report the input and output row counts.

        The CSV has no line numbers. Set ``in_order`` to sort it for consumers that assign ids by first occurrence.
        """
        self._rows.replace(cleaning.extract_market_rows(lines, self.country))
        rows = self._rows.read()
        text_rows = self.cleaned().orderBy("line_no") if in_order else self.cleaned()
        *_, input_count, output_count = run_concurrently(
            self.spark,
            [
                partial(
                    sinks.write_text,
                    cleaning.to_csv_lines(text_rows, MARKET_FIELDS),
                    self.text_path,
                ),
                partial(self.write_devices, cleaning.get_market_devices(rows)),
                lines.count,
                rows.count,
            ],
        )
        metrics = {"rows_read": input_count, "rows_kept": output_count}
        storage.report_metrics(
            self.spark, self.root, f"cleaning_{self.country}", metrics
        )
        return metrics

    def write_devices(self, devices: DataFrame) -> None:
        sinks.write_csv(devices, self.devices_path)

    def cleaned(self) -> DataFrame:
        """Return the stored rows as 15 sanitized string fields."""
        return cleaning.sanitize_fields(self._rows.read())


def write_shards(
    lines: DataFrame, folder: str, lines_per_shard: int = LINES_PER_SHARD
) -> DataFrame:
    """Write one text file per numbered subfolder of ``<folder>/shards``, and return each line's shard and position.

    Reading the files in path order yields the lines in ``line_no`` order. Shard boundaries are computed from the
    line numbers alone, so the text is shuffled only once, directly to the task that writes it.
    """
    row_idx = col("place")
    numbered, row_counts = add_row_numbers(
        lines.select("line_no"), ["line_no"], "place"
    )
    lines_per_group = lines_per_shard * max(
        math.ceil(row_counts[()] / lines_per_shard / MAX_SHARD_GROUPS), 1
    )
    group_starts = sorted(
        line_no
        for line_no, _ in numbered.filter(row_idx % lines_per_group == 0).collect()
    )

    grouped = lines.select(
        "line_no",
        "line",
        find_range_index(col("line_no"), group_starts).cast("bigint").alias("group"),
    )
    group_offset = row_number().over(Window.partitionBy("group").orderBy("line_no")) - 1
    shard = format_string(
        "%010d",
        floor((col("group") * lines_per_group + group_offset) / lines_per_shard),
    )
    sharded = grouped.withColumn("shard", shard).sortWithinPartitions(
        "shard", "line_no"
    )
    sinks.write_text(sharded.select("shard", "line"), f"{folder}/shards", ["shard"])
    line_in_shard = (row_idx % lines_per_shard + 1).cast("int").alias("line_in_shard")
    return numbered.select(
        "line_no", floor(row_idx / lines_per_shard).alias("shard"), line_in_shard
    )
